"""Linking meter rows and certificates through address-base labels.

The steps, in the order a full link runs them:

* ``repair_addresses``: certificates without a usable label borrow the first
  meter-side label whose key contains their rebuilt raw address;
* ``shared_keys`` / ``restrict_to_shared`` / ``first_per_address``: keep the
  addresses present on both sides, one row each;
* ``enrich_geocodes``: attach every meter year to its geocode;
* ``pair_years``: pair meter years with certificate years per address;
* ``expand_pairs`` / ``conform_matched``: the linked fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgap import schemas
from wattgap.functions.numbers import digits
from wattgap.functions.text import link_profile, meter_profile, repair_profile, strip_ws
from wattgap.operators.prepare import EMPTY_PART_TOKENS, reconstructed_address_column

# ---------------------------------------------------------------------------
# Label repair: a substring join made exact and shuffle-friendly.
#
# A rebuilt key ("needle") of n >= 3 tokens qualifies a label key when it is
# a character substring of it. Its interior tokens t1..t(n-2) are then whole
# tokens of the label key, with the neighbouring tokens ending / starting with
# the same characters. So each needle is joined on its rarest interior token
# plus the last character of the token before it and the first character of
# the token after it (and the house-number digits when the guard applies);
# ``contains`` then checks the candidates. No qualifying label is missed, and
# frequent words such as "rue" no longer pair every needle with every label.
# ---------------------------------------------------------------------------


def _is_empty_label(col: Column) -> Column:
    return col.isNull() | F.lower(strip_ws(col)).isin(*EMPTY_PART_TOKENS)


def _label_keys(geocodes: DataFrame) -> DataFrame:
    """One row per repair key of the non-NULL labels, with first and last use."""
    order = F.struct("geocoded_at", "adresse_clean", "adress_ban")
    labels = geocodes.where(F.col("adress_ban").isNotNull()).select(
        repair_profile(F.col("adress_ban")).alias("lkey"), order.alias("_ord"), "adress_ban"
    )
    return labels.groupBy("lkey").agg(
        F.min("_ord").alias("first_ord"), F.max_by("adress_ban", "_ord").alias("last_label")
    )


def _block_rows(keys: DataFrame) -> DataFrame:
    """(token, previous token's last char, next token's first char) per key position."""
    toks = F.split(F.col("lkey"), " ")
    n = F.size(toks)
    exploded = keys.where(n >= 3).select(
        "lkey",
        "first_ord",
        "last_label",
        digits(F.element_at(toks, 1)).alias("lead_digits"),
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))),
                lambda i: F.struct(
                    F.get(toks, i).alias("tok"),
                    F.substring(F.get(toks, i - 1), -1, 1).alias("prev_c"),
                    F.substring(F.get(toks, i + 1), 1, 1).alias("next_c"),
                ),
            )
        ).alias("b"),
    )
    return exploded.select("lkey", "first_ord", "last_label", "lead_digits", "b.*")


def _without_label(cert: DataFrame) -> DataFrame:
    """Certificates with an empty label, with the rebuilt address and house-number digits to look for."""
    number = digits(F.regexp_replace(strip_ws(F.col("numero_voie_ban")), r"\.0$", ""))
    return cert.where(_is_empty_label(F.col("adresse_ban"))).withColumns(
        {"_rebuilt": reconstructed_address_column(), "_digits": F.coalesce(number, F.lit(""))}
    )


def _borrowed_labels(rows: DataFrame, geocodes: DataFrame) -> DataFrame:
    """The label that each (_rebuilt, _digits) of ``rows`` takes from the geocodes, as ``_match``; none without one."""
    keys = _label_keys(geocodes)
    # Normalise each distinct rebuilt address once, not every certificate.
    wanted = rows.select("_rebuilt", "_digits").distinct().withColumn("_needle", repair_profile(F.col("_rebuilt")))
    needles = wanted.where(F.size(F.split("_needle", " ")) >= 3).select("_needle", "_digits").distinct()
    ntoks = F.split(F.col("_needle"), " ")
    interior = needles.select(
        "_needle",
        "_digits",
        F.posexplode(F.slice(ntoks, 2, F.size(ntoks) - 2)).alias("_p", "tok"),
    )
    blocks = _block_rows(keys)
    freq = blocks.groupBy("tok").agg(F.count(F.lit(1)).alias("_df"))
    chosen = (
        interior.join(freq, "tok", "left")
        .groupBy("_needle", "_digits")
        .agg(F.min(F.struct(F.coalesce("_df", F.lit(0)), "_p", "tok")).alias("_c"))
    )
    pos = F.col("_c._p") + 2
    probes = chosen.select(
        "_needle",
        "_digits",
        F.col("_c.tok").alias("tok"),
        F.substring(F.element_at(ntoks, pos - 1), -1, 1).alias("prev_c"),
        F.substring(F.element_at(ntoks, pos + 1), 1, 1).alias("next_c"),
    )
    on = ["tok", "prev_c", "next_c"]
    with_guard = probes.where(F.col("_digits") != "").join(
        blocks.withColumnRenamed("lead_digits", "_digits"), on + ["_digits"]
    )
    without_guard = probes.where(F.col("_digits") == "").join(blocks, on).drop("lead_digits")
    cands = with_guard.unionByName(without_guard).where(F.col("lkey").contains(F.col("_needle")))
    best = cands.groupBy("_needle", "_digits").agg(
        F.min_by("last_label", "first_ord").alias("_match")
    )
    return wanted.join(best, ["_needle", "_digits"]).select("_rebuilt", "_digits", "_match")


def repair_addresses(cert: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Add ``adresse_ban_repaired`` to every certificate row.

    A usable label is kept (trimmed). An empty one (NULL, blank, 'nan',
    'none', '.', ',') is replaced by the last spelling of the first label in
    (geocoded_at, adresse_clean, adress_ban) order whose repair key contains
    the rebuilt address's key, with equal house-number digits when the
    certificate has some; with no such label, by the rebuilt address itself.

    Only certificates with an empty label are shuffled; the others, most of
    them, go straight from the scan to the result.
    """
    label = strip_ws(F.col("adresse_ban"))
    usable = cert.where(~_is_empty_label(F.col("adresse_ban"))).withColumn("adresse_ban_repaired", label)
    empty = _without_label(cert)
    repaired = empty.join(_borrowed_labels(empty, geocodes), ["_rebuilt", "_digits"], "left")
    repaired = repaired.withColumn("adresse_ban_repaired", F.coalesce("_match", "_rebuilt"))
    return usable.unionByName(repaired.select(usable.columns))


def repaired_by(cert: DataFrame, geocodes: DataFrame) -> DataFrame:
    """The certificates with an empty label for which one of these geocodes qualifies."""
    empty = _without_label(cert)
    found = _borrowed_labels(empty, geocodes)
    return empty.join(found, ["_rebuilt", "_digits"], "left_semi").select(cert.columns)


# ---------------------------------------------------------------------------
# Address sets
# ---------------------------------------------------------------------------


def distinct_addresses(meter_clean: DataFrame) -> DataFrame:
    """The geocoding work list: distinct meter keys, the empty key included."""
    return meter_clean.select("adresse_clean").distinct()


def _one_row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def shared_labels(geocodes: DataFrame, cert: DataFrame, cert_col: str = "adresse_ban") -> DataFrame:
    """Raw labels present on both sides (exact bytes), with their number."""
    left = geocodes.where(F.col("adress_ban").isNotNull()).select(F.col("adress_ban").alias("label"))
    right = cert.where(F.col(cert_col).isNotNull()).select(F.col(cert_col).alias("label"))
    both = left.intersect(right)
    return both.select("label", _one_row_count(both, "n").scalar().alias("n_shared")).orderBy("label")


def link_key_set(df: DataFrame, col: str) -> DataFrame:
    """Distinct link keys of a label column (NULL labels give none)."""
    return (
        df.where(F.col(col).isNotNull())
        .select(link_profile(F.col(col)).alias("adresse"))
        .distinct()
    )


def shared_keys(geocodes: DataFrame, cert: DataFrame, cert_col: str = "adresse_ban") -> DataFrame:
    """Link keys of geocode labels that certificate labels also have, sorted."""
    return (
        link_key_set(geocodes, "adress_ban")
        .intersect(link_key_set(cert, cert_col))
        .orderBy("adresse")
    )


def overlap_sides(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every key of two sets once, with ``change``: 'gained' (only after), 'lost' (only before) or 'kept'."""
    tagged = before.select("adresse", F.lit(1).alias("_side")).union(after.select("adresse", F.lit(2)))
    sides = tagged.groupBy("adresse").agg(F.bit_or("_side").alias("_sides"))
    change = F.when(F.col("_sides") == 1, "lost").when(F.col("_sides") == 2, "gained").otherwise("kept")
    return sides.select("adresse", change.alias("change"))


def overlap_diff(sides: DataFrame) -> DataFrame:
    """The keys of :func:`overlap_sides` in one set only, sorted."""
    return sides.where("change != 'kept'").orderBy("adresse")


def overlap_counts(sides: DataFrame) -> DataFrame:
    """Numbers of keys before and after, and of keys gained and lost."""
    number = lambda *changes: F.count_if(F.col("change").isin(*changes))
    return sides.agg(
        number("lost", "kept").alias("n_before"), number("gained", "kept").alias("n_after"),
        number("gained").alias("n_gained"), number("lost").alias("n_lost"),
    )


def restrict_to_shared(df: DataFrame, shared: DataFrame, col: str) -> DataFrame:
    """Rows whose label's link key is among ``shared.adresse`` (semi-join)."""
    keyed = df.withColumn("_key", link_profile(F.col(col)))
    return keyed.join(shared.withColumnRenamed("adresse", "_key"), "_key", "left_semi").drop("_key")


def first_per_key(df: DataFrame, col: str, order: list[str]) -> DataFrame:
    """The first row per link key of ``col`` by ``order``, and the key's row count.

    Kept as a top-1 aggregate (``min`` of a struct) so a key holding many
    rows is reduced map-side before the shuffle.
    """
    keyed = df.where(F.col(col).isNotNull()).withColumn("key_link", link_profile(F.col(col)))
    others = [c for c in df.columns if c not in order]
    firsts = keyed.groupBy("key_link").agg(
        F.min(F.struct(*order, *others)).alias("_row"), F.count(F.lit(1)).alias("n_rows")
    )
    return firsts.select("key_link", *[F.col("_row." + c).alias(c) for c in df.columns], "n_rows")


# ---------------------------------------------------------------------------
# Meter years against certificate years
# ---------------------------------------------------------------------------


def enrich_geocodes(geocodes: DataFrame, meter_clean: DataFrame) -> DataFrame:
    """Left join of geocodes to meter rows on ``adresse_clean``, exact text.

    Clashing column names get ``_ban`` (geocode) and ``_enedis`` (meter).
    """
    clash = (set(geocodes.columns) & set(meter_clean.columns)) - {"adresse_clean"}
    g = geocodes.select(*[F.col(c).alias(c + "_ban" if c in clash else c) for c in geocodes.columns])
    m = meter_clean.select(
        *[F.col(c).alias(c + "_enedis" if c in clash else c) for c in meter_clean.columns]
    )
    return g.join(m, "adresse_clean", "left")


def join_coverage(enriched: DataFrame) -> DataFrame:
    """Rows of the geocode-meter join with and without a meter row."""
    return enriched.agg(
        F.count(F.lit(1)).alias("n_total"), F.count("annee").alias("n_matched")
    ).withColumn("n_unmatched", F.col("n_total") - F.col("n_matched"))


def address_change_rate(meter_clean: DataFrame) -> DataFrame:
    """How often the meter's own address text normalises differently from the key."""
    changed = meter_profile(F.col("adresse")) != F.col("adresse_clean")
    agg = meter_clean.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(changed).alias("n_changed"))
    return agg.withColumn(
        "pct_changed",
        F.when(F.col("n_rows") > 0, F.col("n_changed") * 100.0 / F.col("n_rows")),
    )


def duplicate_report(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(de-duplicated rows, one-row report of rows before, after and removed)."""
    dedup = df.distinct()
    report = _one_row_count(df, "n_before").select(
        "n_before", _one_row_count(dedup, "n").scalar().alias("n_after")
    ).withColumn("n_removed", F.col("n_before") - F.col("n_after"))
    return dedup, report


def _year_lists(df: DataFrame, label: str, year: str, out: str) -> DataFrame:
    # Distinct (label, year) first: a label's list is bounded by the number
    # of distinct years, whatever its row count.
    pairs = df.where(F.col(label).isNotNull() & F.col(year).isNotNull()).select(
        F.col(label).alias("address_ban"), F.col(year).cast("int").alias("_y")
    )
    return pairs.distinct().groupBy("address_ban").agg(F.sort_array(F.collect_list("_y")).alias(out))


def pair_years(
    meter: DataFrame,
    cert: DataFrame,
    meter_label: str = "adress_ban",
    meter_year: str = "annee",
    cert_label: str = "adresse_ban",
    cert_year: str = "annee_dpe",
) -> DataFrame:
    """Greedy nearest-year pairing without replacement, per raw label.

    Meter years are walked from the earliest; each takes the closest unused
    certificate year (ties to the earlier one) until none is left. Each
    choice depends on the previous ones, so the walk is a fold over the
    sorted year list, evaluated inside the JVM.
    """
    m = _year_lists(meter, meter_label, meter_year, "_my")
    c = _year_lists(cert, cert_label, cert_year, "_cy")
    both = m.join(c, "address_ban")

    def step(acc, y):
        best = F.array_min(
            F.transform(acc["free"], lambda x: F.struct(F.abs(x - y).alias("d"), x.alias("v")))
        )["v"]
        taken = F.struct(
            F.array_remove(acc["free"], best).alias("free"),
            F.concat(
                acc["pairs"],
                F.array(F.struct(y.alias("annee_enedis"), best.alias("annee_dpe"))),
            ).alias("pairs"),
        )
        return F.when(F.size(acc["free"]) > 0, taken).otherwise(acc)

    empty_pairs = F.array().cast("array<struct<annee_enedis:int,annee_dpe:int>>")
    start = F.struct(F.col("_cy").alias("free"), empty_pairs.alias("pairs"))
    folded = both.select("address_ban", F.aggregate("_my", start, step)["pairs"].alias("_pairs"))
    return folded.select("address_ban", F.inline("_pairs"))


def expand_pairs(
    pairs: DataFrame,
    meter: DataFrame,
    cert: DataFrame,
    meter_label: str = "adress_ban",
    meter_year: str = "annee",
    cert_label: str = "adresse_ban",
    cert_year: str = "annee_dpe",
) -> DataFrame:
    """Every meter row x every certificate row of each paired (label, years).

    Meter columns are prefixed ``enedis_``, certificate columns ``ademe_``.
    The two inner equi-joins shuffle on (label, year); a label with very
    many rows is split by adaptive skew-join handling.
    """
    m = meter.select(*[F.col(c).alias("enedis_" + c) for c in meter.columns])
    c = cert.select(*[F.col(x).alias("ademe_" + x) for x in cert.columns])
    p = pairs.select("address_ban", "annee_enedis", F.col("annee_dpe").alias("annee_ademe_matched"))
    out = p.join(
        m,
        (p["address_ban"] == m["enedis_" + meter_label])
        & (p["annee_enedis"] == m["enedis_" + meter_year]),
    )
    return out.join(
        c,
        (out["address_ban"] == c["ademe_" + cert_label])
        & (out["annee_ademe_matched"] == c["ademe_" + cert_year]),
    )


# Linked-table columns and the expanded column each one comes from.
MATCHED_SOURCES = {
    "address_ban": "address_ban",
    "ban_id": "enedis_ban_id",
    "numero_de_voie": "enedis_numero_de_voie",
    "type_de_voie": "enedis_type_de_voie",
    "libelle_de_voie": "enedis_libelle_de_voie",
    "code_commune": "enedis_code_commune",
    "nom_commune": "enedis_nom_commune",
    "code_departement": "enedis_code_departement",
    "code_region": "enedis_code_region",
    "latitude": "enedis_ban_lat",
    "longitude": "enedis_ban_lon",
    "nombre_logements": "enedis_nombre_de_logements",
    "numero_de_voie_num": "enedis_numero_de_voie_num",
    "conso_annuelle_mwh": "enedis_consommation_annuelle_totale_de_l_adresse_mwh",
    "conso_logement_mwh": "enedis_conso_par_logement_MWh",
    "conso_logement_kwh": "enedis_conso_par_logement_kWh",
    "numero_dpe": "ademe_numero_dpe",
    "code_insee": "ademe_code_insee_ban",
    "etiquette_dpe": "ademe_etiquette_dpe",
    "etiquette_ges": "ademe_etiquette_ges",
    "type_batiment": "ademe_type_batiment",
    "periode_construction": "ademe_periode_construction",
    "annee_construction": "ademe_annee_construction",
    "surface_habitable": "ademe_surface_habitable_logement",
    "conso_5_usages_ep": "ademe_conso_5_usages_ep",
    "conso_5_usages_m2_ep": "ademe_conso_5_usages_par_m2_ep",
    "conso_5_usages_ef": "ademe_conso_5_usages_ef",
    "conso_5_usages_m2_ef": "ademe_conso_5_usages_par_m2_ef",
    "annee_dpe": "ademe_annee_dpe",
    "date_etablissement_dpe": "ademe_date_etablissement_dpe",
    "date_modif_dpe": "ademe_date_derniere_modification_dpe",
    "ademe_qualite_isolation_enveloppe": "ademe_qualite_isolation_enveloppe",
    "ademe_type_installation_chauffage": "ademe_type_installation_chauffage",
    "annee_enedis": "annee_enedis",
    "annee_dpe_matched": "annee_ademe_matched",
    "conso_chauffage_ef": "ademe_conso_chauffage_ef",
    "conso_ecs_ef": "ademe_conso_ecs_ef",
    "conso_refroidissement_ef": "ademe_conso_refroidissement_ef",
    "conso_eclairage_ef": "ademe_conso_eclairage_ef",
    "conso_auxiliaires_ef": "ademe_conso_auxiliaires_ef",
}


def conform_matched(expanded: DataFrame) -> DataFrame:
    """Drop helper columns and rename to the linked table's schema."""
    present = set(expanded.columns)
    cols = []
    for field in schemas.LINKED.fields:
        src = MATCHED_SOURCES[field.name]
        col = F.col(src) if src in present else F.lit(None)
        cols.append(col.cast(field.dataType).alias(field.name))
    return expanded.select(*cols)
