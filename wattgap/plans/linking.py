"""Jobs that clean the raw exports and link meters to certificates.

Each job takes a Spark session and the folder holding the raw tables.
Stage outputs go to this run's folder under the session's checkpoint
location; tables that must survive reruns (the geocode store) live in the
shared part of it and are only ever appended to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgap import schemas
from wattgap.operators import geocoding, linkage, prepare
from wattgap.sources.files import write_table
from wattgap.sources.storage import input_tag, materialize, path_exists, shared_path, stage_path
from wattgap.sources.tables import ingest_certificates, ingest_meter_export, read_table

# ---------------------------------------------------------------------------
# Inputs
# ---------------------------------------------------------------------------


def raw_meter(spark: SparkSession, base_dir: str) -> DataFrame:
    """The meter export with its declared schema (required columns checked)."""
    return read_table(spark, base_dir, "meter_readings", schemas.METER_REQUIRED)


def raw_certificates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The certificate records with their declared schema."""
    return read_table(spark, base_dir, "certificates", schemas.CERTIFICATE_REQUIRED)


def stored_geocodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored geocode table."""
    return read_table(spark, base_dir, "geocodes")


def clean_meter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meter rows cleaned: typed, per-dwelling consumption, house number, address key."""
    return prepare.prepare_meter(raw_meter(spark, base_dir))


def ingest_meter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed meter stage table, written and read back."""
    path = stage_path(spark, input_tag(base_dir), "stage", "meter")
    write_table(ingest_meter_export(raw_meter(spark, base_dir)), path)
    return spark.read.schema(schemas.METER).parquet(path)


def ingest_certificate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed certificate stage table, written and read back."""
    path = stage_path(spark, input_tag(base_dir), "stage", "certificates")
    write_table(ingest_certificates(raw_certificates(spark, base_dir)), path)
    return spark.read.schema(schemas.CERTIFICATES).parquet(path)


def prepare_meter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned meter table, written and read back."""
    path = stage_path(spark, input_tag(base_dir), "stage", "meter_clean")
    write_table(clean_meter(spark, base_dir), path)
    return spark.read.parquet(path)


def prepare_certificates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned certificate table, written and read back."""
    path = stage_path(spark, input_tag(base_dir), "stage", "certificates_clean")
    write_table(prepare.prepare_certificates(raw_certificates(spark, base_dir)), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Single-step views over the raw tables
# ---------------------------------------------------------------------------


def select_columns(spark, base_dir):
    """Certificates projected to their required columns and the optional ones present."""
    required = [
        "numero_dpe", "adresse_ban", "etiquette_dpe", "type_batiment",
        "surface_habitable_logement", "conso_5_usages_par_m2_ep", "conso_5_usages_ef",
    ]
    optional = [
        "deperditions_planchers_bas", "qualite_isolation_plancher_bas", "code_postal_brut",
        "nom_commune_brut",
    ]
    raw = spark.read.parquet(f"{base_dir.rstrip('/')}/certificates.parquet")
    return prepare.select_columns(raw, required, optional)


def coerce_numeric(spark, base_dir):
    """Certificate house number and postcode text as numbers."""
    return prepare.coerce_numeric(raw_certificates(spark, base_dir))


def per_dwelling_consumption(spark, base_dir):
    """Consumption per dwelling (MWh, kWh) for every meter row."""
    out = prepare.per_dwelling_consumption(raw_meter(spark, base_dir))
    return out.select(
        "annee", "adresse", "code_commune", "nombre_de_logements",
        "consommation_annuelle_totale_de_l_adresse_mwh", "conso_par_logement_MWh",
        "conso_par_logement_kWh",
    )


def plausible_certificates(spark, base_dir):
    """Plausible dwelling certificates only."""
    return prepare.plausible_certificates(raw_certificates(spark, base_dir))


def theoretical_consumption(spark, base_dir):
    """Each certificate's estimate per dwelling and per m2."""
    out = prepare.theoretical_consumption(raw_certificates(spark, base_dir))
    return out.select("numero_dpe", "conso_theorique_logement_kwh_an", "conso_theorique_kwh_m2_an")


def parse_certificate_dates(spark, base_dir):
    """The five certificate dates parsed strictly, and the certificate year."""
    out = prepare.parse_certificate_dates(raw_certificates(spark, base_dir))
    return out.select("numero_dpe", *schemas.CERTIFICATE_DATES, "annee_dpe")


def rank_labels(spark, base_dir):
    """Energy and greenhouse classes ranked 1 (A) to 7 (G)."""
    out = prepare.rank_labels(raw_certificates(spark, base_dir))
    return out.select("numero_dpe", "etiquette_dpe", "etiquette_dpe_num", "etiquette_ges", "etiquette_ges_num")


def meter_address_keys(spark, base_dir):
    """The meter-profile address key of every meter row."""
    out = prepare.meter_address_keys(raw_meter(spark, base_dir))
    return out.select("annee", "adresse", "code_commune", "adresse_clean")


def certificate_address_keys(spark, base_dir):
    """Each certificate's address source and certificate-profile key."""
    out = prepare.certificate_address_keys(raw_certificates(spark, base_dir))
    return out.select("numero_dpe", "adresse_ban", "adresse_brut", "adresse_source", "adresse_clean")


def link_keys(spark, base_dir):
    """Repair-profile and link-profile keys of certificate labels."""
    out = prepare.link_keys(raw_certificates(spark, base_dir))
    return out.select("numero_dpe", "adresse_ban", "key_repair", "key_link")


def reconstruct_addresses(spark, base_dir):
    """Addresses rebuilt from certificates' raw street text, postcode and town."""
    out = prepare.reconstruct_addresses(raw_certificates(spark, base_dir))
    return out.select("numero_dpe", "adresse_reconstruite")


def distinct_addresses(spark, base_dir):
    """The geocoding work list: distinct cleaned meter keys."""
    return linkage.distinct_addresses(clean_meter(spark, base_dir))


def address_change_rate(spark, base_dir):
    """How often normalising the meter's own address text differs from the built key."""
    return linkage.address_change_rate(clean_meter(spark, base_dir))


def duplicate_report(spark, base_dir):
    """Report of whole-row repeats; the de-duplicated table is written too."""
    dedup, report = linkage.duplicate_report(raw_meter(spark, base_dir))
    write_table(dedup, stage_path(spark, input_tag(base_dir), "stage", "meter_dedup"))
    return report


def sample_rows(spark, base_dir, n: int = 1000, seed: int = 42):
    """A reproducible sample of ``n`` distinct meter keys for a geocoding trial."""
    from wattgap.operators.features import sample_rows as sample

    return sample(distinct_addresses(spark, base_dir), n, seed, ["adresse_clean"])


# ---------------------------------------------------------------------------
# Geocoding
# ---------------------------------------------------------------------------


def flatten_geocode_responses(spark, base_dir):
    """Stored geocoder responses flattened to geocode rows from the first feature."""
    flat = geocoding.flatten_geocode_responses(read_table(spark, base_dir, "geocode_responses"))
    return flat.drop("http_status")


def append_new_geocodes(store: str, results: DataFrame) -> DataFrame:
    """Append rows for keys not yet stored at ``store``; return the stored table.

    The anti-join against what is stored makes a rerun, or a restart after
    an interrupted run, add nothing twice: an append is committed whole or
    not at all, and committed keys are skipped next time.
    """
    spark = results.sparkSession
    if path_exists(spark, store):
        stored = spark.read.schema(schemas.GEOCODES).parquet(store)
        fresh = results.join(stored.select("adresse_clean"), "adresse_clean", "left_anti")
    else:
        fresh = results
    fresh.select(*[F.col(f.name).cast(f.dataType) for f in schemas.GEOCODES.fields]).write.mode(
        "append"
    ).parquet(store)
    return spark.read.schema(schemas.GEOCODES).parquet(store)


def _store_for(spark: SparkSession, base_dir: str, name: str) -> str:
    return shared_path(spark, name, input_tag(base_dir))


def geocode_meter_addresses(spark, base_dir, store: str | None = None):
    """Geocode the distinct meter keys not yet in the store and append them."""
    store = store or _store_for(spark, base_dir, "meter_geocodes")
    work = linkage.distinct_addresses(clean_meter(spark, base_dir))
    if path_exists(spark, store):
        done = spark.read.schema(schemas.GEOCODES).parquet(store).select("adresse_clean")
        work = work.join(done, "adresse_clean", "left_anti")
    gazetteer = read_table(spark, base_dir, "gazetteer")
    results = geocoding.geocode_addresses(work, gazetteer).withColumn(
        "geocoded_at", F.current_timestamp()
    )
    stored = append_new_geocodes(store, results)
    return stored.select(*geocoding.OUTPUT_COLUMNS)


def append_geocodes(spark, base_dir, store: str | None = None):
    """The geocode table with the latest stored response of every new key; only these are stored."""
    store = store or stage_path(spark, input_tag(base_dir), "geocode_store")
    known = stored_geocodes(spark, base_dir)
    flat = geocoding.flatten_geocode_responses(read_table(spark, base_dir, "geocode_responses"))
    latest = geocoding.latest_responses(flat).withColumnRenamed("received_at", "geocoded_at")
    new = latest.drop("http_status").join(known.select("adresse_clean"), "adresse_clean", "left_anti")
    return known.unionByName(append_new_geocodes(store, new))


# ---------------------------------------------------------------------------
# Label repair and address sets
# ---------------------------------------------------------------------------


def repaired_certificates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Certificates with ``adresse_ban_repaired`` added."""
    return linkage.repair_addresses(raw_certificates(spark, base_dir), stored_geocodes(spark, base_dir))


def repair_certificate_addresses(spark, base_dir):
    """Certificates with repaired labels; the corrected table is written too."""
    path = stage_path(spark, input_tag(base_dir), "stage", "certificates_repaired")
    write_table(repaired_certificates(spark, base_dir), path)
    return spark.read.parquet(path).select("numero_dpe", "adresse_ban_repaired")


def shared_labels(spark, base_dir):
    """Raw labels present among both geocodes and certificates, and their number."""
    return linkage.shared_labels(stored_geocodes(spark, base_dir), raw_certificates(spark, base_dir))


def shared_keys(spark, base_dir):
    """Link keys shared by geocode labels and certificate labels."""
    return linkage.shared_keys(stored_geocodes(spark, base_dir), raw_certificates(spark, base_dir))


def _overlap_sides(spark, base_dir):
    """The keys shared before or after label repair, and on which side; the table and its counts are written."""
    geo = linkage.link_key_set(stored_geocodes(spark, base_dir), "adress_ban")
    before = geo.intersect(linkage.link_key_set(raw_certificates(spark, base_dir), "adresse_ban"))
    after = geo.intersect(linkage.link_key_set(repaired_certificates(spark, base_dir), "adresse_ban_repaired"))
    out = stage_path(spark, input_tag(base_dir), "stage")
    write_table(linkage.overlap_sides(before, after), f"{out}/overlap")
    sides = spark.read.parquet(f"{out}/overlap")
    write_table(linkage.overlap_counts(sides), f"{out}/overlap_counts")
    return sides, spark.read.parquet(f"{out}/overlap_counts")


def overlap_diff(spark, base_dir):
    """Shared keys gained or lost by repairing certificate labels; the numbers are written beside them."""
    return linkage.overlap_diff(_overlap_sides(spark, base_dir)[0])


def overlap_counts(spark, base_dir):
    """Numbers of shared keys before and after repair, and of keys gained and lost."""
    return _overlap_sides(spark, base_dir)[1]


def restrict_to_shared(spark, base_dir):
    """Certificates whose label's link key is shared with the geocodes."""
    cert = raw_certificates(spark, base_dir)
    shared = linkage.shared_keys(stored_geocodes(spark, base_dir), cert)
    return linkage.restrict_to_shared(cert, shared, "adresse_ban")


def first_per_address(spark, base_dir):
    """Per link key: the smallest certificate number and the key's row count."""
    cert = raw_certificates(spark, base_dir).select("numero_dpe", "adresse_ban")
    firsts = linkage.first_per_key(cert, "adresse_ban", ["numero_dpe"])
    return firsts.select("key_link", "numero_dpe", "n_rows")


def intersect_linkable_addresses(spark, base_dir):
    """Shared keys after repair, with one geocode row and one certificate row per key written."""
    geo = stored_geocodes(spark, base_dir)
    # The repaired table feeds both the key set and the per-key selection.
    cert = materialize(repaired_certificates(spark, base_dir))
    shared = linkage.link_key_set(geo, "adress_ban").intersect(
        linkage.link_key_set(cert, "adresse_ban_repaired")
    )
    geo_first = linkage.first_per_key(
        linkage.restrict_to_shared(geo, shared, "adress_ban"), "adress_ban", ["geocoded_at", "adresse_clean"]
    )
    cert_first = linkage.first_per_key(
        linkage.restrict_to_shared(cert, shared, "adresse_ban_repaired"), "adresse_ban_repaired", ["numero_dpe"]
    )
    out_dir = stage_path(spark, input_tag(base_dir), "linkable")
    write_table(shared.orderBy("adresse"), f"{out_dir}/shared_keys")
    write_table(geo_first, f"{out_dir}/geocodes_first")
    write_table(cert_first, f"{out_dir}/certificates_first")
    g = spark.read.parquet(f"{out_dir}/geocodes_first").select(
        F.col("key_link").alias("adresse"), F.col("n_rows").alias("n_geocode_rows")
    )
    c = spark.read.parquet(f"{out_dir}/certificates_first").select(
        F.col("key_link").alias("adresse"), F.col("n_rows").alias("n_certificate_rows")
    )
    return g.join(c, "adresse").orderBy("adresse")


# ---------------------------------------------------------------------------
# Meter years, pairing and the linked table
# ---------------------------------------------------------------------------


def enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geocodes left-joined to cleaned meter rows on the address key (all columns)."""
    return linkage.enrich_geocodes(stored_geocodes(spark, base_dir), clean_meter(spark, base_dir))


def enrich_geocodes(spark, base_dir):
    """Geocodes with their meter rows attached (geocodes without meter rows kept)."""
    return enriched(spark, base_dir).select(
        "adresse_clean", "adress_ban", "ban_id", "ban_score", "annee", "adresse", "nom_commune",
        "nombre_de_logements", "conso_par_logement_kWh",
    )


def join_coverage(spark, base_dir):
    """Rows of the geocode-meter join with and without a meter row."""
    return linkage.join_coverage(enriched(spark, base_dir))


def dated_certificates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Certificates with parsed dates and certificate year."""
    return prepare.parse_certificate_dates(raw_certificates(spark, base_dir))


def pair_years(spark, base_dir):
    """Greedy nearest-year pairs of meter and certificate years per address label."""
    return linkage.pair_years(enriched(spark, base_dir), dated_certificates(spark, base_dir))


def expand_pairs(spark, base_dir):
    """Every meter row times every certificate row of each paired address and years."""
    meter = enriched(spark, base_dir)
    cert = dated_certificates(spark, base_dir)
    out = linkage.expand_pairs(linkage.pair_years(meter, cert), meter, cert)
    return out.select(
        "address_ban", "annee_enedis", "annee_ademe_matched", "enedis_adresse_clean",
        "enedis_conso_par_logement_kWh", "enedis_nombre_de_logements", "ademe_numero_dpe",
        "ademe_etiquette_dpe", "ademe_conso_5_usages_ef",
    )


def link(
    meter_clean: DataFrame,
    geocodes: DataFrame,
    certificates: DataFrame,
    one_per_address: bool = True,
) -> DataFrame:
    """The linked table: each meter row of a paired year with its certificate; repeated meter rows all count.

    Empty certificate labels are repaired from the geocode labels; only
    addresses whose link key appears on both sides are kept (one geocode and
    one certificate per key by default: earliest geocode, smallest
    certificate number); meter years are attached to the geocodes, paired
    with certificate years, expanded, and renamed to the linked schema.
    """
    cert = linkage.repair_addresses(certificates, geocodes)
    cert = cert.withColumn("adresse_ban", F.col("adresse_ban_repaired")).drop("adresse_ban_repaired")
    return link_repaired(meter_clean, geocodes, cert, one_per_address)


def link_repaired(
    meter_clean: DataFrame,
    geocodes: DataFrame,
    cert: DataFrame,
    one_per_address: bool = True,
) -> DataFrame:
    """:func:`link` for certificates whose labels are already repaired."""
    shared = linkage.link_key_set(geocodes, "adress_ban").intersect(
        linkage.link_key_set(cert, "adresse_ban")
    )
    geo = linkage.restrict_to_shared(geocodes, shared, "adress_ban")
    cert = linkage.restrict_to_shared(cert, shared, "adresse_ban")
    if one_per_address:
        geo = linkage.first_per_key(geo, "adress_ban", ["geocoded_at", "adresse_clean"]).drop(
            "key_link", "n_rows"
        )
        cert = linkage.first_per_key(cert, "adresse_ban", ["numero_dpe"]).drop("key_link", "n_rows")
    # Both sides feed the year pairing and the expansion: store each once.
    meter = materialize(linkage.enrich_geocodes(geo, meter_clean))
    cert = materialize(prepare.parse_certificate_dates(cert))
    pairs = linkage.pair_years(meter, cert)
    return linkage.conform_matched(linkage.expand_pairs(pairs, meter, cert))


def write_linked(meter_clean: DataFrame, geocodes: DataFrame, certificates: DataFrame, out_dir: str) -> DataFrame:
    """Build the linked table from its three inputs and write it under ``out_dir``.

    The repaired certificates are written once and read back: every later
    step reads them, and the stored copy cuts the lineage of the repair join.
    """
    spark = meter_clean.sparkSession
    repaired = linkage.repair_addresses(certificates, geocodes)
    repaired = repaired.withColumn("adresse_ban", F.col("adresse_ban_repaired")).drop("adresse_ban_repaired")
    write_table(repaired, f"{out_dir}/linked_certificates")
    out = link_repaired(meter_clean, geocodes, spark.read.parquet(f"{out_dir}/linked_certificates"))
    write_table(out, f"{out_dir}/linked")
    return spark.read.schema(schemas.LINKED).parquet(f"{out_dir}/linked")


def link_records(spark, base_dir):
    """Build the linked table from the raw tables and write it as a stage output."""
    return write_linked(
        clean_meter(spark, base_dir),
        stored_geocodes(spark, base_dir),
        raw_certificates(spark, base_dir),
        stage_path(spark, input_tag(base_dir), "stage"),
    )


def conform_matched(spark, base_dir):
    """Expanded pairs renamed to the linked table's schema."""
    meter = enriched(spark, base_dir)
    cert = dated_certificates(spark, base_dir)
    return linkage.conform_matched(linkage.expand_pairs(linkage.pair_years(meter, cert), meter, cert))
