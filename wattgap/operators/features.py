"""Analysed rows of the linked table and the row-level views behind charts.

``gap_features`` is the shared input of most reports: linked rows whose
measured (``conso_reelle_kwh``) and estimated (``conso_dpe_kwh``) yearly
consumption are both positive, with the estimate trimmed at its global
99.5th percentile, plus the gap columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgap import schemas
from wattgap.functions.labels import CLASSES
from wattgap.operators.quantiles import approx_quantiles, exact_quantiles
from wattgap.sources.tables import require_columns

REAL = "conso_reelle_kwh"
EST = "conso_dpe_kwh"


def _finite(col: Column) -> Column:
    return F.when(col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)


def valid_pairs(linked: DataFrame) -> DataFrame:
    """Rows whose measured and estimated consumption are present and > 0.

    Adds ``conso_reelle_kwh`` (per-dwelling measured) and ``conso_dpe_kwh``
    (certificate estimate); NULL or NaN in either drops the row.
    """
    require_columns(linked.columns, ("conso_logement_kwh", "conso_5_usages_ef"), "linked table")
    real = _finite(F.col("conso_logement_kwh"))
    est = _finite(F.col("conso_5_usages_ef"))
    return linked.where((real > 0) & (est > 0)).withColumns(
        {REAL: F.col("conso_logement_kwh"), EST: F.col("conso_5_usages_ef")}
    )


def trim_upper_quantile(valid: DataFrame, col: str = EST, q: float = 0.995) -> DataFrame:
    """Keep rows with ``col`` at or below its exact global q-quantile."""
    cut = exact_quantiles(valid, col, [q]).first()
    return valid.where(F.col(col) <= (cut[0] if cut else None))


def trim_upper_quantile_approx(valid: DataFrame, col: str = EST, q: float = 0.995) -> DataFrame:
    """As :func:`trim_upper_quantile` with a sketch cut (rank error 1e-4)."""
    cut = approx_quantiles(valid, col, [q], names=["_cut"]).select("_cut").scalar()
    return valid.where(F.col(col) <= cut)


def trim_quantile_band(
    valid: DataFrame, cols: Sequence[str] = (REAL, EST), lo: float = 0.01, hi: float = 0.99
) -> DataFrame:
    """Keep rows with every ``cols`` value inside its [lo, hi] quantile band.

    All bounds come from the same input, not one after the other.
    """
    cond = F.lit(True)
    for c in cols:
        band = exact_quantiles(valid, c, [lo, hi]).first()
        cond = cond & F.col(c).between(*(band or (None, None)))
    return valid.where(cond)


def add_gap_columns(trimmed: DataFrame) -> DataFrame:
    """Gap, relative gap, ratio and per-m2 consumption; unusable rows dropped."""
    real, est = F.col(REAL), F.col(EST)
    cols = {
        "ecart_kwh_logement": _finite(real - est),
        "ecart_relatif": _finite(F.try_divide(real - est, est)),
        "ratio_reel_sur_dpe": _finite(F.try_divide(real, est)),
    }
    if "surface_habitable" in trimmed.columns:
        surface = F.col("surface_habitable")
        usable = surface.isNotNull() & (surface != 0)
        cols["conso_reelle_kwh_m2"] = _finite(F.when(usable, F.try_divide(real, surface)))
        cols["conso_dpe_kwh_m2"] = _finite(F.when(usable, F.try_divide(est, surface)))
    out = trimmed.withColumns(cols)
    return out.dropna(subset=["ecart_kwh_logement", "ecart_relatif", "ratio_reel_sur_dpe"])


def gap_features(linked: DataFrame) -> DataFrame:
    """Valid pairs, estimate trimmed at its exact 0.995-quantile, gap columns."""
    return add_gap_columns(trim_upper_quantile(valid_pairs(linked)))


def gap_features_approx(linked: DataFrame) -> DataFrame:
    """As :func:`gap_features` with a sketch cut, for very large inputs."""
    return add_gap_columns(trim_upper_quantile_approx(valid_pairs(linked)))


def filter_segment(
    df: DataFrame,
    regions: Sequence[str] | None = None,
    types: Sequence[str] | None = None,
    periods: Sequence[str] | None = None,
    classes: Sequence[str] | None = CLASSES,
) -> DataFrame:
    """AND of four selections; ``None`` selects every non-NULL value.

    An empty selection keeps no rows. Region codes compare as text.
    """

    def pick(col: str, values) -> Column:
        c = F.col(col)
        return c.isNotNull() if values is None else c.isin(*values)

    return df.where(
        pick("code_region", regions)
        & pick("type_batiment", types)
        & pick("periode_construction", periods)
        & pick("etiquette_dpe", classes)
    )


def address_detail(
    df: DataFrame, addresses: Sequence[str] | None = None, years: Sequence[int] | None = None
) -> DataFrame:
    """Certificate year, class, estimate and measured value per address row."""
    out = df.where(F.col("address_ban").isNotNull())
    if addresses is not None:
        out = out.where(F.col("address_ban").isin(*addresses))
    if years is not None:
        out = out.where(F.col("annee_dpe_matched").isin(*years))
    return out.select("address_ban", "annee_dpe_matched", "etiquette_dpe", EST, REAL).orderBy(
        F.col("address_ban").asc_nulls_last(), F.col("annee_dpe_matched").asc_nulls_last()
    )


def ratio_by_class_rows(df: DataFrame) -> DataFrame:
    """Rows with both a class and a ratio, for a per-class distribution."""
    if "etiquette_dpe" not in df.columns:
        return df.select("address_ban", "numero_dpe", "ratio_reel_sur_dpe").limit(0)
    return df.where(
        F.col("etiquette_dpe").isNotNull() & F.col("ratio_reel_sur_dpe").isNotNull()
    ).select("address_ban", "numero_dpe", "etiquette_dpe", "ratio_reel_sur_dpe")


def usages_long(df: DataFrame) -> DataFrame:
    """One row per row and end use present: (class, usage, conso_kwh)."""
    present = [c for c in schemas.END_USES if c in df.columns]
    ids = ["etiquette_dpe"] if "etiquette_dpe" in df.columns else []
    if not present:
        return df.select(
            *ids,
            F.lit(None).cast("string").alias("usage"),
            F.lit(None).cast("double").alias("conso_kwh"),
        ).limit(0)
    long = df.select(*ids, *[F.col(c).cast("double") for c in present]).unpivot(
        ids, present, "usage", "conso_kwh"
    )
    return long.where(F.col("conso_kwh").isNotNull() & ~F.isnan("conso_kwh"))


def search_addresses(df: DataFrame, pattern: str, col: str = "address_ban") -> DataFrame:
    """Rows whose address matches a regex, ignoring case but not accents."""
    return df.where(F.col(col).rlike("(?iu)" + pattern))


def hash_order(seed: int, cols: Sequence[str]) -> list[Column]:
    """A total order that depends only on row content and the seed."""
    return [F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), *[F.col(c) for c in cols]]


# Rows are bucketed by the top bits of their 64-bit ordering hash.
SAMPLE_BUCKET_BITS = 20


def sample_rows(df: DataFrame, n: int, seed: int, id_cols: Sequence[str]) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, reproducibly.

    The rows kept are the first n in the order of a seeded hash of the id
    columns, so the sample does not depend on partitioning. A plain top-n
    would merge n rows from every input partition in one task; instead the
    rows are bucketed by the top bits of the hash, the bucket counts (at
    most 2^20 rows) give the last bucket needed, and only rows up to it
    reach the final top-n.
    """
    order = hash_order(seed, id_cols)
    bucket = F.shiftright(order[0], 64 - SAMPLE_BUCKET_BITS)
    counts = df.select(bucket.alias("_b")).groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        counts.withColumn("_cum", F.sum("_c").over(running))
        .where(F.col("_cum") >= n)
        .agg(F.min("_b"))
        .scalar()
    )
    top = F.lit(2 ** (SAMPLE_BUCKET_BITS - 1) - 1)
    return df.where(bucket <= F.coalesce(last, top)).orderBy(*order).limit(n)


def scatter_sample(df: DataFrame, n_max: int = 5000, seed: int = 0) -> DataFrame:
    """Estimate-versus-measured points: all, or a reproducible n_max sample."""
    cols = ["address_ban", "numero_dpe", "etiquette_dpe", EST, REAL]
    points = df.where(F.col(EST).isNotNull() & F.col(REAL).isNotNull()).select(*cols)
    return sample_rows(points, n_max, seed, cols)


def top_addresses(df: DataFrame, k: int = 5) -> DataFrame:
    """The k addresses with the most rows, ties broken by address."""
    counts = (
        df.where(F.col("address_ban").isNotNull())
        .groupBy("address_ban")
        .agg(F.count(F.lit(1)).alias("nb_occurrences"))
    )
    return counts.orderBy(F.desc("nb_occurrences"), F.asc("address_ban")).limit(k)


def facet_values(
    df: DataFrame,
    regions: Sequence[str] | None = None,
    types: Sequence[str] | None = None,
    periods: Sequence[str] | None = None,
) -> DataFrame:
    """Selectable values per dashboard facet, cascading region > type > period > class.

    Each facet lists the values found among the rows that pass the
    selections before it (``None`` selects every non-NULL value).
    """

    def pick(col: str, values) -> Column:
        c = F.col(col)
        return c.isNotNull() if values is None else c.isin(*values)

    region = pick("code_region", regions)
    typed = region & pick("type_batiment", types)
    period = typed & pick("periode_construction", periods)
    facets = F.array(
        F.struct(F.lit("address").alias("facet"), F.col("address_ban").alias("value")),
        F.struct(
            F.lit("year").alias("facet"), F.col("annee_dpe_matched").cast("string").alias("value")
        ),
        F.struct(F.lit("region").alias("facet"), F.col("code_region").alias("value")),
        F.struct(
            F.lit("type").alias("facet"), F.when(region, F.col("type_batiment")).alias("value")
        ),
        F.struct(
            F.lit("period").alias("facet"),
            F.when(typed, F.col("periode_construction")).alias("value"),
        ),
        F.struct(
            F.lit("class").alias("facet"),
            F.when(period & F.col("etiquette_dpe").isin(*CLASSES), F.col("etiquette_dpe")).alias(
                "value"
            ),
        ),
    )
    pairs = df.select(F.inline(facets)).where(F.col("value").isNotNull()).distinct()
    return pairs.orderBy("facet", "value")
