"""Reports over the analysed rows: distributions, biases and segment tables.

Grouped reports drop NULL keys and sort by key. Means and spreads are
partial aggregates (combined map-side before the shuffle); medians and
quartiles are exact and computed without holding a whole group in one task
(see :mod:`wattgap.operators.quantiles`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgap.operators.features import EST, REAL
from wattgap.operators.quantiles import approx_quantiles, exact_quantiles

GAP = "ecart_kwh_logement"
REL = "ecart_relatif"
RATIO = "ratio_reel_sur_dpe"
DESCRIBED = (REAL, EST, GAP, REL, RATIO)


def overview_kpis(linked: DataFrame, analysed: DataFrame) -> DataFrame:
    """Linked rows, analysed rows, distinct non-NULL addresses before cleaning."""
    totals = linked.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("address_ban").alias("n_addresses")
    )
    kept = analysed.agg(F.count(F.lit(1))).scalar()
    return totals.select("n_rows", kept.alias("n_analysed"), "n_addresses")


def describe_gaps(analysed: DataFrame, variables: Sequence[str] = DESCRIBED) -> DataFrame:
    """count, mean, std, min, quartiles and max of each present variable."""
    present = [v for v in variables if v in analysed.columns]
    long = analysed.select(*[F.col(v).cast("double") for v in present]).unpivot(
        [], present, "variable", "value"
    )
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    moments = long.groupBy("variable").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["variable"], ["q25", "q50", "q75"])
    order = F.array_position(F.array(*[F.lit(v) for v in present]), F.col("variable"))
    return (
        moments.join(quartiles, "variable")
        .orderBy(order)
        .select("variable", "count", "mean", "std", "min", "q25", "q50", "q75", "max")
    )


def global_bias(analysed: DataFrame) -> DataFrame:
    """Mean and sample std of the gap, and the mean of ratios."""
    return analysed.agg(
        F.avg(GAP).alias("biais_moyen_kwh"),
        F.stddev_samp(GAP).alias("std_biais_kwh"),
        F.avg(RATIO).alias("ratio_moyen"),
    )


def _gap_moments(df: DataFrame, key: str) -> DataFrame:
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(REAL).alias("conso_reelle_moy"),
            F.avg(EST).alias("conso_dpe_moy"),
            F.avg(GAP).alias("ecart_moy_kwh"),
            F.stddev_samp(GAP).alias("ecart_std_kwh"),
            F.avg(RATIO).alias("ratio_moy"),
        )
    )


def _empty_like(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    return df.select(
        F.lit(None).cast("string").alias(key),
        F.lit(None).cast("bigint").alias("n"),
        *[F.lit(None).cast("double").alias(c) for c in cols],
    ).limit(0)


def _medians(df: DataFrame, key: str, approx: bool) -> DataFrame:
    long = (
        df.where(F.col(key).isNotNull())
        .select(key, F.col(GAP).alias("ecart_med_kwh"), F.col(RATIO).alias("ratio_med"))
        .unpivot([key], ["ecart_med_kwh", "ratio_med"], "_var", "_val")
    )
    if approx:
        med = approx_quantiles(long, "_val", [0.5], [key, "_var"], ["_med"])
    else:
        med = exact_quantiles(long, "_val", [0.5], [key, "_var"], ["_med"])
    return med.groupBy(key).agg(
        F.max(F.when(F.col("_var") == "ecart_med_kwh", F.col("_med"))).alias("ecart_med_kwh"),
        F.max(F.when(F.col("_var") == "ratio_med", F.col("_med"))).alias("ratio_med"),
    )


def gap_by_class(analysed: DataFrame, key: str = "etiquette_dpe", approx: bool = False) -> DataFrame:
    """Per class: count, means, exact medians and spread of the gap, ratios."""
    cols = [
        "conso_reelle_moy", "conso_dpe_moy", "ecart_moy_kwh", "ecart_med_kwh",
        "ecart_std_kwh", "ratio_moy", "ratio_med",
    ]
    if key not in analysed.columns:
        return _empty_like(analysed, key, cols)
    out = _gap_moments(analysed, key).join(_medians(analysed, key, approx), key, "left")
    return out.select(key, "n", *cols).orderBy(key)


def gap_by_column(analysed: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``: count, means, mean and spread of the gap, ratio."""
    cols = ["conso_reelle_moy", "conso_dpe_moy", "ecart_moy_kwh", "ecart_std_kwh", "ratio_moy"]
    if key not in analysed.columns:
        return _empty_like(analysed, key, cols)
    return _gap_moments(analysed, key).select(key, "n", *cols).orderBy(key)


def gap_by_building_type(analysed: DataFrame) -> DataFrame:
    """Gap table per building type."""
    return gap_by_column(analysed, "type_batiment")


def gap_by_period(analysed: DataFrame) -> DataFrame:
    """Gap table per construction period."""
    return gap_by_column(analysed, "periode_construction")


def segment_summary(analysed: DataFrame, by: Sequence[str] = ("code_region", "type_batiment")) -> DataFrame:
    """Figures of the gap per segment: means, quartiles, bias in percent."""
    by = list(by)
    rows = analysed
    for k in by:
        rows = rows.where(F.col(k).isNotNull())
    moments = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(REAL).alias("conso_reelle_moy"),
        F.avg(EST).alias("conso_dpe_moy"),
        F.avg(GAP).alias("ecart_moy"),
        F.avg(RATIO).alias("ratio_moy"),
    )
    quartiles = exact_quantiles(rows, GAP, [0.25, 0.5, 0.75], by, ["ecart_q25", "ecart_q50", "ecart_q75"])
    if by:
        out = moments.join(quartiles, by, "left")
    else:
        q = quartiles.first() or {}
        out = moments.select("*", *[F.lit(q[c] if q else None).cast("double").alias(c) for c in ("ecart_q25", "ecart_q50", "ecart_q75")])
    out = out.withColumns(
        {
            "ratio_pct": (F.col("ratio_moy") - 1) * 100,
            "ecart_abs_moy": F.abs("ecart_moy"),
            "direction": F.when(F.col("ecart_moy") < 0, "below").otherwise("above"),
        }
    )
    cols = [
        *by, "n", "conso_reelle_moy", "conso_dpe_moy", "ecart_moy", "ratio_moy",
        "ecart_q25", "ecart_q50", "ecart_q75", "ratio_pct", "ecart_abs_moy", "direction",
    ]
    return out.select(*cols).orderBy(*by) if by else out.select(*cols)


def means_by(analysed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean estimate and mean measured consumption per non-NULL key."""
    rows = analysed
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return (
        rows.groupBy(*keys)
        .agg(F.avg(EST).alias("conso_dpe_moy"), F.avg(REAL).alias("conso_reelle_moy"))
        .orderBy(*keys)
    )


def address_yearly_means(
    analysed: DataFrame, addresses: Sequence[str] | None = None, years: Sequence[int] | None = None
) -> DataFrame:
    """Mean estimate and measured value per address and certificate year."""
    rows = analysed
    if addresses is not None:
        rows = rows.where(F.col("address_ban").isin(*addresses))
    if years is not None:
        rows = rows.where(F.col("annee_dpe_matched").isin(*years))
    return means_by(rows, ["address_ban", "annee_dpe_matched"])


def address_means(analysed: DataFrame, addresses: Sequence[str] | None = None) -> DataFrame:
    """Mean estimate and measured value per address, over all its rows."""
    rows = analysed if addresses is None else analysed.where(F.col("address_ban").isin(*addresses))
    return means_by(rows, ["address_ban"])


def region_means(analysed: DataFrame) -> DataFrame:
    """Mean estimate and measured value per region (codes compared as text)."""
    return means_by(analysed, ["code_region"])


def gap_histogram(analysed: DataFrame, bins: int = 45, col: str = GAP) -> DataFrame:
    """Equal-width histogram over [min, max]; the maximum falls in the last bin."""
    x = analysed.select(F.col(col).alias("_x")).where(F.col("_x").isNotNull())
    rng = x.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"), F.count(F.lit(1)).alias("_n"))
    rng = rng.where(F.col("_n") > 0).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    r = rng.select(F.struct("_lo", "_hi", "_w")).scalar()
    lo, hi, w = r["_lo"], r["_hi"], r["_w"]
    bin_of = F.when(lo == hi, F.lit(1)).otherwise(
        F.least(F.floor((F.col("_x") - lo) / w) + 1, F.lit(bins))
    ).cast("int")
    counts = x.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    same = F.col("_lo") == F.col("_hi")
    grid = rng.select(
        "*",
        F.explode(F.when(same, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
    )
    out = grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        F.when(same, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_low"),
        F.when(same, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_high"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
    return out.orderBy("bin")


def consumption_by_class(segment: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per class (and segment of ``by``): dwellings with a measured value, its
    mean and sample spread, rounded half to even to whole kWh."""
    keys = [*by, "etiquette_dpe"]
    rows = segment
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return (
        rows.groupBy(*keys)
        .agg(
            F.count(REAL).alias("nombre_de_logement"),
            F.bround(F.avg(REAL), 0).alias("conso_moy_kwh"),
            F.bround(F.stddev_samp(REAL), 0).alias("std"),
        )
        .orderBy(*keys)
    )


def regression_metrics(scored: DataFrame, actual: str, predicted: str, count_name: str = "n") -> DataFrame:
    """MAE, RMSE and R2 = 1 - SSE/SST over rows with both values."""
    rows = scored.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    err = F.col(actual) - F.col(predicted)
    agg = rows.agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"),
        F.count(F.lit(1)).alias(count_name),
        F.var_pop(actual).alias("_var"),
    )
    sst = F.col("_var") * F.col(count_name)
    return agg.select(
        "mae",
        "rmse",
        F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2"),
        F.col(count_name).cast("bigint").alias(count_name),
    )
