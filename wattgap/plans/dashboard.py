"""Dashboard jobs: every report read from the published linked table.

Each job takes a Spark session and the folder holding the input tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgap.operators import features, neighbours, renovation, stats
from wattgap.sources.files import read_back, write_table
from wattgap.sources.storage import input_tag, stage_path
from wattgap.sources.tables import load_linked_table, read_table
from wattgap import schemas


def linked(spark: SparkSession, base_dir: str) -> DataFrame:
    """The linked table as the dashboard reads it (no row dropped)."""
    return load_linked_table(read_table(spark, base_dir, "linked_dwellings"))


def analysed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analysed rows: valid pairs, trimmed estimate, gap columns.

    The positivity test is stated once more on the stored columns so that
    the Parquet scan receives it; valid pairs are never NaN, so the light
    coercion of the linked table does not change which rows pass.
    """
    raw = read_table(spark, base_dir, "linked_dwellings")
    positive = raw.where((F.col("conso_logement_kwh") > 0) & (F.col("conso_5_usages_ef") > 0))
    return features.gap_features(load_linked_table(positive))


def segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analysed rows under the default segment selection."""
    return features.filter_segment(analysed(spark, base_dir))


def load_linked(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published linked table, every row kept, pairing years and surface numeric, NaN as NULL."""
    return linked(spark, base_dir)


def export_stage_table(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the linked table as a stage output and read it back."""
    path = stage_path(spark, input_tag(base_dir), "export", "linked_dwellings." + fmt)
    write_table(linked(spark, base_dir), path, fmt)
    return read_back(spark, path, schemas.LINKED, fmt)


def valid_pairs(spark, base_dir):
    """Linked rows whose measured and estimated consumption are both present and positive."""
    return features.valid_pairs(linked(spark, base_dir))


def trim_upper_quantile(spark, base_dir):
    """Valid rows with the estimate at or below its exact 99.5th percentile."""
    return features.trim_upper_quantile(features.valid_pairs(linked(spark, base_dir)))


def trim_quantile_band(spark, base_dir):
    """Valid rows with measured and estimated consumption inside their 1st-99th percentile bands."""
    return features.trim_quantile_band(features.valid_pairs(linked(spark, base_dir)))


def gap_features(spark, base_dir):
    """Analysed rows: valid, trimmed, with gap, relative gap, ratio and per-m2 columns."""
    return analysed(spark, base_dir)


def gap_features_approx(spark, base_dir):
    """Analysed rows with a sketch 99.5th-percentile cut, for very large inputs."""
    return features.gap_features_approx(linked(spark, base_dir))


def filter_segment(spark, base_dir):
    """Analysed rows under the default dashboard selection (region, type, period known; class A-G)."""
    return segment(spark, base_dir)


def address_detail(spark, base_dir):
    """Per address row: certificate year, class, estimate and measured value, sorted by address and year."""
    return features.address_detail(analysed(spark, base_dir))


def ratio_by_class_rows(spark, base_dir):
    """Analysed rows with a class and a ratio, for a per-class ratio distribution."""
    return features.ratio_by_class_rows(analysed(spark, base_dir))


def usages_long(spark, base_dir):
    """One row per linked row and end use present: class, end use, consumption."""
    return features.usages_long(linked(spark, base_dir))


def search_addresses(spark, base_dir, pattern: str = "allée"):
    """Linked rows whose address matches ``pattern``, ignoring case but not accents."""
    rows = features.search_addresses(linked(spark, base_dir), pattern)
    return rows.select("address_ban", "numero_dpe", "annee_enedis", "annee_dpe_matched", "etiquette_dpe")


def facet_values(spark, base_dir):
    """Selectable values of each dashboard facet, cascading from region to class."""
    return features.facet_values(analysed(spark, base_dir))


def overview_kpis(spark, base_dir):
    """Headline counts: linked rows, analysed rows, distinct addresses."""
    return stats.overview_kpis(linked(spark, base_dir), analysed(spark, base_dir))


def describe_gaps(spark, base_dir):
    """Distribution (count, mean, std, min, quartiles, max) of measured, estimate, gap, relative gap and ratio."""
    return stats.describe_gaps(analysed(spark, base_dir))


def global_bias(spark, base_dir):
    """Mean and spread of the gap and the mean real-to-estimate ratio."""
    return stats.global_bias(analysed(spark, base_dir))


def gap_by_class(spark, base_dir):
    """Per energy class: counts, means, exact medians and spread of the gap, ratios."""
    return stats.gap_by_class(analysed(spark, base_dir))


def gap_by_class_approx(spark, base_dir):
    """Per energy class gap table with sketch medians."""
    return stats.gap_by_class(analysed(spark, base_dir), approx=True)


def gap_by_building_type(spark, base_dir):
    """Per building type: counts, means, spread of the gap, mean ratio."""
    return stats.gap_by_building_type(analysed(spark, base_dir))


def gap_by_period(spark, base_dir):
    """Per construction period: counts, means, spread of the gap, mean ratio."""
    return stats.gap_by_period(analysed(spark, base_dir))


def segment_summary(spark, base_dir):
    """Per region and building type: means, gap quartiles, bias in percent and its direction."""
    return stats.segment_summary(analysed(spark, base_dir))


def address_yearly_means(spark, base_dir):
    """Per address and certificate year: mean estimate and mean measured consumption."""
    return stats.address_yearly_means(analysed(spark, base_dir))


def address_means(spark, base_dir):
    """Per address: mean estimate and mean measured consumption over all years."""
    return stats.address_means(analysed(spark, base_dir))


def region_means(spark, base_dir):
    """Per region: mean estimate and mean measured consumption per dwelling."""
    return stats.region_means(analysed(spark, base_dir))


def gap_histogram(spark, base_dir):
    """Histogram of the gap in 45 equal-width bins over its observed range."""
    return stats.gap_histogram(analysed(spark, base_dir))


def consumption_by_class(spark, base_dir):
    """Per class after the default selection: dwellings, mean and spread of measured use, rounded."""
    return stats.consumption_by_class(segment(spark, base_dir))


def consumption_by_class_by_region(spark, base_dir):
    """The per-class consumption table for every region at once."""
    return stats.consumption_by_class(segment(spark, base_dir), by=["code_region"])


def class_gains(spark, base_dir):
    """Mean measured saving between every ordered pair of classes."""
    return renovation.class_gains(segment(spark, base_dir))


def class_gains_by_region(spark, base_dir):
    """Class-to-class measured savings within every region."""
    return renovation.class_gains(segment(spark, base_dir), by=["code_region"])


def renovation_payback(spark, base_dir):
    """Cost, yearly saving and payback for every dwelling to score and every better class."""
    dwellings = read_table(spark, base_dir, "dwellings_to_score")
    return renovation.renovation_payback(dwellings, class_gains(spark, base_dir))


def plan_renovations_by_region(spark, base_dir):
    """Per region, the dwellings to renovate in order of payback, with cost and yearly saving reached so far."""
    dwellings = read_table(spark, base_dir, "dwellings_to_score")
    return renovation.plan_by_region(renovation_payback(spark, base_dir), dwellings)


def class_change_payback_by_region(spark, base_dir):
    """Per region, saving, cost and payback of each upgrade for an 80 m2 dwelling."""
    return renovation.class_change_payback(class_gains_by_region(spark, base_dir), by=["code_region"])


def top_addresses(spark, base_dir):
    """The five addresses with the most linked rows."""
    return features.top_addresses(linked(spark, base_dir))


def scatter_sample(spark, base_dir):
    """Estimate-versus-measured points: all analysed rows, or a reproducible 5,000-row sample."""
    return features.scatter_sample(analysed(spark, base_dir))


def regression_metrics(spark, base_dir):
    """MAE, RMSE and R2 of the certificate estimate as a predictor of measured use."""
    return stats.regression_metrics(analysed(spark, base_dir), "conso_reelle_kwh", "conso_dpe_kwh")


# The stored tables behind the dashboard, each built from the analysed rows.
DASHBOARD_TABLES = (
    "gap_features",
    "overview_kpis",
    "describe_gaps",
    "global_bias",
    "gap_by_class",
    "gap_by_building_type",
    "gap_by_period",
    "region_means",
    "gap_histogram",
    "consumption_by_class",
    "class_gains",
    "facet_values",
)


def refresh_dashboard_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute and store every dashboard table in one batch run.

    The analysed rows are computed once, written, and every report reads
    that stored table, so the exact quantile trim runs a single time.
    """
    out_dir = out_dir or stage_path(spark, input_tag(base_dir), "dashboard")
    rows = linked(spark, base_dir)
    write_table(features.gap_features(rows), f"{out_dir}/gap_features")
    kept = spark.read.parquet(f"{out_dir}/gap_features")
    seg = features.filter_segment(kept)
    builders = {
        "overview_kpis": lambda: stats.overview_kpis(rows, kept),
        "describe_gaps": lambda: stats.describe_gaps(kept),
        "global_bias": lambda: stats.global_bias(kept),
        "gap_by_class": lambda: stats.gap_by_class(kept),
        "gap_by_building_type": lambda: stats.gap_by_building_type(kept),
        "gap_by_period": lambda: stats.gap_by_period(kept),
        "region_means": lambda: stats.region_means(kept),
        "gap_histogram": lambda: stats.gap_histogram(kept),
        "consumption_by_class": lambda: stats.consumption_by_class(seg),
        "class_gains": lambda: renovation.class_gains(seg),
        "facet_values": lambda: features.facet_values(kept),
    }
    for name, build in builders.items():
        write_table(build(), f"{out_dir}/{name}")
    counts = None
    for name in DASHBOARD_TABLES:
        one = spark.read.parquet(f"{out_dir}/{name}").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows")
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def compare_with_neighbours(spark, base_dir):
    """Each address's measured consumption per dwelling beside that of the ten nearest addresses."""
    return neighbours.compare_with_neighbours(read_table(spark, base_dir, "linked_dwellings"))
