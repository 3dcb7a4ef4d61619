"""Class-to-class savings and the payback of renovation works.

Savings are cross-sectional: the mean measured consumption of dwellings in
the start class minus that of dwellings in the target class. The gain table
has at most 7 x 6 rows per segment, so joining it to a dwelling table is a
broadcast of a bounded table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgap.functions.labels import CLASSES, class_rank, is_class, renovation_cost_per_m2
from wattgap.operators.features import REAL
from wattgap.operators.order import group_pieces, ordered_rows, running_sums

PRICE_EUR_PER_KWH = 0.20
MAX_PAYBACK_YEARS = 1000.0


def class_gains(segment: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every ordered pair of different classes with rows, per segment of ``by``."""
    by = list(by)
    rows = segment.where(is_class(F.col("etiquette_dpe")))
    for k in by:
        rows = rows.where(F.col(k).isNotNull())
    per_class = rows.groupBy(*by, "etiquette_dpe").agg(
        F.count(F.lit(1)).alias("n"), F.avg(REAL).alias("conso")
    )
    # Each start class row lists the six other classes as targets, then an
    # equi-join on (segment, target class) brings the target's figures.
    start = per_class.select(
        *by,
        F.col("etiquette_dpe").alias("classe_depart"),
        F.col("n").alias("n_depart"),
        F.col("conso").alias("conso_depart"),
        F.explode(
            F.filter(F.array(*[F.lit(c) for c in CLASSES]), lambda c: c != F.col("etiquette_dpe"))
        ).alias("classe_arrivee"),
    )
    target = per_class.select(
        *by,
        F.col("etiquette_dpe").alias("classe_arrivee"),
        F.col("n").alias("n_arrivee"),
        F.col("conso").alias("conso_arrivee"),
    )
    pairs = start.join(target, [*by, "classe_arrivee"])
    return pairs.select(
        *by,
        "classe_depart",
        "classe_arrivee",
        "n_depart",
        "n_arrivee",
        "conso_depart",
        "conso_arrivee",
        (F.col("conso_depart") - F.col("conso_arrivee")).alias("gain_kwh"),
    ).orderBy(*by, "classe_depart", "classe_arrivee")


def _payback_columns(surface, price: float) -> dict:
    n = (class_rank(F.col("classe_depart")) - class_rank(F.col("classe_arrivee"))).cast("int")
    saving = F.col("gain_kwh") * price
    cost = surface * renovation_cost_per_m2(n)
    years = F.try_divide(cost, saving)
    return {
        "n_classes": n,
        "saving_eur": saving,
        "cost_eur": cost,
        "payback_years": F.when((saving > 0) & (years < MAX_PAYBACK_YEARS), years),
    }


def renovation_payback(
    dwellings: DataFrame, gains: DataFrame, price: float = PRICE_EUR_PER_KWH
) -> DataFrame:
    """Cost, saving and payback for each dwelling and each strictly better class."""
    own = dwellings.where(is_class(F.col("etiquette_dpe"))).select(
        "dwelling_id",
        F.col("etiquette_dpe").alias("classe_depart"),
        F.col("surface_habitable").cast("double").alias("_surface"),
    )
    better = gains.where(
        class_rank(F.col("classe_arrivee")) < class_rank(F.col("classe_depart"))
    ).select("classe_depart", "classe_arrivee", "gain_kwh")
    joined = own.join(F.broadcast(better), "classe_depart")
    out = joined.withColumns(_payback_columns(F.col("_surface"), price))
    return out.select(
        "dwelling_id", "classe_arrivee", "n_classes", "gain_kwh", "saving_eur", "cost_eur",
        "payback_years",
    )


def class_change_payback(
    gains: DataFrame, by: Sequence[str] = (), surface_m2: float = 80.0, price: float = PRICE_EUR_PER_KWH
) -> DataFrame:
    """Saving, cost and payback of each upgrade for a standard dwelling."""
    by = list(by)
    better = gains.where(class_rank(F.col("classe_arrivee")) < class_rank(F.col("classe_depart")))
    out = better.withColumns(_payback_columns(F.lit(surface_m2), price))
    return out.select(
        *by, "classe_depart", "classe_arrivee", "n_classes", "gain_kwh", "saving_eur",
        "cost_eur", "payback_years",
    ).orderBy(*by, "classe_depart", "classe_arrivee")


def plan_by_region(payback: DataFrame, dwellings: DataFrame) -> DataFrame:
    """Each region's dwellings in order of payback, with cost and yearly saving up to each.

    A dwelling takes its renovation with the shortest payback (the best class
    if several are equal); those that never pay back are left out. NULL is a
    region of its own.
    """
    usable = payback.where(F.col("payback_years").isNotNull() & ~F.isnan("payback_years"))
    taken = F.min(F.struct("payback_years", "classe_arrivee", "cost_eur", "saving_eur")).alias("_taken")
    best = usable.groupBy("dwelling_id").agg(taken).select("dwelling_id", "_taken.*").join(
        dwellings.select("dwelling_id", "code_region"), "dwelling_id"
    )
    region = F.coalesce(F.concat(F.lit("="), "code_region"), F.lit(""))  # never null
    ordered = ordered_rows(best.withColumn("_region", region), "_region", ["payback_years", "dwelling_id"])
    sums = {"rang": F.lit(1).cast("long"), "cost_cumul_eur": F.col("cost_eur"), "saving_cumul_eur": F.col("saving_eur")}
    planned = running_sums(ordered, group_pieces(ordered, "_region", **sums), "_region", **sums)
    return planned.select("dwelling_id", "code_region", "classe_arrivee", "cost_eur", "saving_eur", "payback_years", *sums)


def measured_class_change(certificates: DataFrame, meter: DataFrame) -> DataFrame:
    """Mean consumption before and after a change of energy class, at addresses certified in two different years.

    ``certificates`` has ``address``, ``numero_dpe``, ``etiquette_dpe`` and the
    date ``certified``; ``meter`` has ``address``, ``annee`` and the
    consumption ``kwh``. An address counts if it has readings up to the year of
    its first certificate and from that of its last one on; each address counts
    once, whatever its number of readings.
    """
    day = F.unix_date("certified")
    spans = certificates.groupBy("address").agg(
        F.min(F.struct(day.alias("day"), "numero_dpe", F.col("etiquette_dpe").alias("label"))).alias("_first"),
        F.min(F.struct((-day).alias("day"), "numero_dpe", F.col("etiquette_dpe").alias("label"))).alias("_last"),
    )
    year = lambda days: F.year(F.date_from_unix_date(days))
    spans = spans.select(
        "address", F.col("_first.label").alias("classe_depart"), F.col("_last.label").alias("classe_arrivee"),
        year(F.col("_first.day")).alias("_from"), year(-F.col("_last.day")).alias("_to"),
    ).where("_from < _to")
    # Readings are combined per address and year first: few rows are left for each address.
    yearly = meter.groupBy("address", "annee").agg(F.sum("kwh").alias("kwh"), F.count("kwh").alias("n"))
    before, after = F.col("annee") <= F.col("_from"), F.col("annee") >= F.col("_to")
    mean = lambda when: F.try_divide(F.sum(F.when(when, F.col("kwh"))), F.sum(F.when(when, F.col("n"))))
    means = yearly.join(spans, "address").groupBy("address", "classe_depart", "classe_arrivee").agg(
        mean(before).alias("_before"), mean(after).alias("_after")
    )
    return (
        means.where("_before is not null and _after is not null")
        .groupBy("classe_depart", "classe_arrivee")
        .agg(F.count("*").alias("n_adresses"), F.avg("_before").alias("conso_depart"), F.avg("_after").alias("conso_arrivee"))
        .withColumn("gain_kwh", F.col("conso_depart") - F.col("conso_arrivee"))
        .orderBy("classe_depart", "classe_arrivee")
    )
