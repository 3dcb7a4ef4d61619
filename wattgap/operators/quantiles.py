"""Exact interpolated quantiles that never hold a whole group in one task.

The q-quantile of n values v0 <= .. <= v(n-1) is
``v(floor h) + (h - floor h) * (v(ceil h) - v(floor h))`` with ``h = (n-1) q``.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one task's memory; a class holding a third of the rows would not fit. Here
every wanted value has a range that it lies in, at first the group's least to
greatest value. While a range holds more than ``RANKED`` values, it is cut into
``CUTS`` parts, their values are counted (combined before the shuffle) and the
part with the wanted rank becomes the range. Only what is left is ranked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgap.sources.storage import stored

#: The most values that one task ranks, and the parts that a longer range is cut into.
RANKED = 1 << 16
CUTS = 1 << 12


def _clean(col: str):
    c = F.col(col).cast("double")
    return F.when(c.isNotNull() & ~F.isnan(c), c)


def _part(x: Column, lo: Column, hi: Column, logarithmic: bool) -> Column:
    """Which of ``CUTS`` parts of the range from ``lo`` to ``hi`` a value lies in; parts ascend with the values."""

    def scaled(value: Column) -> Column:
        value = F.greatest(F.least(value, F.lit(8e307)), F.lit(-8e307))  # differences stay finite
        return F.signum(value) * F.log1p(F.abs(value)) if logarithmic else value

    share = F.try_divide(scaled(x) - scaled(lo), scaled(hi) - scaled(lo))
    return F.floor(F.coalesce(share, F.lit(0.0)) * (CUTS - 1))


def _in_ranges(x: DataFrame, ranges: DataFrame, keys: list[str]) -> DataFrame:
    """The values that lie in a wanted range of their group, once for each: (keys, _x, _w)."""
    wanted = F.filter("_wanted", lambda w: (w["lo"] <= F.col("_x")) & (F.col("_x") <= w["hi"]))
    if keys:
        return x.join(ranges, keys).select(*keys, "_x", F.explode(wanted).alias("_w"))
    one = ranges.first()
    found = [] if one is None else one["_wanted"]  # one range for each quantile
    literal = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in w.asDict().items()]) for w in found])
    return x.select("_x", literal.cast(ranges.schema["_wanted"].dataType).alias("_wanted")).select("_x", F.explode(wanted).alias("_w"))


def _narrowed(x: DataFrame, ranges: DataFrame, keys: list[str], logarithmic: bool) -> DataFrame:
    """Replace every range by the part of it that holds the wanted rank."""
    w = F.col("_w")
    part = _part(F.col("_x"), w["lo"], w["hi"], logarithmic).alias("_part")
    parts = _in_ranges(x, ranges, keys).groupBy(*keys, "_w", part).agg(
        F.count("_x").alias("_n"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi")
    )
    ascending = Window.partitionBy(*keys, "_w").orderBy("_part")
    passed = F.sum("_n").over(ascending.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.coalesce(F.lead("_lo").over(ascending), w["next"])
    chosen = parts.select(*keys, "_w", "_n", "_lo", "_hi", passed.alias("_passed"), after.alias("_next")).where(
        (F.col("_passed") - F.col("_n") <= w["rank"]) & (w["rank"] < F.col("_passed"))
    )
    range_ = F.struct(
        w["q"].alias("q"), (w["rank"] - F.col("_passed") + F.col("_n")).alias("rank"), w["rest"].alias("rest"),
        F.col("_lo").alias("lo"), F.col("_hi").alias("hi"), F.col("_next").alias("next"), F.col("_n").alias("n"),
    )
    return chosen.groupBy(*keys).agg(F.collect_list(range_).alias("_wanted"))


def exact_quantiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per group of ``by`` (one row if empty) with each q-quantile.

    NULL and NaN values are ignored; a group without values, or with NULL in
    ``by``, gets no row. The ranges are counted when this is called; ``df`` is
    read once for that, and once more for every time that ranges are cut.
    """
    names, keys = list(names or [f"q{i}" for i in range(len(qs))]), list(by)
    x = df.select(*keys, _clean(value).alias("_x")).where(F.col("_x").isNotNull()).dropna(subset=keys or ["_x"])
    whole = x.groupBy(*keys).agg(F.count("_x").alias("n"), F.min("_x").alias("lo"), F.max("_x").alias("hi")).where("n > 0")

    def first_range(i: int, q: float) -> Column:
        h = (F.col("n") - 1) * F.lit(float(q))
        return F.struct(
            F.lit(i).alias("q"), F.floor(h).alias("rank"), (h - F.floor(h)).alias("rest"), "lo", "hi",
            F.lit(None).cast("double").alias("next"), "n",
        )

    ranges = stored(whole.select(*keys, F.array(*[first_range(i, q) for i, q in enumerate(qs)]).alias("_wanted")), "quantile-ranges")
    before = math.inf, math.inf
    for step in count():
        # A range with one value needs no ranking, however many rows have it.
        longest = F.array_max(F.transform("_wanted", lambda w: F.when(w["lo"] < w["hi"], w["n"]).otherwise(1)))
        size = ranges.agg(F.max(longest)).first()[0] or 0
        if size <= RANKED or size == before[0]:
            break
        ranges = stored(_narrowed(x, ranges, keys, logarithmic=step % 2 == 0), "quantile-ranges")
        before = before[1], size

    w = F.col("_w")
    counted = _in_ranges(x, ranges, keys).groupBy(*keys, "_w", "_x").agg(F.count("_x").alias("_n"))
    ascending = Window.partitionBy(*keys, "_w").orderBy("_x")
    passed = F.sum("_n").over(ascending.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.coalesce(F.lead("_x").over(ascending), w["next"])
    ranked = counted.select(*keys, "_w", "_x", "_n", passed.alias("_passed"), after.alias("_next"))
    found = ranked.where((F.col("_passed") - F.col("_n") <= w["rank"]) & (w["rank"] < F.col("_passed")))
    second = F.when(w["rank"] + 1 < F.col("_passed"), F.col("_x")).otherwise(F.col("_next"))
    quantile = F.when(w["rest"] > 0, F.col("_x") + w["rest"] * (second - F.col("_x"))).otherwise(F.col("_x"))
    wide = found.groupBy(*keys).agg(*[F.max(F.when(w["q"] == i, quantile)).alias(name) for i, name in enumerate(names)])
    return wide if keys else wide.where(F.col(names[0]).isNotNull())


def approx_quantiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    accuracy: int = 10000,
) -> DataFrame:
    """Sketch quantiles: an actual value whose rank is within 1/accuracy."""
    names = list(names or [f"q{i}" for i in range(len(qs))])
    agg = df.groupBy(*by).agg(
        F.percentile_approx(_clean(value), list(qs), accuracy).alias("_b")
    )
    return agg.select(*by, *[F.col("_b")[i].alias(n) for i, n in enumerate(names)])
