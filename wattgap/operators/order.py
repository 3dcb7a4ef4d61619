"""Places and running sums in sorted tables of any size, without a window over a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgap.sources.storage import stored


def ordered_rows(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Store ``rows`` sorted by ``group`` and ``order``, cut into pieces of about equal size.

    New columns: ``place``, which grows along the whole order, and ``part``,
    the piece that a row lies in. ``order`` must tell rows apart, so that a
    group may be larger than a piece. The table is read twice.
    """
    keys = [group, *order]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id())
    return stored(ordered.withColumn("part", F.shiftright("place", 33).cast("int")), "ordered-rows")


def group_pieces(ordered: DataFrame, group: str, **values: Column) -> DataFrame:
    """What stands before each piece of a group: one row per (``group``, ``part``).

    Columns: ``first`` (the piece's least place) and, for every value,
    ``before_<name>`` (its sum over the group's earlier pieces) and
    ``total_<name>`` (over the whole group).
    """
    pieces = ordered.groupBy(group, "part").agg(F.min("place").alias("first"), *[F.sum(v).alias(n) for n, v in values.items()])
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.select(
        group, "part", "first", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"before_{n}") for n in values],
        *[F.sum(n).over(whole).alias(f"total_{n}") for n in values],
    )


def numbered_rows(ordered: DataFrame, group: str) -> DataFrame:
    """Replace ``place`` and ``part`` by a row's ``place`` in its group, from 0, and the group's ``size``."""
    pieces = group_pieces(ordered, group, rows=F.lit(1).cast("long"))
    place = F.col("before_rows") + F.col("place") - F.col("first")
    joined = ordered.join(pieces, [group, "part"]).withColumns({"place": place, "size": F.col("total_rows")})
    return joined.drop("part", "first", "before_rows", "total_rows")


def running_sums(ordered: DataFrame, pieces: DataFrame, group: str, **values: Column) -> DataFrame:
    """Add to each row the sum of every value over its group up to this row; ``pieces`` has the same values."""
    up_to_here = Window.partitionBy(group, "part").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ordered.join(pieces, [group, "part"]).withColumns(
        {name: F.col(f"before_{name}") + F.sum(value).over(up_to_here) for name, value in values.items()}
    )
