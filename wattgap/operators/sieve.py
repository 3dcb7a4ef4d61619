"""Split rows by whether their key may be in a set, so that only few whole rows are shuffled for a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgap.sources.storage import stored

#: Bits of the bitmap for each key, and the most and fewest in all; the most are 32 MB.
BITS_PER_KEY, MOST_BITS, FEWEST_BITS = 16, 1 << 28, 1 << 15


def split_by_keys(
    rows: DataFrame, on: Sequence[str], keys: DataFrame, most_bits: int = MOST_BITS
) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose columns ``on`` may be among ``keys``, and those that certainly aren't there.

    A bitmap of the hashed keys goes to all tasks. Its size has a bound: with
    more keys than it can tell apart, more rows are in the first part, never
    fewer. Both parts together are all rows; join the first with ``keys`` for
    the exact answer. Equal keys, nulls included, have equal hashes.
    """
    bits = min(most_bits, max(FEWEST_BITS, 1 << (BITS_PER_KEY * keys.count()).bit_length()))
    position = F.pmod(F.xxhash64(*on), F.lit(bits)) + 1  # bitmaps are numbered from 1
    bitmaps = keys.select(position.alias("_position")).groupBy(F.bitmap_bucket_number("_position").alias("_bucket"))
    bitmaps = stored(bitmaps.agg(F.bitmap_construct_agg(F.bitmap_bit_position("_position")).alias("_bits")), "key-bitmaps")
    place = F.bitmap_bit_position("_position")
    octet = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    told = rows.withColumn("_position", position).join(
        F.broadcast(bitmaps), F.bitmap_bucket_number("_position") == F.col("_bucket"), "left"
    )
    is_set = F.coalesce(F.getbit(octet, (place % 8).cast("int")) == 1, F.lit(False))
    part = lambda wanted: told.where(is_set == wanted).select(rows.columns)
    return part(True), part(False)
