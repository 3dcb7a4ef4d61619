"""Count how text filters overlap: what each removes, alone and behind others, in every order."""

from __future__ import annotations

import json
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgap.llm.tables import stored
from wattgap.llm.words import SPACES, split_words

FILTERS = "ABCDE"
#: Counters per row of the sketch that finds possible repeats, and the most and fewest in all.
COUNTERS_PER_ROW, MOST_COUNTERS, FEWEST_COUNTERS = 16, 1 << 28, 1 << 15


def text_failures(text: Column) -> Column:
    """Which of the filters A to D a text fails, as bits.

    A: fewer than 50 words. B: under 65 % of its words are distinct. C: over
    5 % of its characters are capitals A-Z. D: it has one of ``#$%&*|``.
    """
    words = split_words(text, SPACES)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * capitals > 5 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    return reduce(Column.bitwiseOR, [F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)])


def possible_repeats(rows: DataFrame, digest: str, counters: int | None = None) -> DataFrame:
    """The rows whose ``digest`` may occur again; all others are certainly the only ones of their kind.

    Every digest raises two counters of a counting Bloom filter, whose partial
    counts are merged. Those above one go to all tasks as a bitmap of at most
    32 MB; in a corpus too large for it more rows remain, never fewer.
    """
    if counters is None:
        counters = min(MOST_COUNTERS, max(FEWEST_COUNTERS, 1 << (COUNTERS_PER_ROW * rows.count()).bit_length()))
    slots = [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(counters)) for i in range(2)]
    raised = rows.select(F.explode(F.array_distinct(F.array(*slots))).alias("slot")).groupBy("slot").count().where("count > 1")
    position = F.col("slot") + 1  # bitmaps are numbered from 1
    bitmaps = raised.groupBy(F.bitmap_bucket_number(position)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)))
    bits = np.zeros((counters >> 15, 1 << 12), np.uint8)
    for bucket, octets in bitmaps.toLocalIterator():
        bits[bucket - 1] = np.frombuffer(octets, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.pandas_udf("boolean")
    def above_one(a: pd.Series, b: pd.Series) -> pd.Series:
        found = [shared.value[x >> 3] >> (x & 7).astype(np.uint8) & 1 for x in (a.to_numpy(), b.to_numpy())]
        return pd.Series((found[0] & found[1]).astype(bool))

    return rows.where(above_one(*slots))


def later_copies(rows: DataFrame, digest: str, id_col: str) -> DataFrame:
    """The rows whose ``digest`` also stands on a row with a smaller id; rows without an id are none."""
    again = possible_repeats(rows, digest).where(F.col(id_col).isNotNull())
    first = again.groupBy(digest).agg(F.min(id_col).alias(id_col))
    return again.join(first, [digest, id_col], "left_anti")  # with the id in the key, copies spread over all tasks


def _steps() -> Column:
    """Every place in every order of the filters: the order, the place, its filter's bit and those of earlier ones."""
    bit = {letter: 1 << i for i, letter in enumerate(FILTERS)}
    steps = [
        {"filter_order": "".join(order), "step": i + 1, "own": bit[letter], "earlier": sum(bit[x] for x in order[:i])}
        for order in permutations(FILTERS) for i, letter in enumerate(order)
    ]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, earlier int>>")


def audit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """What each filter removes at each step of every order, for every value of ``part_col``.

    Filters A to D are those of :func:`text_failures`; E fails a text that
    also stands on a row with a smaller id, anywhere in the table. Columns:
    ``part`` (null is the empty string), ``filter_order``, ``step`` and numbers
    of documents: ``kept`` after the step, ``removed`` in it, ``redundant``
    (fail its filter but went before), ``unique_fails`` (fail no other filter),
    ``good_lost`` and ``toxic_lost`` (removed ones with these ``labels``) and
    ``shapley``, those that its filter removes in all orders together.

    Null texts are empty texts. Rows without an id aren't copies and have no
    label. Repeated rows all count. Texts are compared by their SHA-256. An
    empty table gives no rows.
    """
    text = F.coalesce(text_col, F.lit(""))
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), part.alias("part"), text_failures(text).alias("failed"), F.sha2(text, 256).alias("digest"))
    rows = stored(rows, "text-failures")
    copies = stored(later_copies(rows, "digest", "id").select("id", "part", "failed"), "later-copies")
    # A copy moves from its own combination of failures to the same one with filter E.
    moves = F.array(
        F.struct(F.col("failed").alias("failed"), F.lit(-1).alias("n")), F.struct((F.col("failed") + 16).alias("failed"), F.lit(1).alias("n"))
    )
    counted = rows.select("id", "part", "failed", F.lit(1).alias("n")).union(copies.select("id", "part", F.inline(moves)))
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    none = F.lit(0).cast("long")
    every = counted.groupBy("part", "failed").agg(F.sum("n").alias("n")).select("*", none.alias("good"), none.alias("toxic"))
    labelled = counted.join(known, "id").groupBy("part", "failed").agg(
        none.alias("n"), *[F.coalesce(F.sum(F.col("n") * F.col(c)), none).alias(c) for c in ("good", "toxic")]
    )
    sums = every.union(labelled).groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])
    parts = sums.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("groups"))  # 32 at most

    def total(chosen, value=lambda group: group["n"]) -> Column:
        return F.aggregate(F.filter("groups", lambda g: chosen(g["failed"])), none, lambda n, g: n + value(g))

    own, earlier = F.col("own"), F.col("earlier")
    fails, went = lambda f: f.bitwiseAND(own) != 0, lambda f: f.bitwiseAND(earlier) != 0
    removed = lambda f: fails(f) & ~went(f)
    # In so many of all orders a filter comes before the others that a document fails.
    ahead = lambda group: group["n"] * (F.lit(factorial(len(FILTERS))) / F.bit_count(group["failed"])).cast("long")
    return parts.select("part", "groups", F.inline(_steps())).select(
        "part", "filter_order", "step",
        total(lambda f: ~fails(f) & ~went(f)).alias("kept"),
        total(removed).alias("removed"),
        total(lambda f: fails(f) & went(f)).alias("redundant"),
        total(lambda f: f == own).alias("unique_fails"),
        total(removed, lambda group: group["good"]).alias("good_lost"),
        total(removed, lambda group: group["toxic"]).alias("toxic_lost"),
        total(fails, ahead).alias("shapley"),
    )
