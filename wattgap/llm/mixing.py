"""Mix sources to target weights: every document whole or several times, good ones first for the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgap.llm.tables import stored
from wattgap.llm.words import SPACES, split_words
from wattgap.operators.order import group_pieces, numbered_rows, ordered_rows, running_sums

#: Weights of the sources in order of their names, repeated for further ones.
WEIGHTS = (1, 2, 3)
#: How often a mix may take a document.
MOST_EPOCHS = 3


def prose_share(text: Column) -> Column:
    """The share of a text's characters that are neither digits nor ASCII symbols, at least 0.01."""
    prose = F.length(F.regexp_replace(text, r"[\x21-\x40\x5B-\x60\x7B-\x7E]+", ""))
    return F.greatest(F.coalesce(F.try_divide(prose, F.length(text)), F.lit(0.0)), F.lit(0.01))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Share the words of all sources out by weight: (source, source_size) with ``target`` added.

    A target stops at ``MOST_EPOCHS`` times the source's size; what is left
    over goes to the others by weight until none is above. Sources weigh
    ``WEIGHTS`` in the order of the column ``source``.
    """
    placed = numbered_rows(ordered_rows(sizes.withColumn("all", F.lit(0)), "all", ["source"]), "all")
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), (F.col("place") % len(WEIGHTS)).cast("int"))
    sources = stored(placed.select("source", "source_size", weight.alias("weight")), "source-weights")
    most, share, before = F.col("source_size") * MOST_EPOCHS, 0.0, None
    while share != before:
        free = most > F.col("weight") * share
        left, weights = sources.agg(
            F.sum("source_size") - F.coalesce(F.sum(F.when(~free, most)), F.lit(0)), F.sum(F.when(free, F.col("weight")))
        ).first()
        share, before = left / weights if weights else 0.0, share
    return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * share)).drop("weight")


def mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", quality: Column | None = None, seed: int = 13
) -> DataFrame:
    """How many words of each document a mix takes: (id, size, source_size, target, taken).

    ``size`` is a document's number of words, ``target`` what its source
    should add to the mix (see :func:`source_targets`). A source first gives
    all its documents as often as they fit in whole; the rest is a sample
    without replacement in which a document's chance grows with ``quality``
    (by default its :func:`prose_share`). The last document is cut to fit.

    A null source comes last. Null texts have no words. Null ids and repeated
    rows are taken like others, each row by itself. The result depends on the
    rows and ``seed`` only, not on how they are stored.
    """
    text = F.coalesce(text_col, F.lit(""))
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("~"))  # never null; null last
    chance = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), text, F.lit(seed)), 11) + 1) / float(1 << 53)
    rows = docs.select(
        F.col(id_col).alias("id"), source.alias("source"), F.size(split_words(text, SPACES)).cast("long").alias("size"),
        (-F.log(chance) / (prose_share(text) if quality is None else quality)).alias("key"), F.monotonically_increasing_id().alias("row"),
    )
    ordered = ordered_rows(stored(rows, "sampling-keys"), "source", ["key", "size", "row"])
    sizes = ordered.groupBy("source").agg(F.sum("size").alias("source_size"))
    pieces = group_pieces(ordered, "source", words=F.col("size")).join(source_targets(sizes), "source")
    rows = running_sums(ordered, pieces, "source", words=F.col("size"))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    left = F.floor(F.col("target") - epochs * F.col("source_size")) - (F.col("words") - F.col("size"))
    taken = epochs * F.col("size") + F.greatest(F.least(left, "size"), F.lit(0))
    return rows.select(
        F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken")
    )
