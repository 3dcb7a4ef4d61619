"""Quality rules: plain text statistics, and likeness to a trusted part of the corpus."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgap.llm.sieve import split_by_keys
from wattgap.llm.tables import stored
from wattgap.llm.words import SPACES, bind, covered, gram_hashes, hashes, split_words

#: Buckets that words and pairs of words are hashed into.
BUCKETS = 1 << 14
#: A bucket's uses expected in the trusted part count for as much as so many of its own.
PRIOR = 5.0
#: The share of trusted documents that is held out from learning, and how many of these the threshold must keep.
HELD_OUT, KEEP = 0.25, 0.999
REPEAT_WORDS = 5


def text_statistics(text: Column) -> list[Column]:
    """Columns that the rules count in a text: symbols and lines, and its words as an array ``words``."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACES}]"))
    repeats = lambda all_: (F.size(all_) - F.size(F.array_distinct(all_))).cast("long")
    return [
        split_words(text, SPACES).alias("words"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        bind(lines, repeats).alias("n_dup_lines"),
    ]


def repeated_words(word_hashes: Column, length: int = REPEAT_WORDS) -> Column:
    """How many words lie in runs of ``length`` words that a text has twice or more, the first included."""

    def count(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.cast("long").alias("i"))))
        # In this order equal runs stand side by side, so a repeated one equals a neighbour.
        same = lambda a, b: F.coalesce(a["g"] == b["g"], F.lit(False))
        twice = bind(ordered, lambda all_: F.filter(all_, lambda x, i: same(x, F.get(all_, i + 1)) | same(x, F.get(all_, i - 1))))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        return F.when(F.size(grams) > F.size(F.array_distinct(grams)), covered(starts, length)).otherwise(F.lit(0).cast("long"))

    return bind(gram_hashes(word_hashes, length), count)


def _grams(word_hashes: Column) -> Column:
    """A hash of every word and of every pair of neighbours."""
    return bind(word_hashes, lambda h: F.concat(h, gram_hashes(h, 2)))


def _bucket(gram: Column) -> Column:
    return gram.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def held_out(doc_id: Column) -> Column:
    """Whether a trusted document sets the threshold instead of being learned from."""
    return F.pmod(F.xxhash64(doc_id, F.lit("held out")), F.lit(1000)) < HELD_OUT * 1000


def trusted_texts(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``text`` of every document whose id is among ``trusted``; the other texts are never shuffled."""
    ids = stored(trusted.select(F.col(id_col).alias("id")).where("id is not null").distinct(), "trusted-ids")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return split_by_keys(rows, ["id"], ids)[0].join(ids, "id", "left_semi").select("text")


def _bucket_counts(texts: DataFrame) -> dict[int, int]:
    """How many words and pairs of neighbours of all texts fall into each bucket."""
    grams = texts.select(F.explode(_grams(hashes(split_words(F.col("text"), SPACES)))).alias("gram"))
    return dict(map(tuple, grams.groupBy(_bucket(F.col("gram")).alias("bucket")).count().collect()))


def learn_ratios(texts: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """The log-likelihood ratio of every bucket, trusted documents against the whole corpus.

    ``trusted`` has the ids of documents known to be good. All of them are
    counted, and all documents for the corpus. Without trusted documents
    every ratio is 0.
    """
    counts = _bucket_counts(texts.select(F.col(text_col).alias("text")))
    good_counts = _bucket_counts(trusted_texts(texts, trusted, id_col, text_col))
    total, good = sum(counts.values()), sum(good_counts.values())
    ratios = [0.0] * BUCKETS
    for bucket, n in counts.items() if good else []:
        ratios[bucket] = math.log((good_counts.get(bucket, 0) + PRIOR) / (n * good / total + PRIOR))
    return ratios


def mean_ratio(word_hashes: Column, ratios: list[float]) -> Column:
    """The mean log-likelihood ratio of a text's words and pairs of neighbours; 0 if it has none."""
    table = F.split(F.lit(",".join(f"{x:.5g}" for x in ratios)), ",").cast("array<double>")
    add = lambda total, gram: total + F.get(table, _bucket(gram))
    return bind(_grams(word_hashes), lambda all_: F.aggregate(all_, F.lit(0.0), add) / F.greatest(F.size(all_), F.lit(1)))


def least_trusted_ratio(docs: DataFrame, trusted: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text") -> float:
    """The highest mean ratio that ``KEEP`` of the held-out trusted documents reach; minus infinity if there are none."""
    texts = trusted_texts(docs, trusted.where(held_out(F.col(id_col))), id_col, text_col)
    words = split_words(F.col("text"), SPACES)
    judged = texts.where(F.size(words) >= 10).select(mean_ratio(hashes(words), ratios).alias("ratio"))
    least = judged.agg(F.percentile_approx("ratio", 1 - KEEP, 100_000)).first()[0]
    return -math.inf if least is None else least


def quality_rules(
    docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_ratio: float | None = None
) -> DataFrame:
    """Add to every row of ``docs`` what the rules count, and whether to keep it.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier one), ``n_repeat_words`` (words in
    runs of five that occur twice or more), ``base_failed`` (fewer than 10
    words, or more than a fifth of them repeated), ``ratio`` (mean
    log-likelihood ratio of hashed words and word pairs, trusted documents
    against the corpus) and ``kept`` (no failure and a ratio of at least
    ``least_ratio``, by default that of ``least_trusted_ratio``). Columns of
    ``docs`` with these names are replaced. Null and empty texts have no words and fail.
    """
    ratios = learn_ratios(docs, trusted.where(~held_out(F.col(id_col))), id_col, text_col)
    if least_ratio is None:
        least_ratio = least_trusted_ratio(docs, trusted, ratios, id_col, text_col)
    words = F.col("_found.words")
    counted = docs.withColumn("_found", F.struct(*text_statistics(F.col(text_col)))).withColumn("_hashes", hashes(words))
    n_words, n_repeat = F.size(words).cast("long"), F.col("n_repeat_words")
    return (
        counted.withColumns({
            "n_words": n_words,
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": F.col("_found.n_symbols"),
            "n_dup_lines": F.col("_found.n_dup_lines"),
            "n_repeat_words": repeated_words(F.col("_hashes")),
            "ratio": mean_ratio(F.col("_hashes"), ratios),
        })
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * n_repeat > 20 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio))
        .drop("_found", "_hashes")
    )
