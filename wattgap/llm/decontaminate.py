"""Find benchmark passages in documents by winnowed word-run fingerprints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgap.llm.sieve import split_by_keys
from wattgap.llm.tables import stored
from wattgap.llm.words import NON_WORD, NON_WORD_ANY_CASE, ascii_lower, gram_hashes, hashes, sliding_least, split_words

#: Words of a shared passage that is always found.
WINDOW = 10
#: A fingerprint's low bits hold its place in the text, the others the hash of a run of words.
PLACE_BITS = 24
_PLACES = (1 << PLACE_BITS) - 1


def _word_hashes(text: Column) -> Column:
    return hashes(split_words(ascii_lower(text), NON_WORD))


def fingerprints(word_hashes: Column, window: int) -> Column:
    """The winnowed fingerprints of a text: of each ``window`` words, the run with the least hash.

    Runs are about half a window long. Equal windows keep the same run, the
    first of equal ones, so two texts that share a window share a fingerprint.
    """
    run = (window + 1) // 2
    placed = F.transform(
        gram_hashes(word_hashes, run),
        lambda h, i: h.bitwiseAND(F.lit(~_PLACES)).bitwiseOR(i.cast("long").bitwiseAND(F.lit(_PLACES))),
    )
    return F.array_distinct(sliding_least(placed, window - run + 1))


def _benchmark_words(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """The word hashes of every item that has words, and the length of its windows: (item, h, window)."""
    words = items.select(F.col(id_col).alias("item"), _word_hashes(F.col(text_col)).alias("h"))
    words = words.where("item is not null and size(h) > 0")
    return stored(words.withColumn("window", F.least(F.size("h"), F.lit(window))), "benchmark-words")


def _text_key(text: str) -> Column:
    """Equal texts are compared with the benchmark once; 96 bits keep different ones apart."""
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"))


def _hits(texts: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Where passages of ``window`` words stand in the texts: (key, passage, start, end)."""
    passages = benchmark.select(F.explode(gram_hashes(F.col("h"), window)).alias("passage")).distinct()
    marks = benchmark.select(F.explode(fingerprints(F.col("h"), window)).alias("f")).select(_run("f")).distinct()
    found = texts.select("key", F.explode(fingerprints(_word_hashes(F.col("text")), window)).alias("f"))
    seeds = found.select("key", "f", _run("f")).join(marks, "run").groupBy("key").agg(
        F.collect_set(F.col("f").bitwiseAND(F.lit(_PLACES))).alias("places")
    )
    # Only texts that share a fingerprint are shuffled, and the match extended around it.
    seeds = stored(seeds, "shared-fingerprints")
    shared = split_by_keys(texts, ["key"], seeds)[0].join(seeds, "key").dropDuplicates(["key"]).select("key", "places", _word_hashes(F.col("text")).alias("h"))
    last = F.size("h") - window
    # Places beyond the largest that a fingerprint holds begin at zero again.
    places = F.flatten(F.transform("places", lambda p: F.sequence(p, F.greatest(last + window, p), F.lit(_PLACES + 1))))
    reach = window - (window + 1) // 2
    starts = F.flatten(F.transform(places, lambda p: F.sequence(p - reach, p)))
    starts = F.array_distinct(F.filter(starts, lambda s: (s >= 0) & (s <= last)))
    windows = shared.select("key", "h", F.explode(starts).alias("start")).select(
        "key", "start", (F.col("start") + window).alias("end"),
        F.xxhash64(*[F.get("h", (F.col("start") + i).cast("int")) for i in range(window)]).alias("passage"),
    )
    return windows.join(passages, "passage")


def _run(fingerprint: str) -> Column:
    return F.col(fingerprint).bitwiseAND(F.lit(~_PLACES)).alias("run")


def _union_length(spans: Column) -> Column:
    """How many places the spans cover together, in ascending order of their starts."""
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to"))
    add = lambda done, x: F.struct(
        (done["n"] + F.greatest(x["end"] - F.greatest(x["start"], done["to"]), F.lit(0))).alias("n"),
        F.greatest(done["to"], x["end"]).alias("to"),
    )
    return F.aggregate(spans, nothing, add)["n"]


def find_passages(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add to ``docs`` which benchmark items each row repeats.

    A passage is ``window`` consecutive words of an item, or all words of a
    shorter one; words are digits, letters and everything beyond ASCII, with
    A-Z in lower case. New columns: ``n_words``, ``n_hit`` (words of the
    document inside any passage) and ``items`` (the ids, as sorted distinct
    strings, of the items that these passages come from). Columns of ``docs``
    with these names are replaced. Null and empty texts have no words; items
    without words or with a null id match nothing. Repeated rows all stay.
    """
    benchmark = _benchmark_words(items, item_id_col, item_text_col, window)
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"), _text_key(text_col).alias("key"))
    # One length, and one more for every length of items that are shorter than a window.
    sizes = sorted(r["window"] for r in benchmark.select("window").distinct().collect())
    words = F.size(split_words(F.col(text_col), NON_WORD_ANY_CASE)).cast("long")
    none = {"n_hit": F.lit(0).cast("long"), "items": F.array().cast("array<string>")}
    if not sizes:
        return docs.withColumns({"n_words": words, **none})
    hits = reduce(DataFrame.union, [_hits(texts, benchmark.where(F.col("window") == n), n) for n in sizes])
    hits = stored(hits.select("key", "passage", "start", "end"), "benchmark-hits")
    places = hits.groupBy("key").agg(_union_length(F.sort_array(F.collect_set(F.struct("start", "end")))).alias("n_hit"))
    whole = F.coalesce(*[F.when(F.col("window") == n, gram_hashes(F.col("h"), n)) for n in sizes])
    owners = benchmark.select(F.col("item").cast("string").alias("item"), F.explode(whole).alias("passage")).distinct()
    named = hits.select("key", "passage").distinct().join(owners, "passage").select("key", "item").distinct()
    named = named.groupBy("key").agg(F.sort_array(F.collect_list("item")).alias("items"))
    found = stored(places.join(named, "key").select(F.col("key").alias("_text_key"), F.struct("n_hit", "items").alias("_found")), "found")
    rows = docs.withColumns({"n_words": words, "_text_key": _text_key(text_col)})
    possible, clean = split_by_keys(rows, ["_text_key"], found)
    possible = possible.join(found, "_text_key", "left").withColumns(
        {name: F.coalesce(f"_found.{name}", value) for name, value in none.items()}
    )
    clean = clean.withColumns(none)
    return possible.select(clean.columns).union(clean).drop("_text_key")
