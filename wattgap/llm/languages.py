"""Tell a text's language with bit-sliced Bloom filters of character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 4
#: Places in the filters (a power of two), and places set for each n-gram.
PLACES, HASHES = 1 << 19, 2
#: Texts of each language that are learned from, about.
SAMPLE = 2_000
#: An n-gram belongs to a language if the language has at least this share of the
#: n-gram's uses, each language counted as if all had equally much text.
LEAST_SHARE = 0.3
UNKNOWN = "und"
_BLANK, _MIX = np.uint32(32), np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every n-gram of a text in lower case, with one blank for what isn't a letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    kept = np.where(_letters()[np.minimum(codes, 0x3FFFF)], codes, _BLANK)
    kept = np.concatenate([[_BLANK], kept, [_BLANK]])
    kept = kept[np.append(True, (kept[1:] != _BLANK) | (kept[:-1] != _BLANK))].astype(np.uint64)
    if len(kept) < GRAM:
        return np.zeros(0, np.uint64)
    mixed = kept[GRAM - 1 :]
    for back in range(2, GRAM + 1):
        mixed = (mixed * _MIX) ^ kept[GRAM - back : len(kept) - back + 1]
    mixed = mixed * _MIX
    return mixed ^ (mixed >> np.uint64(31))


def _letters(made: dict = {}) -> np.ndarray:
    """Whether each code point is a letter or a mark; what lies beyond the table counts as its last."""
    if not made:
        made["all"] = np.array([unicodedata.category(chr(i))[0] in "LM" for i in range(0x40000)])
    return made["all"]


def places_of(hashes: np.ndarray) -> list[np.ndarray]:
    """Where each hash stands in the filters, once for each of ``HASHES``."""
    return [((hashes >> np.uint64(21 * i)) & np.uint64(PLACES - 1)).astype(np.int64) for i in range(HASHES)]


def learn_languages(texts: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> dict:
    """Learn from labelled texts which n-grams belong to which languages.

    About ``sample`` texts of each language are used, picked by a hash of the
    text; rows without text or language are left out. Returns the language
    names, most frequent first, and ``masks``: at each of ``PLACES`` places one
    bit for every language. At most 64 languages can be told apart.
    """
    rows = texts.where(f"`{lang_col}` is not null and `{text_col}` is not null").select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    names = sorted(sizes, key=lambda k: (-sizes[k], k))
    if len(names) > 64:
        raise ValueError("more than 64 languages")
    if not names:
        return {"names": [], "masks": np.zeros(PLACES, np.uint64)}
    share = F.element_at(F.create_map(*[F.lit(x) for k in names for x in (k, min(1.0, sample / sizes[k]))]), F.col("lang"))
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                grams, uses = np.unique(np.concatenate([gram_hashes(t) for t in group["text"]]), return_counts=True)
                yield pd.DataFrame({"lang": names.index(lang), "gram": grams.view(np.int64), "uses": uses})

    uses = picked.mapInPandas(count, "lang int, gram long, uses long").groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    uses = uses.persist()
    totals = {r["lang"]: r["n"] for r in uses.groupBy("lang").agg(F.sum("uses").alias("n")).collect()}
    total = F.element_at(F.create_map(*[F.lit(x) for k, n in (totals or {0: 1}).items() for x in (k, float(n))]), F.col("lang"))
    rates = uses.where("uses > 1").withColumn("rate", F.col("uses") / total)
    owners = rates.groupBy("gram").agg(F.collect_list(F.struct("lang", "rate")).alias("all"), F.sum("rate").alias("sum")).select(
        "gram",
        F.aggregate(
            F.filter("all", lambda x: x["rate"] >= LEAST_SHARE * F.col("sum")),
            F.lit(0).cast("long"),
            lambda mask, x: mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), x["lang"])),
        ).alias("mask"),
    )
    places = F.array(*[F.shiftrightunsigned("gram", 21 * i).bitwiseAND(F.lit(PLACES - 1)) for i in range(HASHES)])
    filled = owners.select("mask", F.explode(places).alias("place")).groupBy("place").agg(F.bit_or("mask").alias("mask"))
    found = filled.toPandas()  # at most PLACES rows
    uses.unpersist()
    masks = np.zeros(PLACES, np.uint64)
    masks[found["place"].to_numpy(np.int64)] = found["mask"].to_numpy(np.int64).view(np.uint64)
    return {"names": names, "masks": masks}


def _filled(masks: np.ndarray, languages: int) -> np.ndarray:
    """How often each language's filter claims an n-gram that it doesn't have."""
    return np.array([np.mean((masks >> np.uint64(i)) & np.uint64(1)) for i in range(languages)]) ** HASHES


def classify(text: str | None, model: dict, false_rate: np.ndarray) -> tuple[str, float]:
    """The language of a text, and how far it leads: 1 if no n-gram speaks for another, 0 if none speaks for it."""
    if not text or not model["names"] or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    hashes = gram_hashes(text)
    masks = np.bitwise_and.reduce([model["masks"][p] for p in places_of(hashes)])
    # Combinations of languages are few, so count these before looking at single bits.
    count = np.array([np.count_nonzero((masks >> np.uint64(i)) & np.uint64(1)) for i in range(len(model["names"]))])
    true = np.maximum(0, (count - len(hashes) * false_rate) / np.maximum(1 - false_rate, 1e-9))
    best = int(true.argmax())  # the more frequent language if none leads
    others = np.delete(true, best).max(initial=0)
    return model["names"][best], float((true[best] - others) / max(true[best], 1e-9)) if true[best] else 0.0


def detect_languages(docs: DataFrame, model: dict, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from the whole text of each row.

    A null text, or one without a letter, is ``und`` with score 0. Columns of
    ``docs`` with the names of the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rates = _filled(model["masks"], len(model["names"]))

    @F.pandas_udf("lang_pred string, score double")
    def detect(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([classify(t, shared.value, rates) for t in texts], columns=["lang_pred", "score"])

    found = docs.withColumn("_found", detect(F.col(text_col)))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
