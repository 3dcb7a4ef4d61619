"""Column expressions on words and on arrays of hashes, all evaluated in the JVM."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, return.
SPACES = "\\x20\\x09-\\x0D"
#: In text in which A-Z are lower-cased: ASCII characters that are neither digits nor letters.
NON_WORD = "\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F"
#: The same in any text, A-Z being letters.
NON_WORD_ANY_CASE = "\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(folded)  # much faster for ASCII


def split_words(text: Column, separators: str) -> Column:
    """The maximal runs of characters outside ``separators``; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{separators}]+"), "")


def bind(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _runs(values: Column, length: int, join) -> Column:
    """``join`` of the elements of every run of ``length`` neighbours; none if there are fewer."""
    return bind(
        values,
        lambda all_: F.transform(
            F.slice(all_, 1, F.greatest(F.size(all_) - (length - 1), F.lit(0))),
            lambda first, i: join(first, *[F.get(all_, i + k) for k in range(1, length)]),
        ),
    )


def gram_hashes(word_hashes: Column, length: int) -> Column:
    """One hash for each run of ``length`` consecutive words; none if there are fewer."""
    return _runs(word_hashes, length, F.xxhash64)


def sliding_least(values: Column, length: int) -> Column:
    """The least value of every ``length`` neighbours; none if there are fewer."""
    return _runs(values, length, F.least) if length > 1 else values


def covered(starts: Column, length: int) -> Column:
    """How many places the runs of ``length`` from these ascending starts cover together."""

    def count(all_: Column) -> Column:
        gaps = F.transform(all_, lambda start, i: F.least(F.coalesce(F.get(all_, i + 1) - start, F.lit(length)), F.lit(length)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda n, gap: n + gap)

    return bind(starts, count)
