"""Near-duplicate groups by SimHash, linked through shared points of Hamming balls."""

from __future__ import annotations

from itertools import combinations, islice
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgap.llm.components import connected_components
from wattgap.llm.sieve import split_by_keys
from wattgap.llm.tables import stored

#: Share of unrelated fingerprints that may look like candidates by chance.
CHANCE = 0.02


def _bits_set(octets: bytes) -> np.ndarray:
    """How many of the joined 64-bit hashes have each bit, highest bit first."""
    bits = np.unpackbits(np.frombuffer(octets, np.uint8)).reshape(-1, 64)
    whole = len(bits) // 255 * 255  # sums of 255 bits fit an octet, which is much faster
    sums = bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8)
    return sums.sum(axis=0, dtype=np.int64) + bits[whole:].sum(axis=0, dtype=np.int64)


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words are runs of non-white-space with A-Z lower-cased. Each run of
    ``shingle_words`` words (all words if there are fewer), repeats included,
    is hashed with XXH64, and a bit is set if more than half of the hashes
    have it. A text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()  # bytes.lower() changes A-Z only
    if not words:
        return 0
    runs = zip(*(islice(words, i, None) for i in range(shingle_words)))
    digest, ones, count = xxhash.xxh64_digest, np.zeros(64, np.int64), 0
    if len(words) < shingle_words:
        runs = iter([words])
    while octets := b"".join([digest(b" ".join(run), 42) for run in islice(runs, 1 << 18)]):
        ones, count = ones + _bits_set(octets), count + len(octets) // 8
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def ball_masks(max_bits: int) -> tuple[list[int], list[int]]:
    """What fingerprints are XORed with to list the points around them.

    Two fingerprints within ``max_bits`` (at most 3) meet at a point between
    them. For distances 1 and 2 that point is one bit from each at most, so
    the first list (no bit or one bit) is enough. At distance 3 one of the two
    has an odd number of bits and the other an even number; the odd one also
    goes two bits far. Of any three bits two lie in the same half of the
    word, so only pairs within a half are needed: the second list.
    """
    near = [0] if max_bits == 0 else [0, *(1 << b for b in range(64))]
    halves = (range(32), range(32, 64))
    far = [1 << a | 1 << b for half in halves for a in half for b in half if a < b]
    return [_signed(m) for m in near], [_signed(m) for m in far] if max_bits == 3 else []


def _literal(masks: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, masks))), ",").cast("array<long>")


def candidates(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """The distinct ``fingerprint`` values that may have another within ``max_bits``.

    Cut into n parts, two such values agree in n - ``max_bits`` of them at
    least, so a value that shares no choice of that many parts has no link.
    More rows need more parts to keep chance meetings rare; the links found
    do not depend on it.
    """
    rows, parts = fingerprints.count(), max_bits + 3
    while parts < 16 and rows * comb(parts, max_bits) > CHANCE * 2 ** (64 * (1 - max_bits / parts)):
        parts += 1
    edges = [64 * i // parts for i in range(parts + 1)]
    fields = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [_signed(sum(kept)) for kept in combinations(fields, parts - max_bits)]
    keyed = fingerprints.select("fingerprint", F.explode(_literal(masks)).alias("mask")).select(
        "fingerprint", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key")
    )
    shared = keyed.groupBy("key").agg(F.min("fingerprint").alias("lo"), F.max("fingerprint").alias("hi"))
    shared = stored(shared.where("lo < hi").select("key"), "shared-parts")
    return keyed.join(shared, "key").select("fingerprint").distinct()


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_bits``.

    Every value that may have a link is sent to the points of its ball. Those
    one bit or less from a point are within two bits of each other, and within
    three of those two bits away, so at each point linking all others to one
    near value keeps the groups whole without listing pairs. Within one, the
    near value must be the point itself. At most 1,057 values can meet at a
    point, whatever the data.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    near, far = ball_masks(max_bits)
    odd = F.bit_count("fingerprint") % 2 == 1
    masks = F.when(odd, _literal(near + far)).otherwise(_literal(near)) if far else _literal(near)
    points = (
        candidates(fingerprints, max_bits)
        .select("fingerprint", F.explode(masks).alias("mask"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("point"))
    )
    distance = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b)))
    hub = F.min(F.when(distance("fingerprint", "point") <= (1 if max_bits > 1 else 0), F.col("fingerprint")))
    return (
        points.withColumn("hub", hub.over(Window.partitionBy("point")))
        .where((F.col("hub") != F.col("fingerprint")) & (distance("hub", "fingerprint") <= max_bits))
        .select(F.col("fingerprint").alias("a"), F.col("hub").alias("b"))
        .distinct()
    )


def _grouped(marked: DataFrame, max_bits: int) -> DataFrame:
    """Each ``fingerprint`` of ``marked`` (id, fingerprint) with its group: ``root`` and the least id, ``component_id``."""
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    members = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return members.join(least, "root").select("fingerprint", "root", "component_id")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Fingerprint and group of every row: (id, fingerprint, component_id).

    Rows are linked if their fingerprints differ in at most ``max_bits`` bits,
    and ``component_id`` is the smallest id that can be reached over links, so
    a row without links has its own. ``fingerprint`` is a signed long. Null
    and empty texts have fingerprint zero, which links like any other. Rows
    with a null id take part; a group in which every id is null has a null
    ``component_id``. Repeated rows each get a result row.
    """
    marked = stored(
        docs.select(
            F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    groups = _grouped(marked, max_bits).select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def _with_places(docs: DataFrame) -> DataFrame:
    """``docs`` with the file and the row in it that each row was read from; rows from elsewhere are stored first."""
    places = {"_file": F.xxhash64("_metadata.file_path"), "_place": F.col("_metadata.row_index")}
    try:
        return docs.withColumns(places)
    except AnalysisException:
        return stored(docs, "rows").withColumns(places)


def one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """The rows of ``docs`` without near copies: exactly one row of each group stays.

    It is a row with the smallest id, or with a null id if the group has no
    other. Rows are told apart by their place in the files they are read from,
    so null ids and ids that stand on several rows are no special case. Only
    rows that may have to go are shuffled with their texts.
    """
    place = ["_file", "_place"]
    mark = lambda rows: stored(
        rows.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint"), *place),
        "fingerprints",
    )
    placed = _with_places(docs)
    marked = mark(placed)
    if not marked.groupBy(place).count().where("count > 1").isEmpty():  # rows that were multiplied after reading
        placed = _with_places(stored(docs, "rows"))
        marked = mark(placed)
    groups = _grouped(marked, max_bits).select("fingerprint", "root")
    order = F.struct(F.col("id").isNull(), "id", *place)
    first = marked.groupBy("fingerprint").agg(F.min(order).alias("first"))
    kept = first.join(groups, "fingerprint").groupBy("root").agg(F.min("first").alias("first")).select("first._file", "first._place")
    gone = stored(marked.select(place).join(kept, place, "left_anti"), "near-copies")
    doubtful, unique = split_by_keys(placed, place, gone)
    return unique.union(doubtful.join(gone, place, "left_anti").select(placed.columns)).select(docs.columns)
