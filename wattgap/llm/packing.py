"""Pack tokenised documents into training sequences of one length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Lengths are counted in this many steps of a window when combinations are planned.
STEPS = 64
#: Documents are packed in blocks of about so many tokens, which bounds a task's memory.
BLOCK_TOKENS = 1 << 22
#: Text that is tokenised at once, and words whose ids a worker keeps; both bound its memory and change no result.
BATCH_CHARS, KEPT_WORDS = 1 << 21, 200_000
#: Words given to the tokenizer, and pieces given back to Spark, at a time; a coded word takes far more memory than its ids.
BATCH_WORDS, BATCH_PIECES = 1 << 12, 1 << 10


class WordEncoder:
    """Token ids of whole texts, with the ids of each distinct word worked out once.

    Holds for tokenizers that split at white space and drop it, so that a
    text's ids are those of its words in a row.
    """

    def __init__(self, definition: str):
        self.tokenizer, self.known = Tokenizer.from_str(definition), {}

    def _ids(self, words: list[str]) -> list[bytes]:
        found = [self.known.get(w) for w in words]
        new = [i for i, ids in enumerate(found) if ids is None]
        for at in range(0, len(new), BATCH_WORDS):
            some = new[at : at + BATCH_WORDS]
            coded = self.tokenizer.encode_batch_fast([words[i] for i in some], add_special_tokens=False)
            for i, one in zip(some, coded):
                found[i] = np.array(one.ids, np.uint32).tobytes()
                if len(self.known) < KEPT_WORDS:  # frequent words come early
                    self.known[words[i]] = found[i]
        return found

    def encode(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        """The ids of each text (null: none), followed by ``end_id``."""
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        coded = words.flatten().dictionary_encode()
        stored = self._ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.array([len(x) // 4 for x in stored], np.int64)
        ids = np.frombuffer(b"".join(stored), np.uint32)
        order = coded.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[order]
        ends = np.cumsum(lengths)
        places = np.arange(lengths.sum()) + np.repeat((np.cumsum(sizes) - sizes)[order] - ends + lengths, lengths)
        cuts = np.concatenate([[0], ends])[words.offsets.to_numpy() - words.offsets[0].as_py()]
        flat = ids[places]
        return [np.append(flat[a:b], np.uint32(end_id)) for a, b in zip(cuts, cuts[1:])]


@lru_cache(1)
def _encoder(definition: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    return WordEncoder(definition)


@lru_cache(1)
def combinations() -> np.ndarray:
    """Every way to fill a window with two or three lengths: one row each, a count for each length."""
    found = [(a, b, STEPS - a - b) for a in range(STEPS // 3 + 1) for b in range(max(a, 1), STEPS) if STEPS - a - b >= b]
    return np.array([np.bincount(c, minlength=STEPS)[:STEPS] * (np.arange(STEPS) > 0) for c in found])


def least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the least |a x - b|, by the active-set method of Lawson and Hanson."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-9 * (1 + np.abs(b).max()):
            break
        used[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (best <= 1e-12)
            if not low.any():
                x = best
                break
            step = (x[low] / np.maximum(x[low] - best[low], 1e-300)).min()
            x = x + step * (best - x)
            used &= x > 1e-12
            x[~used] = 0
    return x


def repeats(counts: np.ndarray) -> np.ndarray:
    """How often to use each combination, given how many pieces have each length."""
    ways = combinations()
    times = np.floor(least_squares(ways.T.astype(float), counts.astype(float)) + 1e-6).astype(int)
    while (over := ways.T @ times - counts).max() > 0:  # what fits best may ask for more pieces than there are
        wrong = (times > 0) & (ways[:, over.argmax()] > 0)
        times[np.where(wrong, times, 0).argmax()] -= 1
    return times


def pack_block(lengths: list[int], window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Place documents of these lengths: (document, start, length, sequence, offset) of each piece.

    Whole windows are cut off first. What remains of a document counts in
    steps of a 64th of a window, and non-negative least squares tells how
    often each combination of two or three such lengths should fill a window.
    Pieces that no combination takes, and the ends shorter than a step, fill
    further sequences one after another and are cut where one is full. The
    last of these is cut into powers of two, which need no padding.
    """
    step, sequence = window // STEPS, 0
    waiting: list[list[int]] = [[] for _ in range(STEPS)]
    for doc, n in enumerate(lengths):
        for start in range(0, n - window + 1, window):
            yield doc, start, window, sequence, 0
            sequence += 1
        waiting[n % window // step].append(doc)
    rest = [(doc, lengths[doc] // window * window, lengths[doc] % window) for doc in waiting[0]]
    counts = np.array([0, *map(len, waiting[1:])])
    for way, times in zip(combinations(), repeats(counts)):
        for _ in range(times):
            offset = 0
            for size in np.repeat(np.arange(STEPS), way)[::-1].tolist():
                doc = waiting[size].pop()
                start = lengths[doc] // window * window
                yield doc, start, size * step, sequence, offset
                rest.append((doc, start + size * step, lengths[doc] % window - size * step))
                offset += size * step
            sequence += 1
    rest += [(doc, lengths[doc] // window * window, lengths[doc] % window) for docs in waiting[1:] for doc in docs]
    rest.sort(key=lambda piece: -piece[2])
    left, offset = sum(piece[2] for piece in rest), 0
    room = window if left >= window else 1 << max(left, 1).bit_length() - 1
    for doc, start, length in rest:
        while length:
            part = min(length, room - offset)
            yield doc, start, part, sequence, offset
            start, length, offset, left = start + part, length - part, offset + part, left - part
            if offset == room:
                sequence, offset = sequence + 1, 0
                room = window if left >= window else 1 << max(left, 1).bit_length() - 1


def pack_documents(
    docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2, id_col: str = "doc_id",
    text_col: str = "text", ids: bool = True,
) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens: one row for each piece of a document.

    Returns the document's id, ``start`` (its tokens before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens`` (all its tokens, with the closing ``end_id``),
    ``sequence_id``, ``offset`` in the sequence and, if asked for, the ``ids``.
    ``window`` is a power of two and at least 64. Null and empty texts have
    the closing id only. Repeated rows are documents of their own.

    Every task packs what it reads, a few thousand documents at a time, so
    nothing is shuffled and memory doesn't depend on the input. The tokenizer
    must split at white space and drop it.
    """
    if window < STEPS or window & (window - 1):
        raise ValueError(f"window must be a power of two and at least {STEPS}")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * ids

    def packed(block: list[tuple[object, np.ndarray]], first: int, key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        placed = pack_block([len(x) for _, x in block], window)
        while some := list(islice(placed, BATCH_PIECES)):
            docs, starts, lengths, sequences, offsets = zip(*some)
            pieces = [block[doc][1][start : start + length] for doc, start, length in zip(docs, starts, lengths)]
            columns = [
                [block[doc][0] for doc in docs], starts, lengths, [zlib.crc32(x.astype("<u4", copy=False)) for x in pieces],
                [len(block[doc][1]) for doc in docs], [first + x for x in sequences], offsets,
            ]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, [key_type, *[pa.int64()] * 6])]
            if ids:
                ends = np.cumsum([0, *lengths]).astype("int32")
                arrays.append(pa.ListArray.from_arrays(ends, np.concatenate(pieces).view("int32")))
            yield pa.RecordBatch.from_arrays(arrays, names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        block, tokens, first = [], 0, TaskContext.get().partitionId() << 40
        last = first
        for batch in batches:
            kind = batch.schema.field(0).type
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            at = 0
            while at < len(sizes):
                before = sizes[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(sizes, before + BATCH_CHARS)))
                part = batch.slice(at, to - at)
                for item in zip(part.column(0).to_pylist(), encoder.encode(part.column(1), end_id)):
                    block.append(item)
                    tokens += len(item[1])
                    if tokens >= BLOCK_TOKENS:
                        for done in packed(block, first, kind):
                            yield done
                            last = max(last, pc.max(done["sequence_id"]).as_py())
                        block, tokens, first = [], 0, last + 1
                at = to
        if block:
            yield from packed(block, first, kind)

    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    key = dict(rows.dtypes)["key"]
    schema = ", ".join([f"`{id_col}` {key}", *(f"{n} long" for n in names[1:7]), *["ids array<int>"] * ids])
    return rows.mapInArrow(pack, schema)
