"""WARC archives: write page captures, and read archives back in byte ranges."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgap.llm.tables import stored

MAGIC = b"\x1f\x8b\x08"  # gzip member, method deflate
READ_BYTES = 1 << 18
ARCHIVE_BYTES = 1 << 30  # a new archive is begun beyond this size
NO_DATE = "1970-01-01T00:00:00Z"


def _open(location: str) -> tuple[FileSystem, str]:
    """The file system of a folder or file named as Spark names it, and the path there."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", location))


def _header_value(value: str) -> str:
    """A value that can't end its header line: blanks and control characters are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def encode_record(page_id, url: str | None, payload: bytes, digest: str, first_id=None, date: str = NO_DATE) -> bytes:
    """One gzip member that holds a response record, or a revisit record if ``first_id`` is given.

    A revisit keeps the HTTP header, with the length of the payload, and leaves
    the payload itself to the response that it refers to.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if first_id is None else b"")
    fields = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = _header_value(url)
    if first_id is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{first_id}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    least_revisit_bytes: int = 100,
) -> DataFrame:
    """Write one record for each row of ``pages`` and return the archives: (path, bytes, records).

    Of rows with equal payloads of at least ``least_revisit_bytes``, those with
    the smallest id become responses and the others revisits of it; a null
    payload counts as empty. In a group in which no row has an id all rows are
    responses. Each task writes archives of its own; what a lost or repeated
    task leaves behind isn't listed in the result and so never read.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    long_enough = F.octet_length("payload") >= least_revisit_bytes
    firsts = (
        rows.where(long_enough).groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1 and first_id is not null").drop("n")
    )
    marked = rows.join(firsts, "digest", "left").withColumn(
        "first_id", F.when(~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id").cast("string"))
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        sink, listed = None, []
        for batch in batches:
            for page_id, url, payload, digest, first_id in batch.itertuples(index=False):
                if sink is None or sink.tell() >= ARCHIVE_BYTES:
                    if sink is not None:
                        sink.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    sink = system.open_output_stream(f"{root}/{name}", compression=None)
                    listed.append([f"{folder}/{name}", 0, 0])
                sink.write(encode_record(page_id, url, payload, digest, first_id))
                listed[-1][1:] = sink.tell(), listed[-1][2] + 1
        if sink is not None:
            sink.close()
        yield pd.DataFrame(listed, columns=["path", "bytes", "records"])

    columns = marked.select(F.col("id").cast("string").alias("id"), "url", "payload", "digest", "first_id")
    return stored(columns.mapInPandas(write, "path string, bytes long, records long"), "archives")


def _is_record(source, at: int) -> bool:
    """Whether the gzip member at this place decodes and begins as a WARC record."""
    source.seek(at)
    try:
        return zlib.decompressobj(31).decompress(source.read(1024), 5) == b"WARC/"
    except zlib.error:
        return False


def _next_record(source, at: int, end: int) -> int:
    """The first place from ``at`` and before ``end`` where a record begins, else ``end``."""
    while at < end:
        source.seek(at)
        window = source.read(min(READ_BYTES, end - at) + len(MAGIC) - 1)
        found = window.find(MAGIC)
        while found >= 0:
            if _is_record(source, at + found):
                return at + found
            found = window.find(MAGIC, found + 1)
        at += READ_BYTES
    return end


def _member(source, at: int) -> tuple[bytes, int]:
    """The decoded gzip member at this place, and where it ends."""
    source.seek(at)
    unpacker, parts, taken = zlib.decompressobj(31), [], 0
    while not unpacker.eof:
        data = source.read(READ_BYTES)
        if not data:
            raise zlib.error("the archive ends inside a record")
        parts.append(unpacker.decompress(data))
        taken += len(data)
    return b"".join(parts), at + taken - len(unpacker.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _bare(reference: str | None) -> str | None:
    return reference and reference.strip("<>").removeprefix("urn:page:")


def decode_record(data: bytes) -> dict:
    """The columns of a record; the length and digest of a revisit are those of the payload it stands for."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields.get("content-length", len(rest)))]
    kind, payload, length = fields.get("warc-type"), block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = len(payload) if kind != "revisit" else int(_fields(http).get("content-length", 0))
    stated = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    return {
        "record_id": _bare(fields.get("warc-record-id")),
        "record_type": kind,
        "url": fields.get("warc-target-uri"),
        "refers_to": _bare(fields.get("warc-refers-to")),
        "payload_bytes": length,
        "payload_digest": stated if kind == "revisit" else hashlib.sha256(payload).hexdigest(),
        "payload": payload,
    }


def records_in_range(source, start: int, end: int) -> Iterator[dict]:
    """The records that begin in [start, end) of an open archive, wherever they end.

    A damaged record is left out, and reading goes on at the next sound one.
    """
    at = _next_record(source, start, end)
    while at < end:
        try:
            data, after = _member(source, at)
        except zlib.error:
            at = _next_record(source, at + 1, end)
            continue
        yield decode_record(data)
        at = after if after >= end or _is_record(source, after) else _next_record(source, after, end)


RECORD = "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string"


def read_archives(archives: DataFrame, split_bytes: int = 1 << 26, payloads: bool = True) -> DataFrame:
    """The records of all archives (path, bytes), each read in ranges of ``split_bytes``.

    Ranges need no index: a task looks for the first sound gzip member in its
    range and reads every record that begins there. ``payloads`` tells whether
    to return the payload column too; a revisit has an empty one.
    """
    ranges = archives.where("bytes > 0").select(
        "path", "bytes", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes))).alias("start")
    )
    schema = RECORD + ", payload binary" * payloads
    names = [field.split()[0] for field in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, size, start in batch.itertuples(index=False):
                system, file = _open(path)
                rows, held = [], 0
                with system.open_input_file(file) as source:
                    for record in records_in_range(source, start, min(size, start + split_bytes)):
                        rows.append([record[name] for name in names])
                        held += len(record["payload"]) * payloads + 500
                        if held > READ_BYTES * 32:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    tasks = max(1, ranges.count())
    return ranges.repartitionByRange(tasks, "path", "start").mapInPandas(read, schema)
