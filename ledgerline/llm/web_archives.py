"""WARC records in ZIP packages: a writer, and a reader that never unpacks.

A package holds a WARC file with one gzip member per record and an index of
the records' places, both stored without further compression.  The reader
parses the ZIP directories (ZIP64 included), finds the stored members, and
reads only the byte ranges of the directory, the index and the records it is
asked for.

Packages go to a folder that all executors share; any store that Arrow can
open works.  Each writing attempt has a file name of its own, and only the
files of finished attempts are listed, so a repeated task leaves no duplicate
records.

Of pages with equal payloads the one with the largest id is written in full as
a response; the others revisit it.  Null payloads count as empty.  Equal rows
are all responses if theirs is the largest id.  A null id ranks below others.
An empty table gives no packages and no records.  A payload of any length forms
one record, which a single task holds in memory.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import new_folder, stored

RANGE_BYTES = 4 << 20
RANGES_PER_TASK = 32
DATA_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/records.idx"

RECORDS = (
    "page_id {id}, url string, record_type string, refers_to {id}, payload_bytes long, payload_digest string, payload binary"
)
_RECORD_TYPES = (pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())


def _opened(path: str, mode: str) -> BinaryIO:
    store, place = fs.FileSystem.from_uri(path)
    return store.open_input_file(place) if mode == "r" else store.open_output_stream(place)


class Member(NamedTuple):
    """A member of a ZIP package: where its stored bytes lie."""

    name: str
    method: int
    start: int
    size: int


def read_range(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def _wide_fields(extra: bytes, size: int, packed: int, header: int) -> tuple[int, int, int]:
    """Replace the fields that are full by their 64-bit values."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            size, packed, header = (next(values) if v == 0xFFFFFFFF else v for v in (size, packed, header))
        at += 4 + length
    return size, packed, header


def members(file: BinaryIO, length: int) -> Iterator[Member]:
    """Members of a ZIP package, from its central directory."""
    tail_size = min(length, 65_557 + 20)
    tail = read_range(file, length - tail_size, tail_size)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    _, size, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[end - 20 : end - 16] == b"PK\x06\x07":
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        size, start = struct.unpack_from("<QQ", read_range(file, at, 56), 40)
    directory, at = read_range(file, start, size), 0
    while at < size:
        method, packed, plain, name, extra, note = struct.unpack_from("<10xH8xIIHHH", directory, at)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        rest = directory[at + 46 + name : at + 46 + name + extra]
        _, packed, header = _wide_fields(rest, plain, packed, header)
        own = struct.unpack_from("<HH", read_range(file, header, 30), 26)
        yield Member(directory[at + 46 : at + 46 + name].decode(), method, header + 30 + sum(own), packed)
        at += 46 + name + extra + note


def _record(row: dict) -> bytes:
    """One WARC record as a gzip member; a revisit has no block."""
    payload = (row["payload"] or b"") if row["record_type"] == "response" else b""
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": "".join((row["url"] or "").split()),
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "X-Payload-Length": row["payload_bytes"],
        "X-Page-ID": "" if row["page_id"] is None else row["page_id"],
        "X-Refers-To-Page-ID": "" if row["refers_to"] is None else row["refers_to"],
        "Content-Length": len(payload),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + payload + b"\r\n\r\n", 4, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of one unpacked WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write all pages into packages, one per task; (path, length) of each."""
    folder = new_folder(pages.sparkSession, "archives")
    payload = F.encode(F.coalesce(payload_col, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
    shared = rows.groupBy("sha1").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1")
    shared = stored(shared.select("sha1", "original"), "shared-payloads")
    first = F.coalesce(F.col("page_id").eqNullSafe(F.col("original")) | F.col("original").isNull(), F.lit(True))
    typed = rows.join(shared, "sha1", "left").select(
        "page_id", "url", "payload", F.unhex("sha1").alias("sha1"),
        F.when(first, "response").otherwise("revisit").alias("record_type"), F.when(~first, F.col("original")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, index, at = f"{folder}-{uuid.uuid4().hex}.zip", io.StringIO(), 0
        first_batch = next((b for b in batches if b.num_rows), None)
        if first_batch is None:
            return
        with _opened(path, "w") as file:
            with zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
                with package.open(DATA_MEMBER, "w", force_zip64=True) as data:
                    for batch in itertools.chain([first_batch], batches):
                        for n in range(batch.num_rows):
                            row = {name: batch[name][n].as_py() for name in batch.schema.names}
                            row |= {"payload_digest": base64.b32encode(row["sha1"]).decode(), "payload_bytes": len(row["payload"])}
                            data.write(packed := _record(row))
                            index.write(f"{at} {len(packed)}\n")
                            at += len(packed)
                package.writestr(INDEX_MEMBER, index.getvalue())
            length = file.tell()
        yield pa.record_batch({"path": [path], "length": [length]})

    return stored(typed.mapInArrow(write, "path string, length long"), "archive-list")


def record_ranges(archives: DataFrame) -> DataFrame:
    """Byte ranges that hold whole records, from each package's index:
    (path, start, sizes)."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length in zip(batch["path"].to_pylist(), batch["length"].to_pylist()):
                with _opened(path, "r") as file:
                    found = {m.name: m for m in members(file, length)}
                    index, data = found[INDEX_MEMBER], found[DATA_MEMBER]
                    start, sizes = data.start, []
                    for line in read_range(file, index.start, index.size).splitlines():
                        sizes.append(int(line.split()[1]))
                        if sum(sizes) >= RANGE_BYTES:
                            yield pa.record_batch({"path": [path], "start": [start], "sizes": [sizes]})
                            start, sizes = start + sum(sizes), []
                    if sizes:
                        yield pa.record_batch({"path": [path], "start": [start], "sizes": [sizes]})

    return archives.mapInArrow(locate, "path string, start long, sizes array<long>")


def read_archives(archives: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Records of the listed packages; ``payload`` is null for revisits."""
    schema = RECORDS.format(id=id_type)
    names = [f.split()[0] for f in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, sizes in zip(*(batch[c].to_pylist() for c in ("path", "start", "sizes"))):
                with _opened(path, "r") as file:
                    data, at, rows = read_range(file, start, sum(sizes)), 0, []
                for size in sizes:
                    fields, block = parse_record(zlib.decompress(data[at : at + size], 31))
                    at += size
                    response = fields["WARC-Type"] == "response"
                    rows.append((
                        fields["X-Page-ID"] or None, fields["WARC-Target-URI"], fields["WARC-Type"], fields["X-Refers-To-Page-ID"] or None,
                        int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), block if response else None,
                    ))
                    if response and base64.b32encode(hashlib.sha1(block).digest()).decode() != rows[-1][5]:
                        raise ValueError(f"damaged record of page {rows[-1][0]} in {path}")
                yield pa.record_batch([pa.array(c, t) for t, c in zip(_RECORD_TYPES, zip(*rows))], names)

    plain = schema.replace(f"page_id {id_type}", "page_id string").replace(f"refers_to {id_type}", "refers_to string")
    ranges = stored(record_ranges(archives), "record-ranges")
    count = ranges.count()
    # The list is small but stands for all data, so its size can't decide on the number of tasks.
    tasks = max(min(count, archives.sparkSession.sparkContext.defaultParallelism), -(-count // RANGES_PER_TASK), 1)
    records = ranges.repartitionByRange(tasks, "path", "start").mapInArrow(read, plain)
    return records.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into packages and list the records read back."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    records = read_archives(write_archives(pages), pages.schema["page_id"].dataType.simpleString())
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
