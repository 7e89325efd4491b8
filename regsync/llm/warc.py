"""Write web pages to WARC archives and read archives in parallel byte ranges.

Each record is a gzip member of its own.  A reading task gets a byte range of
a file, looks for the first place in it where a gzip member starts whose
content begins with a valid record header, and from there reads all records
that start inside its range.  So one large archive is read by many tasks.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsync.session import materialise

MAGIC = b"\x1f\x8b\x08"
#: Payloads from this size on are stored once.
LEAST_SHARED = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes read at once: in the middle of a range, and where a record ends soon.
_CHUNK, _STEP = 1 << 20, 1 << 12


def _store(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and inner path of a path or URI, as Spark names them."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = uri.replace("file:", "file://", 1)
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    if uri.startswith("file://"):
        return pafs.LocalFileSystem(), uri.removeprefix("file://")
    return pafs.FileSystem.from_uri(uri)


def _record(row: dict, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names the response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    revisit = row["refers_to"] is not None
    body = http.encode() + (b"" if revisit else row["payload"])
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if row['page_id'] is None else row['page_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(row['url'] or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha256:{row['payload_digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", f"WARC-Profile: {PROFILE}"]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str, file_bytes: int = 1 << 30) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to ``folder``; returns ``path`` and ``size`` of the archives.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one
    with the smallest id is written whole and the others as revisits of it;
    repeated rows of that smallest id are all written whole, as are payloads
    that only rows without an id have.  A NULL ``html`` is an empty payload.
    Each task writes files under new names, up to about ``file_bytes`` each,
    and only finished tasks are listed, so a lost task leaves nothing that is
    read.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")}
    )
    shared = (
        records.where(F.col("payload_bytes") >= LEAST_SHARED)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    records = records.join(shared, "payload_digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("refers_to")), F.col("refers_to"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, inner = _store(folder)
        files.create_dir(inner, recursive=True)
        out, name, size = None, "", 0
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
                    out, size = files.open_output_stream(f"{inner}/{name}", compression=None), 0
                member = _record(batch.slice(i, 1).to_pylist()[0], date)
                out.write(member)
                size += len(member)
                if size >= file_bytes:
                    out.close()
                    out = None
                    yield pa.record_batch([[f"{folder}/{name}"], [size]], ["path", "size"])
        if out is not None:
            out.close()
            yield pa.record_batch([[f"{folder}/{name}"], [size]], ["path", "size"])

    return materialise(records.mapInArrow(run, "path string, size long"))


class _Onward:
    """Reads a file once, from ``start`` on, and keeps what hasn't been passed yet.

    Up to ``end`` it reads large chunks, and behind it little more than the last
    record needs.
    """

    def __init__(self, file: pa.NativeFile, start: int, end: int) -> None:
        file.seek(start)
        self.file, self.first, self.end, self.data = file, start, end, bytearray()

    def more(self) -> bool:
        read = self.file.read(min(_CHUNK, max(self.end - self.first - len(self.data), _STEP)))
        self.data += read
        return bool(read)

    def piece(self, place: int, size: int) -> bytes:
        """Up to ``size`` bytes from ``place`` on; fewer only at the end of the file."""
        at = place - self.first
        while at + size > len(self.data) and self.more():
            pass
        return bytes(self.data[at : at + size])

    def next_magic(self, place: int) -> int | None:
        """The first place from ``place`` and before ``end`` that looks like a gzip member."""
        while place < self.end:
            del self.data[: place - self.first]
            self.first = place
            found = self.data.find(MAGIC)
            if found >= 0:
                return place + found if place + found < self.end else None
            # The mark may have begun in the last bytes that were read.
            place += max(len(self.data) - len(MAGIC) + 1, 0)
            if not self.more():
                return None
        return None


def _member(file: _Onward, start: int) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, block and end of the record whose gzip member starts at ``start``, if one does."""
    unpacker, parts, at = zlib.decompressobj(31), [], start
    while not unpacker.eof:
        piece = file.piece(at, min(_STEP << len(parts), _CHUNK))
        if not piece:
            return None
        at += len(piece)
        try:
            parts.append(unpacker.decompress(piece))
        except zlib.error:
            return None
        if len(parts) == 1 and not parts[0].startswith(b"WARC/1."):
            return None
    head, found, block = b"".join(parts).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    size = fields.get("Content-Length", "")
    if not found or "WARC-Type" not in fields or not size.isdigit() or len(block) < int(size):
        return None
    return fields, block[: int(size)], at - len(unpacker.unused_data)


def records_in_range(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """All records that start in ``[start, end)``; damaged ones are passed over."""
    onward = _Onward(file, start, end)
    while (at := onward.next_magic(start)) is not None:
        record = _member(onward, at)
        if record is None:
            start = at + 1
        else:
            yield record[:2]
            start = record[2]


def read_archives(spark: SparkSession, archives: DataFrame, range_bytes: int = 64 << 20) -> DataFrame:
    """Records of the archives listed as ``path`` and ``size``.

    Returns ``record_id``, ``record_type``, ``url``, ``refers_to``,
    ``payload_digest`` and ``payload_bytes`` as the headers state them, and
    ``payload`` (NULL for revisits).  An HTTP header is taken off the payload.
    """
    ranges = archives.select(
        "path",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))).alias("start"),
    )
    schema = (
        "record_id string, record_type string, url string, refers_to string, payload_digest string, "
        "payload_bytes long, payload binary"
    )
    kinds = pa.schema(
        [(c, pa.string()) for c in ("record_id", "record_type", "url", "refers_to", "payload_digest")]
        + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
    )

    def row(fields: dict[str, str], block: bytes) -> dict:
        head, payload = b"", block
        if fields.get("Content-Type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
        stated = [v.split(b":", 1)[1] for v in head.split(b"\r\n") if v.lower().startswith(b"content-length:")]
        revisit = fields["WARC-Type"] == "revisit"
        return {
            "record_id": fields.get("WARC-Record-ID", "").strip("<>"),
            "record_type": fields["WARC-Type"],
            "url": fields.get("WARC-Target-URI"),
            "refers_to": fields["WARC-Refers-To"].strip("<>") if "WARC-Refers-To" in fields else None,
            "payload_digest": fields.get("WARC-Payload-Digest"),
            "payload_bytes": int(stated[0]) if stated and revisit else len(payload),
            "payload": None if revisit else payload,
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.to_pylist():
                files, inner = _store(place["path"])
                rows, size = [], 0
                with files.open_input_file(inner) as file:
                    for record in records_in_range(file, place["start"], place["start"] + range_bytes):
                        rows.append(row(*record))
                        size += len(record[1])
                        if size > 8 * _CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    # Ranges are few and each is much work, so each gets a task of its own where there are enough.
    tasks = max(spark.sparkContext.defaultParallelism, ranges.count())
    return ranges.repartition(tasks).mapInArrow(run, schema)
