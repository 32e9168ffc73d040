"""Writing pages to WARC archives and reading archives in byte ranges."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANGE_BYTES = 8 << 20
READ_BYTES = 1 << 20
CRAWLED = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAGIC = b"\x1f\x8b\x08"
FILES = "path string, size long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def _open_store(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder) if ":" in folder else f"file://{folder}")


def _member(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP headers but not the payload."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", CRAWLED),
        ("WARC-Payload-Digest", f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write one record for each page and return the archives' (path, size).

    Of pages with an equal payload of at least ``least_bytes``, the one with the largest
    ``page_id`` is a response and the others revisit it. Needs ``page_id``, ``url`` and
    ``html``; other columns are ignored. A null html is an empty payload, a null url is
    left out, and control characters and spaces in a url are percent-encoded. A page
    without an id is a response, unless one with an id has its payload. Rows that repeat
    the largest id are all responses. An empty table writes nothing.

    ``folder`` is a folder that all executors reach. Each attempt at a task writes a file
    of its own name, and only those of attempts that succeeded are returned.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.when(F.length("payload") >= least_bytes, F.sha1("payload")))
    last = rows.groupBy("digest").agg(F.max("page_id").alias("last_id")).withColumnRenamed("digest", "last_digest")
    linked = rows.join(last, F.col("digest") == F.col("last_digest"), "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("last_id")), F.col("last_id"))
    linked = linked.select(F.col("page_id").cast("long").alias("page_id"), "url", "payload", refers.cast("long").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_store(folder)
        path, out = f"{root}/{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(4)), strict=True):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                out.write(_member(row[0].as_py(), row[1].as_py(), row[2].as_py(), row[3].as_py()))
        if out is not None:
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "size": pa.array([size], pa.int64())})

    return linked.mapInArrow(write, FILES).checkpoint()


class _Reader:
    """The bytes of a file from a place on, read as they are needed."""

    def __init__(self, source: pa.NativeFile, at: int):
        source.seek(at)
        self.source, self.at, self.data = source, at, b""

    def more(self) -> bool:
        new = self.source.read(READ_BYTES)
        self.data += new
        return bool(new)

    def skip(self, n: int) -> None:
        self.at, self.data = self.at + n, self.data[n:]

    def starts_record(self, i: int) -> bool:
        """Whether a gzip member that holds a record starts at data[i]."""
        while len(self.data) < i + 256 and self.more():
            pass
        try:
            return zlib.decompressobj(31).decompress(self.data[i : i + 256], 5) == b"WARC/"
        except zlib.error:
            return False

    def find_record(self, end: int) -> bool:
        """Go to the next record that starts before ``end``."""
        start = 0
        while True:
            i = self.data.find(MAGIC, start)
            if i < 0:
                keep = max(0, len(self.data) - len(MAGIC) + 1)
                self.skip(keep)
                start = 0
                if self.at >= end or not self.more():
                    return False
            elif self.at + i >= end:
                return False
            elif self.starts_record(i):
                self.skip(i)
                return True
            else:
                start = i + 1

    def member(self) -> bytes:
        """The content of the gzip member here; goes to its end."""
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not self.data and not self.more():
                raise EOFError("an archive ends inside a record")
            parts.append(unpacker.decompress(self.data))
            used = len(self.data) - len(unpacker.unused_data)
            self.skip(used)
        return b"".join(parts)


def _number(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def _record(content: bytes, with_payload: bool) -> tuple | None:
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    kind = fields["WARC-Type"]
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    ids = _number(fields["WARC-Record-ID"]), _number(fields.get("WARC-Refers-To"))
    return ids[0], fields.get("WARC-Target-URI"), kind, ids[1], digest, length, payload if with_payload and kind == "response" else None


def read_archives(files: DataFrame, folder: str, with_payload: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the response and revisit records of archives, given as (path, size).

    Files are cut into byte ranges, one row of work each. A range looks for the first
    gzip magic whose member decodes to a record header, and owns the records that start
    inside it, so each record is read once wherever the cuts fall. A response whose
    payload does not match its length and digest raises. ``payload`` is null for revisits,
    whose length and digest are those of the page they refer to.
    """
    starts = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes)))
    ranges = files.filter("size > 0").select("path", starts.alias("start"))
    # A row here is little data but much work, so the number of tasks follows the ranges.
    ranges = ranges.repartition(-(-max(1, ranges.count()) // 2), "path", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _open_store(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                with store.open_input_file(path) as source:
                    reader, end, rows, held = _Reader(source, start), start + range_bytes, [], 0
                    here = reader.find_record(end)
                    while here:
                        content = reader.member()
                        if row := _record(content, with_payload):
                            rows.append(row)
                            held += len(content) if with_payload else 200
                        here = reader.at < end and (bool(reader.data) or reader.more()) and reader.find_record(end)
                        if rows and (held > READ_BYTES or not here):
                            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema, strict=True)], schema=schema)
                            rows, held = [], 0

    return ranges.mapInArrow(read, RECORDS)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder that the cluster shares."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir must name a folder that all executors reach")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
