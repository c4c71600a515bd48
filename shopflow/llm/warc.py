"""Writing web pages as WARC archives from many tasks, and reading archives in byte ranges.

Every record is a gzip member of its own, as the WARC format asks for.  That
makes an archive splittable: a task that is given a byte range looks for the gzip
magic number, decodes the start of the candidate member, and takes it for a
record only if a WARC header comes out.  A range owns the records that start in it.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.tables import read_table, store
from shopflow.session import fresh_work_dir

GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Payloads below this size are always stored in full: a revisit record would save nothing.
LEAST_SHARED_BYTES = 100
RANGE_BYTES = 32_000_000
READ_BYTES = 1_000_000

# Over how many tasks the pages of one payload are spread when they look up its first page.
SPREAD = 32

ARCHIVES = "file string, bytes long, records long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder on storage that all executors share, and the folder's path there."""
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def with_revisits(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Rows (page_id, url, payload, digest, bytes, refers_to) from (page_id, url, html).

    Of pages with equal payloads of ``least_bytes`` or more, those that do not
    have the smallest page_id refer to it.  Null html is an empty payload.  Rows that repeat the
    smallest page_id are all stored in full.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns({"digest": F.sha2("payload", 256), "bytes": F.octet_length("payload").cast("long")})
    first = rows.filter(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    shared = first.filter("n > 1").select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("lane"))
    lane = F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)).cast("int")
    found = rows.withColumn("lane", lane).join(shared, ["digest", "lane"], "left")
    return found.select("page_id", "url", "payload", "digest", "bytes", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the response's HTTP header, with the full length, and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write rows of (page_id, url, payload, digest, refers_to) below ``folder``, one archive for each task; returns their list.

    The list (file, bytes, records) is stored.  An archive that a failed or
    repeated attempt of a task leaves behind is not on it, so read by the list.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        files.create_dir(path)
        name, count = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                    record = record_bytes(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"], date)
                    out.write(pack.compress(record) + pack.flush())
                    count += 1
            size = out.tell()
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "bytes": [size], "records": [count]})

    columns = pages.select("page_id", "url", "payload", "digest", "refers_to")
    return store(columns.mapInArrow(write, ARCHIVES), "warc-list")


class RangeReader:
    """The records that start in [begin, end) of an archive of ``size`` bytes."""

    def __init__(self, source: pa.NativeFile, size: int, begin: int, end: int) -> None:
        self.source, self.size, self.begin, self.end = source, size, begin, min(end, size)

    def read(self, at: int, count: int) -> bytes:
        self.source.seek(at)
        return self.source.read(max(0, min(count, self.size - at)))

    def member(self, at: int) -> tuple[bytes, int] | None:
        """The content of the gzip member at ``at`` and where it ends, or None if no WARC record starts there."""
        unpack, parts, place = zlib.decompressobj(31), [], at
        while not unpack.eof and (data := self.read(place, 65536 if place == at else READ_BYTES)):
            try:
                parts.append(unpack.decompress(data))
            except zlib.error:
                return None
            place += len(data)
            if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                return None
        return (b"".join(parts), place - len(unpack.unused_data)) if unpack.eof else None

    def records(self) -> Iterator[bytes]:
        at = self.begin
        while at < self.end:
            window = self.read(at, READ_BYTES + len(GZIP_MAGIC) - 1)
            found = window.find(GZIP_MAGIC)
            if found < 0 or at + found >= self.end:
                at += READ_BYTES if found < 0 else self.end
                continue
            record = self.member(at + found)
            if record:
                yield record[0]
            at = record[1] if record else at + found + 1


def parse_record(record: bytes) -> dict:
    """The fields of RECORDS; the digest and length of a response are those of the payload as it was read."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = {k: fields.get(k, "").removeprefix("<urn:page:").rstrip(">") for k in ("WARC-Record-ID", "WARC-Refers-To")}
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": int(page["WARC-Record-ID"]) if page["WARC-Record-ID"] else None,
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": int(page["WARC-Refers-To"]) if page["WARC-Refers-To"] else None,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records (RECORDS) of archives listed as (file, bytes), read in ranges of ``range_bytes``."""
    begins = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = archives.select("file", "bytes", F.explode(begins).alias("begin"))
    # With their number given, Spark does not merge the few short rows into one task.
    ranges = ranges.repartition(max(1, ranges.count()), "file", "begin")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                folder, _, name = row["file"].rpartition("/")
                files, path = open_folder(folder)
                rows, size = [], 0
                with files.open_input_file(f"{path}/{name}") as source:
                    for record in RangeReader(source, row["bytes"], row["begin"], row["begin"] + range_bytes).records():
                        rows.append(parse_record(record))
                        size += len(record)
                        if size > READ_BYTES * 8:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.mapInArrow(read, RECORDS)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives below the session's shared folder and read back from them."""
    archives = write_archives(with_revisits(read_table(spark, folder, "pages")), fresh_work_dir(spark, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
