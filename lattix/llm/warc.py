"""Web archives (WARC): a writer that stores equal payloads once, and a splittable reader.

Archives hold one gzip member for each record.  The reader cuts them into byte
ranges.  A task looks for the gzip magic number from its range's start on,
accepts a member if it decodes to a WARC record that another member or the
file's end follows, and owns the records that start inside its range, so large
archives are read by many tasks without an index.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattix.llm.batches import by_bytes
from lattix.llm.files import new_file, open_file
from lattix.llm.ranges import default_parts

#: Compressed bytes at which an archive is closed, and that a task reads.
ARCHIVE_BYTES, RANGE_BYTES = 64 << 20, 8 << 20
#: Shorter payloads are stored again rather than referred to.
LEAST_SHARED = 100

_MAGIC = b"\x1f\x8b\x08"
_BLOCK = 1 << 18
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Adds ``digest`` (SHA-256 of the payload) and ``refers_to``.

    Of pages with equal payloads of LEAST_SHARED bytes or more, all but that
    with the smallest id refer to it and lose their payload, not its size.
    """
    payload = F.coalesce("payload", F.lit("").cast("binary"))
    pages = pages.withColumns({"payload": payload, "size": F.octet_length(payload).cast("bigint"), "digest": F.sha2(payload, 256)})
    shared = pages.filter(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    marked = pages.join(shared.filter("n > 1").drop("n"), "digest", "left")
    revisit = F.coalesce(F.col("first") < F.col("page_id"), F.lit(False))
    return marked.withColumns(
        {"refers_to": F.when(revisit, F.col("first")), "payload": F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("payload"))}
    ).drop("first")


def _record(page_id: int, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record of an HTTP response, or of a revisit that keeps only its head."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head += [f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each page (page_id, url, payload) and return the archives (file, bytes).

    Null payloads are empty, pages without a url have no target URI, and a null
    page_id is written as -1.
    """

    def write(batches):
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        records = (
            _record(*row, date)
            for whole in batches
            for batch in by_bytes(whole, ["payload"])
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "size", "digest", "refers_to")))
        )
        for record in records:
            with new_file(folder, ".warc.gz") as (name, out):
                while record is not None:
                    member = zlib.compressobj(6, zlib.DEFLATED, 31)
                    out.write(member.compress(record) + member.flush())
                    record = next(records, None) if out.tell() < ARCHIVE_BYTES else None
                size = out.tell()
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([size])], ["file", "bytes"])

    pages = pages.select(F.coalesce("page_id", F.lit(-1)).cast("bigint").alias("page_id"), "url", "payload")
    marked = mark_revisits(pages).select("page_id", "url", "payload", "size", "digest", "refers_to")
    files = marked.mapInArrow(write, "file string, bytes bigint").collect()  # one row for each archive
    return pages.sparkSession.createDataFrame(files, "file string, bytes bigint")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The archives below a folder, as read_archives takes them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.warc.gz")
    return files.load(folder).select(F.col("path").alias("file"), F.col("length").alias("bytes"))


class _Source:
    """A file's bytes from a position on, read block by block."""

    def __init__(self, file, at: int):
        self._file, self.at, self._held = file, at, bytearray()
        file.seek(at)

    def peek(self, n: int, ahead: int = 0) -> bytes:
        """The ``n`` bytes that follow the next ``ahead`` ones, fewer at the file's end."""
        while len(self._held) < ahead + n and (more := self._file.read(_BLOCK)):
            self._held += more
        return bytes(self._held[ahead : ahead + n])

    def skip(self, n: int) -> None:
        del self._held[:n]
        self.at += n

    def find(self, end: int) -> bool:
        """Go on to the next gzip magic number that starts before ``end``."""
        while self.at < end:
            block = self.peek(_BLOCK)
            found = block.find(_MAGIC)
            if found >= 0:
                self.skip(found)
                return self.at < end
            if len(block) < len(_MAGIC):
                return False
            self.skip(len(block) - len(_MAGIC) + 1)
        return False

    def member(self) -> tuple[bytes, int] | None:
        """The record whose member starts here and the member's size, if it is one."""
        decoder, parts, used, first = zlib.decompressobj(31), [], 0, True
        try:
            while not decoder.eof:
                block = self.peek(_BLOCK, used)
                if not block:
                    return None
                parts.append(decoder.decompress(block))
                used += len(block) - len(decoder.unused_data)
                if first and len(parts[0]) >= 5 and not parts[0].startswith(b"WARC/"):
                    return None
                first = first and len(parts[0]) < 5
        except zlib.error:
            return None
        after = self.peek(len(_MAGIC), used)
        record = b"".join(parts)
        return (record, used) if record.startswith(b"WARC/") and after in (b"", _MAGIC) else None


def records_in(file, start: int, end: int) -> Iterator[bytes]:
    """The records that start in ``start:end`` of an open archive."""
    source = _Source(file, start)
    while source.find(end):
        found = source.member()
        if found:
            source.skip(found[1])
            yield found[0]
        else:
            source.skip(1)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields.get("content-length", 0))].partition(b"\r\n\r\n")
    kind = fields.get("warc-type")
    digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
    if kind == "revisit":  # the full payload is with the record that it refers to
        digest, size = fields.get("warc-payload-digest", "").rpartition(":")[2], int(_fields(http).get("content-length", 0))
    of = {k: fields[k].strip("<>") if k in fields else None for k in ("warc-record-id", "warc-refers-to", "warc-target-uri")}
    return of["warc-record-id"], kind, of["warc-refers-to"], of["warc-target-uri"], size, digest, payload


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of archives (file, bytes), each byte range read by a task of its own.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) are those of the full
    payload, which a revisit record does not hold itself.
    """
    names = ["record_id", "record_type", "refers_to", "url", "payload_bytes", "payload_digest", "payload"]
    kinds = [*[pa.string()] * 4, pa.int64(), pa.string(), pa.binary()]

    def read(batches):
        for batch in batches:
            for name, start, end in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "end"))):
                rows, held = [], 0
                with open_file(name) as file:
                    for record in records_in(file, start, end):
                        rows.append(_parse(record))
                        held += len(record)
                        if held >= RANGE_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    starts = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("bigint"))
    ranges = archives.select("file", F.explode(starts).alias("start")).withColumn("end", F.col("start") + range_bytes)
    ranges = ranges.repartition(default_parts(archives), "file", "start")
    return ranges.mapInArrow(
        read,
        "record_id string, record_type string, refers_to string, url string, payload_bytes bigint, payload_digest string, payload binary",
    )
