"""Web archives (WARC 1.1) written from page tables and read back in chunks.

A payload is never held whole by a Python task: pages are cut into rows of one chunk
each, written to compressed archives as they come, and read back as rows of record,
chunk number and chunk, each with the digest of the payload up to there. A page whose
payload another page has already is written as a revisit of it, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir
from .store import keep

CHUNK = 1 << 20
RECORD_ID = "urn:page:"


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id`` and ``refers_to`` of pages whose payload a page with a smaller id has.

    Payloads under ``least_bytes`` count as different. ``pages`` has ``page_id`` and
    ``payload``; pages that share the smallest id all keep their payload.
    """
    digests = keep(pages.where(F.octet_length("payload") >= least_bytes).select("page_id", F.sha1("payload").alias("sha1")), "digests")
    groups = digests.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last")
    return keep(digests.join(groups, "sha1").where("page_id > refers_to").select("page_id", "refers_to").distinct(), "revisits")


def _header(fields: list[tuple[str, str]], first: str) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields), "", ""]).encode()


def write_archives(pages: DataFrame, revisits: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Write a record for each page; returns the ``path`` and number of ``records`` of each archive.

    ``pages`` has ``page_id``, ``url`` and ``payload`` (binary); a NULL payload is written as
    an empty one. Archives go to a new folder shared by the cluster. Only archives of finished tasks are listed, so one that
    a lost executor left unfinished is never read.
    """
    folder = fresh_dir(pages.sparkSession, "archives")
    known = revisits.select(F.col("page_id").alias("revisit_id"), "refers_to")
    filled = pages.withColumn("payload", F.coalesce("payload", F.lit("").cast("binary")))
    rows = filled.join(known, F.col("page_id") == F.col("revisit_id"), "left").withColumn("size", F.octet_length("payload").cast("long"))
    last = F.when(F.col("refers_to").isNotNull() | (F.col("size") == 0), 0).otherwise(F.floor((F.col("size") - 1) / chunk))
    chunks = rows.select(
        "page_id", F.coalesce("url", F.lit("")).alias("url"), "refers_to", "size", F.sha1("payload").alias("sha1"), "payload", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("chunk_no")
    ).select(
        "page_id", "url", "refers_to", "size", "sha1", "chunk_no",
        F.when(F.col("refers_to").isNull(), F.expr(f"substring(payload, cast(1 + chunk_no * {chunk}L as int), {chunk})")).alias("chunk"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        path, out, packer, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, None, 0
        for batch in batches:
            for row in range(batch.num_rows):
                page, url, refers_to, size, sha1, number, chunk = (c[row].as_py() for c in batch.columns)
                if out is None:
                    system, place = fs.FileSystem.from_uri(path)
                    system.create_dir(place.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(place, compression=None)
                if number == 0:  # the record before, if any, is complete
                    if packer:
                        out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    packer, records = zlib.compressobj(1, wbits=31), records + 1
                    http = _header([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(size))], "HTTP/1.1 200 OK")
                    kept = refers_to is None
                    fields = [
                        ("WARC-Type", "response" if kept else "revisit"),
                        ("WARC-Record-ID", f"<{RECORD_ID}{page}>"),
                        ("WARC-Date", "1970-01-01T00:00:00Z"),  # the pages carry no date
                        ("WARC-Target-URI", "".join(url.split())),
                        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()),
                        ("Content-Type", "application/http;msgtype=response"),
                        ("Content-Length", str(len(http) + (size if kept else 0))),
                    ]
                    if not kept:
                        fields += [
                            ("WARC-Refers-To", f"<{RECORD_ID}{refers_to}>"),
                            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                        ]
                    out.write(packer.compress(_header(fields, "WARC/1.1") + http))
                if chunk:
                    out.write(packer.compress(chunk))
        if out is not None:
            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([records], pa.int64())})

    return keep(chunks.mapInArrow(write, "path string, records bigint"), "archive-list")


class _Unpacked:
    """Bytes of a file of gzip members, decompressed as they are asked for."""

    def __init__(self, stream):
        self.stream, self.packed, self.ready, self.member = stream, b"", b"", None

    def more(self) -> bool:
        if not self.packed:
            self.packed = self.stream.read(1 << 16)
        if not self.packed:
            return False
        self.member = self.member or zlib.decompressobj(wbits=31)
        self.ready += self.member.decompress(self.packed, 1 << 20)
        self.packed = self.member.unconsumed_tail or self.member.unused_data
        if self.member.eof:
            self.member = None
        return True

    def take(self, size: int) -> bytes:
        while len(self.ready) < size and self.more():
            pass
        part, self.ready = self.ready[:size], self.ready[size:]
        return part

    def head(self) -> dict[str, str] | None:
        """The lines up to the next empty one, by lower-case name; None at the end."""
        while b"\r\n\r\n" not in self.ready:
            if not self.more():
                return None
        head, _, self.ready = self.ready.partition(b"\r\n\r\n")
        lines = head.decode().split("\r\n")[1:]
        return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)} | {"": str(len(head) + 4)}


CHUNK_ROWS = (
    "page_id bigint, record_type string, refers_to bigint, chunk_no int, chunk binary, payload_bytes bigint, payload_digest string, last boolean"
)


CHUNK_COLUMNS = [field.split()[0] for field in CHUNK_ROWS.split(", ")]
ARROW_TYPES = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]


def _records(source: _Unpacked, chunk: int) -> Iterator[tuple]:
    """Rows of CHUNK_ROWS for the records of one archive."""
    number = lambda uri: None if uri is None or uri.endswith(":None>") else int(uri.removeprefix(f"<{RECORD_ID}").rstrip(">"))
    while (head := source.head()) is not None:
        http = source.head()
        page, expected = number(head["warc-record-id"]), head["warc-payload-digest"].removeprefix("sha1:")
        left, at, done, digest = int(head["content-length"]) - int(http[""]), 0, 0, hashlib.sha1()
        if head["warc-type"] == "revisit":
            yield page, "revisit", number(head["warc-refers-to"]), 0, None, int(http["content-length"]), expected, True
        else:
            while True:
                part = source.take(min(chunk, left))
                digest.update(part)
                left, done = left - len(part), done + len(part)
                so_far = base64.b32encode(digest.digest()).decode()
                if left and not part or not left and so_far != expected:
                    raise ValueError(f"record {page} is damaged")
                yield page, "response", None, at, part, done, so_far, not left
                at += 1
                if not left:
                    break
        source.take(4)


def read_archives(archives: DataFrame, chunk: int = CHUNK, payloads: bool = True) -> DataFrame:
    """The archives as rows of one payload chunk each, in any order.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) cover the payload up to and
    with the row's chunk, so the row marked ``last`` has those of the whole payload. They
    are checked against the record's header there. A revisit is one row without a chunk,
    with the figures of the payload it stands for. Without ``payloads`` chunks are NULL.
    """
    files = max(1, archives.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), ARROW_TYPES, strict=True)], CHUNK_COLUMNS)

        rows, held = [], 0
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            system, place = fs.FileSystem.from_uri(path)
            with system.open_input_stream(place, compression=None) as stream:
                for row in _records(_Unpacked(stream), chunk):
                    held += len(row[4] or b"")
                    rows.append(row if payloads else (*row[:4], None, *row[5:]))
                    if held > 8 * CHUNK or len(rows) == 5000:
                        yield table(rows)
                        rows, held = [], 0
        if rows:
            yield table(rows)

    return archives.select("path").repartition(files).mapInArrow(read, CHUNK_ROWS)
