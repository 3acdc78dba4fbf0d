"""Web archives: writing pages as WARC records and reading archives that may be damaged.

Each record is a gzip member of its own. Where a member fails its checks, or a
record its length or digest, the reader looks for the next place where a
member or a version line begins and goes on there. What it had to leave out is
reported as gaps, so no damage goes unnoticed and no later record is lost.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthfeed.llm.shared import written
from depthfeed.plans import workspace

#: Payloads of fewer bytes are stored each time, since a reference would save nothing.
LEAST_SHARED = 100
#: An archive is closed once it holds so many bytes.
ARCHIVE_BYTES = 256 << 20
#: Bytes that are read at once, and payload bytes that a task returns at once.
CHUNK, BATCH = 1 << 20, 8 << 20

GZIP = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
HEAD_END = b"\r\n\r\n"
LONGEST_HEAD = 1 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Records are dated alike, so that the same pages give the same archives.
DATE = dt.datetime(2024, 1, 1).strftime("%Y-%m-%dT%H:%M:%SZ")


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to) -> bytes:
    """A WARC record: a response with its payload, or a revisit that names the response with the same payload."""
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{"" if page_id is None else page_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Payload-Length": str(len(payload)),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + HEAD_END


def write_archives(pages: DataFrame) -> DataFrame:
    """Write a record for each page to archives in the shared folder. Result: uri and records of each archive.

    The payload is the page's html, empty where null. Of pages with equal
    payloads of at least LEAST_SHARED bytes the one with the smallest page_id
    is stored and the others refer to it. Rows that repeat that page_id are
    stored too; pages without an id refer to others but are not referred to.
    The result lists whole archives only: what a lost task had begun stays
    beside them unlisted.
    """
    payload = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    large = digested.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
    first = large.agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers_to = F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id")).cast("string")
    records = digested.join(first, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))
    folder = workspace.run_dir(pages.sparkSession, "archives")

    def write(batches):
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(root, recursive=True)
        rows = (row for batch in batches for part in batch_rows(batch) for row in part)
        row = next(rows, None)
        while row is not None:
            name, n, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
            with filesystem.open_output_stream(f"{root}/{name}", compression=None) as archive:
                while row is not None and size < ARCHIVE_BYTES:
                    text = row["payload"].encode("utf-8", "surrogatepass")
                    packer = zlib.compressobj(wbits=31)
                    member = packer.compress(record(row["page_id"], row["url"], text, row["digest"], row["refers_to"])) + packer.flush()
                    archive.write(member)
                    n, size, row = n + 1, size + len(member), next(rows, None)
            yield pa.RecordBatch.from_pydict({"uri": [f"{folder}/{name}"], "records": [n]})

    return written(records.mapInArrow(write, "uri string, records bigint"), "archive-list")


def batch_rows(batch: pa.RecordBatch, size: int = 64):
    """The rows of a batch as dicts, a few at a time."""
    return (batch.slice(start, size).to_pylist() for start in range(0, len(batch), size))


class Source:
    """Bytes of a file by position, with the last chunk at hand."""

    def __init__(self, file):
        self.file, self.start, self.chunk = file, 0, b""
        file.seek(0, 2)
        self.size = file.tell()

    def read(self, at: int, size: int) -> bytes:
        """``size`` bytes from ``at``, fewer at the end of the file."""
        if at < self.start or at + size > self.start + len(self.chunk):
            self.file.seek(at)
            self.start, self.chunk = at, self.file.read(max(size, CHUNK))
        return self.chunk[at - self.start : at - self.start + size]

    def find(self, at: int) -> int | None:
        """Where the next gzip member or version line may begin, from ``at`` on."""
        while len(piece := self.read(at, CHUNK)) >= len(GZIP):
            places = [place for mark in (GZIP, VERSION) if (place := piece.find(mark)) >= 0]
            if places:
                return at + min(places)
            at += max(1, len(piece) - len(VERSION) + 1)
        return None


def _member(source: Source, at: int) -> tuple[bytes, int]:
    """What the gzip member at ``at`` holds, and where it ends. Raises ValueError if it fails its checks."""
    inflater, parts, end = zlib.decompressobj(31), [], at
    while not inflater.eof:
        piece = source.read(end, 1 << 14)
        if not piece:
            raise ValueError("a compressed member is cut short")
        try:
            parts.append(inflater.decompress(piece))
        except zlib.error as error:
            raise ValueError(f"a compressed member is damaged: {error}") from None
        end += len(piece)
    return b"".join(parts), end - len(inflater.unused_data)


def _size(head: bytes) -> int:
    """The bytes of the record that begins with ``head``, by its own account."""
    length = re.search(rb"\r\nContent-Length: *(\d{1,18})\r\n", head[: head.find(HEAD_END) + 2], re.I)
    if not length:
        raise ValueError("a record has no length")
    return head.find(HEAD_END) + len(HEAD_END) + int(length[1]) + len(HEAD_END)


def _plain(source: Source, at: int) -> tuple[bytes, int]:
    """The uncompressed record at ``at`` and where it ends."""
    end = at + _size(source.read(at, LONGEST_HEAD))
    # Whatever length a damaged record claims, nothing is read before its end has the right mark.
    if end > source.size or source.read(end - len(HEAD_END), len(HEAD_END)) != HEAD_END:
        raise ValueError("a record's length is wrong")
    return source.read(at, end - at), end


def _records(content: bytes):
    """Each record of a gzip member as (fields, None), and (None, reason) where there should be one."""
    at = 0
    while 0 <= at < len(content):
        try:
            end = at + _size(content[at : at + LONGEST_HEAD])
            fields = parse(content[at:end])
        except ValueError as error:
            yield None, str(error)
            at = content.find(VERSION, at + 1)
            continue
        yield fields, None
        at = end


def parse(content: bytes) -> dict:
    """The fields of a record and its payload. Raises ValueError if its length or a digest is wrong."""
    head, found, rest = content.partition(HEAD_END)
    if not found or not head.startswith(VERSION):
        raise ValueError("no record begins here")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    fields = {name.lower(): value for name, value in fields.items()}
    length = int(fields.get("content-length", "-1"))
    block = rest[:length]
    if length < 0 or rest[length:] != HEAD_END:
        raise ValueError("a record's length is wrong")
    payload = block.partition(HEAD_END)[2] if "application/http" in fields.get("content-type", "") else block
    stored = fields.get("warc-type") != "revisit"
    for name, data in (("warc-block-digest", block), *[("warc-payload-digest", payload)] * stored):
        kind, _, digest = fields.get(name, "").partition(":")
        if kind == "sha256" and hashlib.sha256(data).hexdigest() != digest:
            raise ValueError(f"{name} is wrong")
    return fields | {"payload": payload if stored else None}


def salvage(source: Source):
    """Each whole record of an archive as (start, end, fields, None), and each gap as (start, end, None, reason).

    Records of one gzip member have its start and end in common. Where only
    some of them can be read, the member is reported as a gap as well.
    """
    at, gap, reason = 0, None, None
    while source.read(at, 1):
        try:
            start = source.read(at, len(VERSION))
            if not start.startswith((GZIP, VERSION)):
                raise ValueError("no record begins here")
            if start.startswith(GZIP):
                content, end = _member(source, at)
                found = list(_records(content))
            else:
                content, end = _plain(source, at)
                found = [(parse(content), None)]
            problem = next((problem for _, problem in found if problem), None if found else "a compressed member is empty")
            if not any(fields for fields, _ in found):
                raise ValueError(problem)
        except ValueError as error:
            if gap is None:
                gap, reason = at, str(error)
            following = source.find(at + 1)
            if following is None:
                break
            at = following
            continue
        if gap is not None:
            yield gap, at, None, reason
            gap = None
        yield from ((at, end, fields, None) for fields, _ in found if fields)
        if problem:
            yield at, end, None, problem
        at = end
    if gap is not None:
        yield gap, source.size, None, reason


def read_archives(archives: DataFrame) -> DataFrame:
    """All records that can be read from the archives, and the gaps between them.

    ``archives`` has uri. Result: uri, start and end (bytes in the archive),
    record_type, record_id, url, payload_digest, payload_length, refers_to,
    payload, problem. A gap has a problem and no record; a revisit has no
    payload. Archives may be compressed by record, by groups of records that
    fit into memory, or not at all. A file that can't be opened fails the task, so that Spark tries again.
    """
    names = {"record_type": "warc-type", "record_id": "warc-record-id", "url": "warc-target-uri",
             "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
    kinds = pa.schema([("uri", pa.string()), ("start", pa.int64()), ("end", pa.int64()), *((n, pa.string()) for n in names),
                       ("payload_length", pa.int64()), ("payload", pa.binary()), ("problem", pa.string())])

    def read(batches):
        from pyarrow import fs

        rows, size = [], 0
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            filesystem, path = fs.FileSystem.from_uri(uri)
            with filesystem.open_input_file(path) as file:
                for start, end, fields, problem in salvage(Source(file)):
                    row = {"uri": uri, "start": start, "end": end, "problem": problem}
                    if fields:
                        payload = fields["payload"]
                        length = fields.get("payload-length") if payload is None else len(payload)
                        row |= {name: fields.get(field) for name, field in names.items()}
                        row |= {"payload": payload, "payload_length": length and int(length)}
                        size += len(payload or b"")
                    rows.append(row)
                    if size > BATCH or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, kinds)

    # An archive is a task's work, however short the list is.
    spread = archives.select("uri").repartition(max(1, archives.count()))
    return spread.mapInArrow(
        read, "uri string, start bigint, end bigint, " + ", ".join(f"{n} string" for n in names) + ", payload_length bigint, payload binary, problem string"
    )


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write the pages to archives and read them back.

    Result, one row for each row of ``pages``: page_id, payload_bytes,
    payload_digest, record_type (response or revisit), refers_to.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()
    page = lambda name: F.expr(f"nullif(regexp_extract({name}, '^<urn:page:(.*)>$', 1), '')").cast(id_type)
    found = read_archives(write_archives(pages)).where("problem is null")
    return found.select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.expr("substr(payload_digest, 8)").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"),
    )
