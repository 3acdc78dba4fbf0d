"""Inflating captures and cutting them into pcapng blocks, inside Spark tasks.

Spark has no reader for gzipped pcapng, so this is the one place where the
package runs its own per-file code. A capture is inflated twice, in bounded
pieces, whatever its size. The first pass surveys it: it checks the gzip
stream, steps from block to block without keeping them, and notes where the
cut may start. The second pass cuts the whole blocks out. A damaged length of
any value so ends the capture there and keeps all earlier blocks.

Gzip cannot be entered in the middle, but a new member of a file can. A long
capture of several members is surveyed once and then cut by several tasks.

* ``ok`` - the inflated stream ended exactly at a block boundary
* ``truncated`` - it ended inside a block, a block length was under 12, or
  the gzip stream was cut; complete blocks before that point are kept
* ``failed`` - the file is empty, not gzip, fails a gzip check, or does not
  start with a little-endian section header. A failed capture has no blocks.

Errors reading the input itself (a missing file, an I/O failure) are not
caught: they fail the task so that Spark retries it.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa

from depthfeed.functions.layouts import (
    ENHANCED_PACKET_BLOCK,
    FEED_PROTOCOL,
    FRAME_COUNT_OFFSET,
    FRAME_MESSAGES_OFFSET,
    FRAME_PROTOCOL_OFFSET,
    MIN_FRAME_LENGTH,
    MIN_PAYLOAD,
    SIMPLE_PACKET_BLOCK,
)
from depthfeed.functions.walk import frame_offsets

SECTION_HEADER_TYPE = 0x0A0D0D0A
BYTE_ORDER_MAGIC = 0x1A2B3C4D

# Input chunk fed to the inflater, and the most it may return per call.
READ_CHUNK = 1 << 20
INFLATE_CHUNK = 1 << 22
# Output batches are cut at whichever comes first.
BATCH_ROWS = 8192
BATCH_BYTES = 16 << 20
# A task that cuts part of a capture starts at a gzip member at least so many compressed bytes behind the one before.
SEGMENT_BYTES = 32 << 20

BLOCK_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("trade_date", pa.date32()),
        ("block_no", pa.int64()),
        ("block_type", pa.int64()),
        ("body", pa.binary()),
        ("scan_status", pa.string()),
        ("error", pa.string()),
    ]
)
BLOCK_DDL = (
    "path string, trade_date date, block_no bigint, block_type bigint, body binary, "
    "scan_status string, error string"
)

COUNTS = ["frames", "frames_dropped", "cut_packets", "unknown_messages", "short_messages", "decoded"]
SUMMARY_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("trade_date", pa.date32()),
        ("scan_status", pa.string()),
        ("error", pa.string()),
        *((name, pa.int64()) for name in COUNTS),
    ]
)
SUMMARY_DDL = "path string, trade_date date, scan_status string, error string, " + ", ".join(
    f"{name} bigint" for name in COUNTS
)

COUNT_SCHEMA = pa.schema([("path", pa.string()), *((name, pa.int64()) for name in COUNTS)])
COUNT_DDL = "path string, " + ", ".join(f"{name} bigint" for name in COUNTS)

SEGMENT_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("trade_date", pa.date32()),
        ("uri", pa.string()),
        ("start", pa.int64()),
        ("skip", pa.int64()),
        ("block_no", pa.int64()),
        ("blocks", pa.int64()),
        ("scan_status", pa.string()),
        ("error", pa.string()),
    ]
)
SEGMENT_DDL = (
    "path string, trade_date date, uri string, start bigint, skip bigint, block_no bigint, blocks bigint, "
    "scan_status string, error string"
)


class CaptureFormatError(Exception):
    """The bytes are not a readable capture; the file fails, the task does not."""


def _inflate(chunks, members: list | None = None):
    """Yield the inflated bytes of a stream of one or more gzip members.

    Returns True when the input ended at the end of a member and False when it
    stopped inside one (a cut file). Zeros after a member are padding. Raises
    CaptureFormatError on bad gzip data. ``members`` gets the place of each
    member: its first byte in the input, and in what comes out.
    """
    inflater, begun = None, False
    read = made = 0
    for chunk in chunks:
        data = bytes(chunk)
        read += len(data)
        while data:
            if inflater is None:
                if begun and not (data := data.lstrip(b"\0")):
                    break
                inflater, begun = zlib.decompressobj(31), True
                if members is not None:
                    members.append((read - len(data), made))
            try:
                out = inflater.decompress(data, INFLATE_CHUNK)
            except zlib.error as exc:
                raise CaptureFormatError(f"gzip: {exc}") from None
            if out:
                made += len(out)
                yield out
            if inflater.eof:
                data = inflater.unused_data
                inflater = None
            else:
                data = inflater.unconsumed_tail
    if not read:
        raise CaptureFormatError("empty file")
    if inflater is None:
        return True
    try:
        tail = inflater.flush()
    except zlib.error:
        tail = b""
    if tail:
        yield tail
    return False


@dataclass
class Survey:
    """What the first pass finds out about a capture.

    ``segments`` are runs of blocks that can be cut apart from each other: the
    byte of the file to start at, the inflated bytes to leave out there, the
    number of the first block, and how many there are.
    """

    segments: list[tuple[int, int, int, int]]
    status: str


def survey(chunks) -> Survey:
    """Check a capture and count its whole blocks, without keeping them."""
    members, starts = [], []
    stream, complete = _inflate(chunks, members), None
    head, rest, size, following, n, damaged, seen = b"", b"", 0, 0, 0, False, 0
    while complete is None:
        try:
            piece = next(stream)
        except StopIteration as stop:
            complete = bool(stop.value)
            break
        if len(head) < 12:
            head += piece[:12]
        # ``data`` begins at byte ``base``, the next block at byte ``following``.
        base, data = size - len(rest), rest + piece if rest else piece
        size += len(piece)
        while not damaged and following + 8 <= size:
            while seen < len(members) and members[seen][1] <= following:
                at, made = members[seen]
                if not starts or at - starts[-1][0] >= SEGMENT_BYTES:
                    starts.append((at, following - made, n))
                seen += 1
            length = struct.unpack_from("<I", data, following - base + 4)[0]
            damaged = length < 12
            if not damaged:
                following += length
                n += 1
        rest = b"" if damaged or following >= size else data[following - base :]
    if len(head) < 12:
        raise CaptureFormatError("no pcapng section header")
    block_type, _, magic = struct.unpack_from("<III", head)
    if block_type != SECTION_HEADER_TYPE or magic != BYTE_ORDER_MAGIC:
        raise CaptureFormatError("not a little-endian pcapng section header")
    n -= following > size
    ends = [first for _, _, first in starts[1:]] + [n]
    segments = [(at, skip, first, end - first) for (at, skip, first), end in zip(starts, ends) if end > first]
    return Survey(segments, "ok" if complete and not damaged and following == size else "truncated")


def cut_blocks(chunks, n: int, skip: int = 0):
    """Yield (type, body) of ``n`` whole blocks that begin ``skip`` inflated bytes into the stream."""
    buf, pos = bytearray(), skip
    stream = _inflate(chunks)
    for _ in range(n):
        while len(buf) < pos + 8:
            if pos >= len(buf):
                pos -= len(buf)
                buf.clear()
            buf += next(stream)
        block_type, length = struct.unpack_from("<II", buf, pos)
        while len(buf) < pos + length:
            buf += next(stream)
        yield block_type, bytes(buf[pos + 8 : pos + length])
        pos += length
        if pos > READ_CHUNK:
            del buf[:pos]
            pos = 0


def scan_capture(open_chunks):
    """Yield (type, body) of each block of a capture; returns its status and error.

    ``open_chunks()`` gives a fresh iterator over the compressed bytes.
    """
    try:
        found = survey(open_chunks())
    except CaptureFormatError as exc:
        return "failed", str(exc)
    yield from cut_blocks(open_chunks(), sum(n for *_, n in found.segments))
    return found.status, None


def block_frame(block_type: int, body: bytes) -> bytes | None:
    """The network frame a block carries, by the rules of ``operators.packets``."""
    if block_type == ENHANCED_PACKET_BLOCK and len(body) >= 20:
        end = 20 + struct.unpack_from("<I", body, 12)[0]
        return body[20:end] if end <= len(body) else None
    if block_type == SIMPLE_PACKET_BLOCK and len(body) >= 8:
        return body[4 : 4 + struct.unpack_from("<I", body)[0]]
    return None


def count_messages(frame: bytes, counts: Counter) -> None:
    """Add to ``counts`` what the decode keeps and drops of a frame."""
    counts["frames"] += 1
    announced = 0
    if len(frame) >= MIN_FRAME_LENGTH and struct.unpack_from("<H", frame, FRAME_PROTOCOL_OFFSET)[0] == FEED_PROTOCOL:
        announced = struct.unpack_from("<H", frame, FRAME_COUNT_OFFSET)[0]
    if not announced:
        counts["frames_dropped"] += 1
        return
    offsets = frame_offsets(frame, announced, FRAME_MESSAGES_OFFSET)
    counts["cut_packets"] += len(offsets) < announced
    for at in offsets:
        minimum = MIN_PAYLOAD.get(frame[at + 2])
        if minimum is None:
            counts["unknown_messages"] += 1
        elif (frame[at] | frame[at + 1] << 8) - 1 < minimum:
            counts["short_messages"] += 1
        else:
            counts["decoded"] += 1


def _content_chunks(content: bytes):
    def open_chunks():
        view = memoryview(content)
        return (view[i : i + READ_CHUNK] for i in range(0, len(view), READ_CHUNK))
    return open_chunks


def file_chunks(uri: str, start: int = 0):
    """The bytes of a file from ``start`` on, whatever file system it is in."""
    from pyarrow import fs

    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        file.seek(start)
        while block := file.read(READ_CHUNK):
            yield block


def _captures(batches):
    """(path, trade_date, open_chunks) of each capture, whose bytes are in the batch."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch["path"][i].as_py(), batch["trade_date"][i].as_py(), _content_chunks(batch["content"][i].as_py() or b"")


def block_batches(found):
    """Arrow batches of (path, trade_date, block_no, block_type, body, scan_status, error) rows."""
    rows, size = [], 0
    for row in found:
        rows.append(row)
        size += len(row[4] or b"")
        if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
            yield batch_of(rows, BLOCK_SCHEMA)
            rows, size = [], 0
    yield batch_of(rows, BLOCK_SCHEMA)


def scan_arrow_batches(batches):
    """mapInArrow body: captures in, blocks out, each capture ending with its status row."""

    def rows():
        for path, day, open_chunks in _captures(batches):
            scan, block_no = scan_capture(open_chunks), 0
            while True:
                try:
                    block_type, body = next(scan)
                except StopIteration as stop:
                    yield path, day, block_no, None, None, *stop.value
                    break
                yield path, day, block_no, block_type, body, None, None
                block_no += 1

    return block_batches(rows())


def survey_arrow_batches(batches):
    """mapInArrow body: captures by location in, their segments out, each capture ending with its status row."""
    for batch in batches:
        for path, day, uri in zip(*(batch[name].to_pylist() for name in ("path", "trade_date", "uri"))):
            try:
                found, error = survey(file_chunks(uri)), None
            except CaptureFormatError as exc:
                found, error = Survey([], "failed"), str(exc)
            total = sum(n for *_, n in found.segments)
            rows = [(path, day, uri, *segment, None, None) for segment in found.segments]
            yield batch_of([*rows, (path, day, uri, None, None, total, None, found.status, error)], SEGMENT_SCHEMA)


def digest_arrow_batches(batches):
    """mapInArrow body: files by location in (path, uri), their length and SHA-256 out."""
    for batch in batches:
        for path, uri in zip(batch["path"].to_pylist(), batch["uri"].to_pylist()):
            digest, length = hashlib.sha256(), 0
            for chunk in file_chunks(uri):
                digest.update(chunk)
                length += len(chunk)
            yield pa.RecordBatch.from_pydict({"path": [path], "length": [length], "sha": [digest.hexdigest()]})


def cut_arrow_batches(batches):
    """mapInArrow body: segments in, their blocks out."""

    def rows():
        for batch in batches:
            for segment in batch.to_pylist():
                cut = cut_blocks(file_chunks(segment["uri"], segment["start"]), segment["blocks"], segment["skip"])
                for block_no, (block_type, body) in enumerate(cut, segment["block_no"]):
                    yield segment["path"], segment["trade_date"], block_no, block_type, body, None, None

    return block_batches(rows())


def count_arrow_batches(batches):
    """mapInArrow body: frames in (path, frame), for each run of them what the decode keeps and drops."""
    for batch in batches:
        counts: dict[str, Counter] = {}
        for path, frame in zip(batch["path"].to_pylist(), batch["frame"].to_pylist()):
            count_messages(frame, counts.setdefault(path, Counter()))
        rows = [(path, *(found[name] for name in COUNTS)) for path, found in counts.items()]
        yield batch_of(rows, COUNT_SCHEMA)


def summarise_arrow_batches(batches, messages: bool = True):
    """mapInArrow body: captures in, one row each with status and, with ``messages``, what the decode keeps."""
    for path, day, open_chunks in _captures(batches):
        scan, counts = scan_capture(open_chunks), Counter()
        while True:
            try:
                block_type, body = next(scan)
            except StopIteration as stop:
                yield batch_of([(path, day, *stop.value, *(counts[name] for name in COUNTS))], SUMMARY_SCHEMA)
                break
            if messages and (frame := block_frame(block_type, body)) is not None:
                count_messages(frame, counts)


def batch_of(rows, schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
