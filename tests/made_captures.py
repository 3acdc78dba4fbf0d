"""Small captures that tests build byte by byte. All content is made up."""

from __future__ import annotations

import gzip
import struct

HEADER = struct.pack("<IIIHHqI", 0x0A0D0D0A, 28, 0x1A2B3C4D, 1, 0, -1, 28)


def block(kind: int, body: bytes) -> bytes:
    return struct.pack("<II", kind, 12 + len(body)) + body + struct.pack("<I", 12 + len(body))


def system_event(timestamp: int) -> bytes:
    return b"S" + b"O" + struct.pack("<q", timestamp)


def trade(timestamp: int, symbol: str, size: int, price: int = 10_000) -> bytes:
    return b"T\0" + struct.pack("<q8sIqq", timestamp, symbol.encode().ljust(8), size, price, 1)


def halt(timestamp: int, symbol: str) -> bytes:
    return b"HH" + struct.pack("<q8s4s", timestamp, symbol.encode().ljust(8), b"T1  ")


def packet(*messages: bytes, sequence: int = 1, sent: int = 0, session: int = 7) -> bytes:
    """A feed packet with the messages, as an enhanced packet block."""
    header = struct.pack("<HHIIHHqqq", 1, 0x8004, 1, session, 0, len(messages), 0, sequence, sent)
    frame = bytes(42) + header[:40] + b"".join(struct.pack("<H", len(m)) + m for m in messages)
    return block(6, struct.pack("<IIIII", 0, 0, 0, len(frame), len(frame)) + frame)


def capture(*blocks: bytes) -> bytes:
    return gzip.compress(HEADER + b"".join(blocks), mtime=0)


def listing(spark, files: dict[str, bytes]):
    rows = [(path, len(content), bytearray(content)) for path, content in files.items()]
    return spark.createDataFrame(rows, "path string, length long, content binary").selectExpr(
        "path", "timestamp_ntz'2024-01-03 20:00:00' AS modification_time", "length", "content"
    )


def update(timestamp: int, symbol: str, size: int, price: int, side: str = "B") -> bytes:
    """A price-level update of the bid or the ask side."""
    return (b"8" if side == "B" else b"5") + b"\1" + struct.pack("<q8sIq", timestamp, symbol.encode().ljust(8), size, price)
