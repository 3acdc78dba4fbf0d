"""A plain-Python decoder of gzipped pcapng feed captures, one file at a time.

It is written straight from the format description, independently of the
Spark code, and serves as the brute-force answer the distributed jobs are
compared with. It is only meant for small test files.
"""

from __future__ import annotations

import datetime as dt
import re
import struct
import zlib

# Message type byte -> (name, minimum payload length).
TYPES = {
    0x38: ("price_level_update_buy", 29),
    0x35: ("price_level_update_sell", 29),
    0x54: ("trade_report", 37),
    0x42: ("trade_break", 37),
    0x58: ("official_price", 25),
    0x41: ("auction_information", 79),
    0x44: ("security_directory", 30),
    0x48: ("trading_status", 21),
    0x4F: ("operational_halt", 17),
    0x50: ("short_sale_status", 17),
    0x49: ("retail_liquidity", 17),
    0x45: ("security_event", 17),
    0x53: ("system_event", 9),
}

# Enum byte -> label tables, then the label for any other byte.
PRICE_TYPE = ({0x51: "opening", 0x4D: "closing"}, "unknown")
AUCTION_TYPE = ({0x4F: "opening", 0x43: "closing", 0x49: "ipo", 0x48: "halt", 0x56: "volatility"}, "unknown")
IMBALANCE_SIDE = ({0x42: "B", 0x53: "S"}, "")
TRADING_STATUS = ({0x48: "halted", 0x4F: "order_acceptance_period", 0x50: "paused", 0x54: "trading"}, "unknown")
HALT_STATUS = ({0x4F: "halted", 0x4E: "not_halted"}, "unknown")
SHORT_SALE_DETAIL = ({0x20: "none", 0x41: "activated", 0x43: "continued"}, "unknown")
RETAIL_INDICATOR = ({0x20: "none", 0x41: "buy", 0x42: "sell", 0x43: "buy_and_sell"}, "unknown")
SECURITY_EVENT = ({0x4F: "opening_process_complete", 0x43: "closing_process_complete"}, "unknown")
SYSTEM_EVENT = (
    {0x4F: "start_of_messages", 0x53: "start_of_system_hours", 0x52: "start_of_regular_hours",
     0x4D: "end_of_regular_hours", 0x45: "end_of_system_hours", 0x43: "end_of_messages"},
    "unknown",
)

COLUMNS = [
    "msg_type", "timestamp", "symbol", "flags", "side", "price", "size", "trade_id",
    "is_trade_break", "price_type", "auction_type", "paired_shares", "reference_price",
    "indicative_clearing_price", "imbalance_shares", "imbalance_side", "extension_number",
    "scheduled_auction_time", "auction_book_clearing_price", "collar_reference_price",
    "lower_auction_collar", "upper_auction_collar", "round_lot_size", "adj_poc_price",
    "luld_tier", "trading_status", "reason", "halt_status", "short_sale_status",
    "short_sale_detail", "retail_indicator", "security_event", "system_event",
]


def trade_day(path: str):
    name = path.rsplit("/", 1)[-1]
    if not name.endswith(".pcap.gz"):
        return None
    head = name[:8]
    if not re.fullmatch(r"\d{8}", head):
        return None
    try:
        return dt.datetime.strptime(head, "%Y%m%d").date()
    except ValueError:
        return None


def inflate(content: bytes):
    """(data, complete, error): all gzip members; complete is False when cut."""
    if not content:
        return b"", False, "empty"
    out = []
    rest = content
    while rest:
        d = zlib.decompressobj(31)
        try:
            out.append(d.decompress(rest))
        except zlib.error as exc:
            return b"".join(out), False, str(exc)
        if not d.eof:
            return b"".join(out), False, None
        rest = d.unused_data
    return b"".join(out), True, None


def blocks(content: bytes):
    """(list of (type, body), status, error)."""
    data, complete, error = inflate(content)
    if error is not None:
        return [], "failed", error
    if len(data) < 12 or struct.unpack_from("<I", data, 0)[0] != 0x0A0D0D0A or struct.unpack_from("<I", data, 8)[0] != 0x1A2B3C4D:
        return [], "failed", "no section header"
    out = []
    pos = 0
    clean = False
    while True:
        if len(data) - pos < 8:
            clean = len(data) == pos
            break
        kind, length = struct.unpack_from("<II", data, pos)
        if length < 12 or pos + length > len(data):
            break
        out.append((kind, data[pos + 8 : pos + length]))
        pos += length
    status = "ok" if clean and complete else "truncated"
    return out, status, None


def frame_of(kind: int, body: bytes):
    if kind == 6:
        if len(body) < 20:
            return None
        cap = struct.unpack_from("<I", body, 12)[0]
        if 20 + cap > len(body):
            return None
        return body[20 : 20 + cap]
    if kind == 3:
        if len(body) < 8:
            return None
        orig = struct.unpack_from("<I", body, 0)[0]
        return body[4 : 4 + min(orig, len(body) - 4)]
    return None


def messages_of(frame: bytes):
    """(count, list of (msg_no, type_code, payload)) for a feed frame, else None."""
    if len(frame) <= 84 or struct.unpack_from("<H", frame, 44)[0] != 0x8004:
        return None
    count = struct.unpack_from("<H", frame, 56)[0]
    if count == 0:
        return None
    pos = 82
    out = []
    for i in range(count):
        if len(frame) - pos < 3:
            break
        n = struct.unpack_from("<H", frame, pos)[0]
        if n == 0 or pos + 2 + n > len(frame):
            break
        out.append((i, frame[pos + 2], frame[pos + 3 : pos + 2 + n]))
        pos += 2 + n
    return count, out


# The code points with the Unicode White_Space property.
WHITE_SPACE = set(
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def text(b: bytes) -> str:
    try:
        s = b.decode("utf-8")
    except UnicodeDecodeError:
        return ""
    while s and s[-1] in WHITE_SPACE:
        s = s[:-1]
    return s


def _u(p, o, w):
    return int.from_bytes(p[o : o + w], "little")


def _i64(p, o):
    return struct.unpack_from("<q", p, o)[0]


def _px(p, o):
    return _i64(p, o) / 10000.0


def _enum(table, p, o):
    labels, default = table
    return labels.get(p[o], default)


def decode(type_code: int, p: bytes):
    """One message-table row as a dict, or None for unknown or short messages."""
    if type_code not in TYPES:
        return None
    name, minimum = TYPES[type_code]
    if len(p) < minimum:
        return None
    row = dict.fromkeys(COLUMNS)
    row["msg_type"] = name
    row["timestamp"] = _i64(p, 1)
    row["symbol"] = "" if type_code == 0x53 else text(p[9:17])
    if type_code in (0x38, 0x35):
        row.update(flags=p[0], side="B" if type_code == 0x38 else "S", size=_u(p, 17, 4), price=_px(p, 21))
    elif type_code in (0x54, 0x42):
        row.update(flags=p[0], size=_u(p, 17, 4), price=_px(p, 21), trade_id=_i64(p, 29),
                   is_trade_break=type_code == 0x42)
    elif type_code == 0x58:
        row.update(price_type=_enum(PRICE_TYPE, p, 0), price=_px(p, 17))
    elif type_code == 0x41:
        row.update(
            auction_type=_enum(AUCTION_TYPE, p, 0), paired_shares=_u(p, 17, 4),
            reference_price=_px(p, 21), indicative_clearing_price=_px(p, 29),
            imbalance_shares=_u(p, 37, 4), imbalance_side=_enum(IMBALANCE_SIDE, p, 41),
            extension_number=p[42], scheduled_auction_time=_u(p, 43, 4),
            auction_book_clearing_price=_px(p, 47), collar_reference_price=_px(p, 55),
            lower_auction_collar=_px(p, 63), upper_auction_collar=_px(p, 71),
        )
    elif type_code == 0x44:
        row.update(flags=p[0], round_lot_size=_u(p, 17, 4), adj_poc_price=_px(p, 21), luld_tier=p[29])
    elif type_code == 0x48:
        row.update(trading_status=_enum(TRADING_STATUS, p, 0), reason=text(p[17:21]))
    elif type_code == 0x4F:
        row.update(halt_status=_enum(HALT_STATUS, p, 0))
    elif type_code == 0x50:
        row.update(short_sale_status=p[0],
                   short_sale_detail=_enum(SHORT_SALE_DETAIL, p, 17) if len(p) > 17 else "unknown")
    elif type_code == 0x49:
        row.update(retail_indicator=_enum(RETAIL_INDICATOR, p, 0))
    elif type_code == 0x45:
        row.update(security_event=_enum(SECURITY_EVENT, p, 0))
    elif type_code == 0x53:
        row.update(system_event=_enum(SYSTEM_EVENT, p, 0))
    return row


def decode_file(path: str, content: bytes):
    """Everything a capture gives: status, block count, frame count and message rows."""
    day = trade_day(path)
    found, status, error = blocks(content)
    result = {"status": status, "error": error, "blocks": len(found), "frames": 0,
              "feed_frames": 0, "raw": 0, "rows": []}
    if status == "failed":
        result["blocks"] = 0
        return result
    for block_no, (kind, body) in enumerate(found):
        frame = frame_of(kind, body)
        if frame is None:
            continue
        result["frames"] += 1
        got = messages_of(frame)
        if got is None:
            continue
        result["feed_frames"] += 1
        result["raw"] += len(got[1])
        for msg_no, type_code, payload in got[1]:
            row = decode(type_code, payload)
            if row is not None:
                row.update(trade_date=day, source_file=path, block_no=block_no, msg_no=msg_no)
                result["rows"].append(row)
    return result
