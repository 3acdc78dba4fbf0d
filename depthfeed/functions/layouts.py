"""The feed's wire format as data.

Every schema, filter and decode expression in the package is derived from the
tables below, so a layout change is made in one place. Offsets count from zero
and are relative to the message payload, which starts after the type byte.
All integers are little-endian.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Message type codes, their names and the minimum payload length in bytes.
MESSAGE_TYPES: tuple[tuple[int, str, int], ...] = (
    (0x38, "price_level_update_buy", 29),
    (0x35, "price_level_update_sell", 29),
    (0x54, "trade_report", 37),
    (0x42, "trade_break", 37),
    (0x58, "official_price", 25),
    (0x41, "auction_information", 79),
    (0x44, "security_directory", 30),
    (0x48, "trading_status", 21),
    (0x4F, "operational_halt", 17),
    (0x50, "short_sale_status", 17),
    (0x49, "retail_liquidity", 17),
    (0x45, "security_event", 17),
    (0x53, "system_event", 9),
)

TYPE_NAMES: dict[int, str] = {code: name for code, name, _ in MESSAGE_TYPES}
TYPE_CODES: dict[str, int] = {name: code for code, name, _ in MESSAGE_TYPES}
MIN_PAYLOAD: dict[int, int] = {code: minimum for code, _, minimum in MESSAGE_TYPES}

# Byte value -> label for each enumerated column, and the label of any other byte.
ENUMS: dict[str, tuple[dict[int, str], str]] = {
    "price_type": ({0x51: "opening", 0x4D: "closing"}, "unknown"),
    "auction_type": (
        {0x4F: "opening", 0x43: "closing", 0x49: "ipo", 0x48: "halt", 0x56: "volatility"},
        "unknown",
    ),
    "imbalance_side": ({0x42: "B", 0x53: "S"}, ""),
    "trading_status": (
        {0x48: "halted", 0x4F: "order_acceptance_period", 0x50: "paused", 0x54: "trading"},
        "unknown",
    ),
    "halt_status": ({0x4F: "halted", 0x4E: "not_halted"}, "unknown"),
    "short_sale_detail": ({0x20: "none", 0x41: "activated", 0x43: "continued"}, "unknown"),
    "retail_indicator": (
        {0x20: "none", 0x41: "buy", 0x42: "sell", 0x43: "buy_and_sell"},
        "unknown",
    ),
    "security_event": (
        {0x4F: "opening_process_complete", 0x43: "closing_process_complete"},
        "unknown",
    ),
    "system_event": (
        {
            0x4F: "start_of_messages",
            0x53: "start_of_system_hours",
            0x52: "start_of_regular_hours",
            0x4D: "end_of_regular_hours",
            0x45: "end_of_system_hours",
            0x43: "end_of_messages",
        },
        "unknown",
    ),
}


@dataclass(frozen=True)
class Field:
    """One output column of one message type.

    kind is one of: u8, u32, i64 (integers), px (i64 / 10000), text4, text8
    (UTF-8 text of that many bytes), enum (a byte looked up in ENUMS under the
    column's name), enum_opt (the same, but the byte may be absent), const.
    """

    column: str
    kind: str
    offset: int = 0
    value: object = None


TIMESTAMP = Field("timestamp", "i64", 1)
SYMBOL = Field("symbol", "text8", 9)

# The fields each message type fills, besides msg_type.
LAYOUTS: dict[int, tuple[Field, ...]] = {
    0x38: (TIMESTAMP, SYMBOL, Field("flags", "u8", 0), Field("side", "const", value="B"),
           Field("size", "u32", 17), Field("price", "px", 21)),
    0x35: (TIMESTAMP, SYMBOL, Field("flags", "u8", 0), Field("side", "const", value="S"),
           Field("size", "u32", 17), Field("price", "px", 21)),
    0x54: (TIMESTAMP, SYMBOL, Field("flags", "u8", 0), Field("size", "u32", 17),
           Field("price", "px", 21), Field("trade_id", "i64", 29),
           Field("is_trade_break", "const", value=False)),
    0x42: (TIMESTAMP, SYMBOL, Field("flags", "u8", 0), Field("size", "u32", 17),
           Field("price", "px", 21), Field("trade_id", "i64", 29),
           Field("is_trade_break", "const", value=True)),
    0x58: (TIMESTAMP, SYMBOL, Field("price_type", "enum", 0), Field("price", "px", 17)),
    0x41: (TIMESTAMP, SYMBOL, Field("auction_type", "enum", 0),
           Field("paired_shares", "u32", 17), Field("reference_price", "px", 21),
           Field("indicative_clearing_price", "px", 29), Field("imbalance_shares", "u32", 37),
           Field("imbalance_side", "enum", 41), Field("extension_number", "u8", 42),
           Field("scheduled_auction_time", "u32", 43),
           Field("auction_book_clearing_price", "px", 47),
           Field("collar_reference_price", "px", 55), Field("lower_auction_collar", "px", 63),
           Field("upper_auction_collar", "px", 71)),
    0x44: (TIMESTAMP, SYMBOL, Field("flags", "u8", 0), Field("round_lot_size", "u32", 17),
           Field("adj_poc_price", "px", 21), Field("luld_tier", "u8", 29)),
    0x48: (TIMESTAMP, SYMBOL, Field("trading_status", "enum", 0), Field("reason", "text4", 17)),
    0x4F: (TIMESTAMP, SYMBOL, Field("halt_status", "enum", 0)),
    0x50: (TIMESTAMP, SYMBOL, Field("short_sale_status", "u8", 0),
           Field("short_sale_detail", "enum_opt", 17)),
    0x49: (TIMESTAMP, SYMBOL, Field("retail_indicator", "enum", 0)),
    0x45: (TIMESTAMP, SYMBOL, Field("security_event", "enum", 0)),
    0x53: (TIMESTAMP, Field("symbol", "const", value=""), Field("system_event", "enum", 0)),
}

# The flat message table, in output order.
MESSAGE_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("msg_type", T.StringType()),
    ("timestamp", T.LongType()),
    ("symbol", T.StringType()),
    ("flags", T.ShortType()),
    ("side", T.StringType()),
    ("price", T.DoubleType()),
    ("size", T.LongType()),
    ("trade_id", T.LongType()),
    ("is_trade_break", T.BooleanType()),
    ("price_type", T.StringType()),
    ("auction_type", T.StringType()),
    ("paired_shares", T.LongType()),
    ("reference_price", T.DoubleType()),
    ("indicative_clearing_price", T.DoubleType()),
    ("imbalance_shares", T.LongType()),
    ("imbalance_side", T.StringType()),
    ("extension_number", T.ShortType()),
    ("scheduled_auction_time", T.LongType()),
    ("auction_book_clearing_price", T.DoubleType()),
    ("collar_reference_price", T.DoubleType()),
    ("lower_auction_collar", T.DoubleType()),
    ("upper_auction_collar", T.DoubleType()),
    ("round_lot_size", T.LongType()),
    ("adj_poc_price", T.DoubleType()),
    ("luld_tier", T.ShortType()),
    ("trading_status", T.StringType()),
    ("reason", T.StringType()),
    ("halt_status", T.StringType()),
    ("short_sale_status", T.ShortType()),
    ("short_sale_detail", T.StringType()),
    ("retail_indicator", T.StringType()),
    ("security_event", T.StringType()),
    ("system_event", T.StringType()),
)

COLUMN_TYPES: dict[str, T.DataType] = dict(MESSAGE_COLUMNS)

# Where each decoded message came from: day, capture, block and position in the packet.
LINEAGE_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("trade_date", T.DateType()),
    ("source_file", T.StringType()),
    ("block_no", T.LongType()),
    ("msg_no", T.IntegerType()),
)

MESSAGE_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in MESSAGE_COLUMNS + LINEAGE_COLUMNS]
)

# Packet framing: network headers, then the transport header, then messages.
FRAME_PROTOCOL_OFFSET = 44
FRAME_COUNT_OFFSET = 56
FRAME_SESSION_OFFSET = 50
FRAME_MESSAGES_OFFSET = 82
# Sequence number of the frame's first message (i64) in the transport header.
FRAME_SEQUENCE_OFFSET = 66
# The packet's send time in epoch nanoseconds.
FRAME_SEND_TIME_OFFSET = 74
FEED_PROTOCOL = 0x8004
MIN_FRAME_LENGTH = 85

# pcapng block types that carry packets.
ENHANCED_PACKET_BLOCK = 6
SIMPLE_PACKET_BLOCK = 3


def codes_filling(column: str) -> list[int]:
    """Type codes whose layout fills the given message column."""
    return [code for code, fields in LAYOUTS.items() if any(f.column == column for f in fields)]
