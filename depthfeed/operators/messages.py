"""From feed frames to typed message rows.

A frame's messages start at byte 82. Each is a u16 length (covering the type
byte and the payload), the type byte, then ``length - 1`` payload bytes; the
next message starts ``2 + length`` bytes on. At most ``message_count``
messages are read, and the walk stops early, keeping what it has, when fewer
than 3 bytes remain, a length is 0, or a message would run past the frame.

Finding where each message starts is the one sequential step (each offset
depends on the length before it); it runs as a small Arrow-batched helper
(``depthfeed.functions.walk``) and ``posexplode`` turns the messages into rows.
The helper has read each message's length and type, so it passes them on.
Message types and payload fields are plain column expressions generated from
``depthfeed.functions.layouts``.
"""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthfeed.functions import binary, walk
from depthfeed.functions.layouts import (
    COLUMN_TYPES,
    FRAME_MESSAGES_OFFSET,
    LAYOUTS,
    MESSAGE_COLUMNS,
    MIN_PAYLOAD,
    TYPE_CODES,
    TYPE_NAMES,
    Field,
)

@functools.cache
def _walk_udf():
    walk_start = FRAME_MESSAGES_OFFSET

    @F.pandas_udf("array<bigint>")
    def message_walk(frames: pd.Series, counts: pd.Series) -> pd.Series:
        return walk.starts_batch(frames, counts, walk_start)

    # Marked non-deterministic only so that the optimizer evaluates it once per
    # frame instead of copying it into the filter it infers for posexplode.
    return message_walk.asNondeterministic()


def message_starts(frame: Column, message_count: Column) -> Column:
    """The messages read from each frame, as array<bigint>: offset, length and type of each, as ``walk.starts_batch`` packs them.

    A frame with a NULL or non-positive count gives an empty array.
    """
    return _walk_udf()(frame, message_count)


def explode_messages(frames: DataFrame, *carried: str) -> DataFrame:
    """One row per message read from each kept frame, unknown and short ones included.

    Input: filter_feed_packets output. Columns: path, trade_date, block_no,
    msg_no, type_code, payload_length, payload, and the ``carried`` columns of
    the frame.
    """
    walked = frames.select(
        "path", "trade_date", "block_no", "frame", *carried,
        message_starts(F.col("frame"), F.col("message_count")).alias("starts"),
    )
    exploded = walked.select(
        "path", "trade_date", "block_no", "frame", *carried,
        F.posexplode("starts").alias("msg_no", "start"),
    )
    start = F.col("start")
    payload_length = F.shiftright(start, 8).bitwiseAND(F.lit(0xFFFF)).cast("int") - F.lit(1)
    return exploded.select(
        "path", "trade_date", "block_no",
        F.col("msg_no").cast("int").alias("msg_no"),
        start.bitwiseAND(F.lit(0xFF)).cast("smallint").alias("type_code"),
        payload_length.alias("payload_length"),
        F.col("frame").substr(F.shiftright(start, 24).cast("int") + F.lit(4), payload_length).alias("payload"),
        *carried,
    )


def message_type_name(type_code: Column) -> Column:
    expr = None
    for code, name in TYPE_NAMES.items():
        cond = type_code == F.lit(code)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def minimum_payload(type_code: Column) -> Column:
    expr = None
    for code, minimum in MIN_PAYLOAD.items():
        cond = type_code == F.lit(code)
        expr = F.when(cond, F.lit(minimum)) if expr is None else expr.when(cond, F.lit(minimum))
    return expr


def classify_messages(raw: DataFrame) -> DataFrame:
    """Messages of the thirteen known types, with msg_type; others drop out.

    msg_no keeps the gaps left by dropped messages.
    """
    return raw.where(F.col("type_code").isin(list(TYPE_NAMES))).withColumn(
        "msg_type", message_type_name(F.col("type_code"))
    )


def drop_short_messages(classified: DataFrame) -> DataFrame:
    """Known messages whose payload reaches its type's minimum length."""
    return classified.where(F.col("payload_length") >= minimum_payload(F.col("type_code")))


def valid_messages(raw: DataFrame) -> DataFrame:
    """classify_messages then drop_short_messages, as one filter."""
    return drop_short_messages(classify_messages(raw))


def _field_expr(field: Field, payload: Column, hexed: Column) -> Column:
    kind = field.kind
    if kind == "u8":
        return binary.u8_at(payload, field.offset)
    if kind == "u32":
        return binary.u32_at(payload, field.offset)
    if kind == "i64":
        return binary.i64_at(payload, field.offset)
    if kind == "px":
        return binary.price_at(payload, field.offset)
    if kind == "text8":
        return binary.text_at(payload, field.offset, 8)
    if kind == "text4":
        return binary.text_at(payload, field.offset, 4)
    if kind == "enum":
        return binary.enum_hex(hexed, field.offset, field.column)
    if kind == "enum_opt":
        present = F.col("payload_length") > F.lit(field.offset)
        default = binary.enum_hex(hexed, field.offset, field.column)
        return F.when(present, default).otherwise(F.lit("unknown"))
    if kind == "const":
        return F.lit(field.value)
    raise ValueError(f"unknown field kind {kind!r}")


def _hexed(df: DataFrame) -> DataFrame:
    # The payload's hex digits, computed once per row and shared by every coded field.
    return df.withColumn("_hex", F.hex("payload"))


def column_expr(column: str, codes: list[int] | None = None) -> Column:
    """The value of one message-table column, NULL for types that don't fill it.

    Types that read the column the same way (same kind and offset) share one
    branch, which keeps the generated code of the whole decode small.
    """
    payload, hexed, code = F.col("payload"), F.col("_hex"), F.col("type_code")
    branches: dict[tuple, list[int]] = {}
    fields: dict[tuple, Field] = {}
    for type_code, layout in LAYOUTS.items():
        if codes is not None and type_code not in codes:
            continue
        for field in layout:
            if field.column != column:
                continue
            signature = (field.kind, field.offset, repr(field.value))
            branches.setdefault(signature, []).append(type_code)
            fields[signature] = field
    expr = None
    for signature, type_codes in branches.items():
        value = _field_expr(fields[signature], payload, hexed)
        cond = code == F.lit(type_codes[0]) if len(type_codes) == 1 else code.isin(type_codes)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return F.lit(None).cast(COLUMN_TYPES[column]).alias(column)
    return expr.cast(COLUMN_TYPES[column]).alias(column)


def lineage() -> list[Column]:
    """Where each message came from: trade_date, source_file, block_no, msg_no."""
    return [
        F.col("trade_date"),
        F.col("path").alias("source_file"),
        F.col("block_no"),
        F.col("msg_no"),
    ]


def with_symbol(raw: DataFrame) -> DataFrame:
    """Valid messages, still undecoded, with their symbol: for jobs that sort them before ``decode_messages``."""
    return valid_messages(raw).select(*raw.columns, column_expr("symbol"))


def decode_messages(raw: DataFrame, *before: Column) -> DataFrame:
    """All valid messages in the flat 33-column table, then the lineage columns.

    Columns ``before`` are expressions over ``raw`` that come first.

    One projection of CASE expressions over the type code; a column that a
    type does not fill is NULL. Equal to the union of the per-type projections.
    """
    valid = _hexed(valid_messages(raw))
    cols = [column_expr(name) for name, _ in MESSAGE_COLUMNS if name != "msg_type"]
    return valid.select(*before, F.col("msg_type"), *cols, *lineage())


def project(raw: DataFrame, names: list[str], columns: list[str], with_type: bool = True) -> DataFrame:
    """Valid messages of the named types with lineage and the given message columns."""
    codes = [TYPE_CODES[n] for n in names]
    valid = _hexed(valid_messages(raw.where(F.col("type_code").isin(codes))))
    head = lineage()
    if with_type:
        head.append(F.col("msg_type"))
    return valid.select(*head, *[column_expr(c, codes) for c in columns])


def price_level_updates(raw: DataFrame) -> DataFrame:
    return project(
        raw, ["price_level_update_buy", "price_level_update_sell"],
        ["timestamp", "symbol", "flags", "side", "price", "size"], True,
    )


def trades(raw: DataFrame) -> DataFrame:
    return project(
        raw, ["trade_report", "trade_break"],
        ["timestamp", "symbol", "flags", "price", "size", "trade_id", "is_trade_break"], True,
    )


def official_prices(raw: DataFrame) -> DataFrame:
    return project(raw, ["official_price"], ["timestamp", "symbol", "price_type", "price"], False)


def auctions(raw: DataFrame) -> DataFrame:
    return project(
        raw, ["auction_information"],
        ["timestamp", "symbol", "auction_type", "paired_shares", "reference_price",
         "indicative_clearing_price", "imbalance_shares", "imbalance_side", "extension_number",
         "scheduled_auction_time", "auction_book_clearing_price", "collar_reference_price",
         "lower_auction_collar", "upper_auction_collar"],
        False,
    )


def security_directory(raw: DataFrame) -> DataFrame:
    return project(
        raw, ["security_directory"],
        ["timestamp", "symbol", "flags", "round_lot_size", "adj_poc_price", "luld_tier"], False,
    )


def trading_statuses(raw: DataFrame) -> DataFrame:
    return project(raw, ["trading_status"], ["timestamp", "symbol", "trading_status", "reason"], False)


def operational_halts(raw: DataFrame) -> DataFrame:
    return project(raw, ["operational_halt"], ["timestamp", "symbol", "halt_status"], False)


def short_sale_statuses(raw: DataFrame) -> DataFrame:
    return project(
        raw, ["short_sale_status"], ["timestamp", "symbol", "short_sale_status", "short_sale_detail"],
        False,
    )


def retail_liquidity(raw: DataFrame) -> DataFrame:
    return project(raw, ["retail_liquidity"], ["timestamp", "symbol", "retail_indicator"], False)


def security_events(raw: DataFrame) -> DataFrame:
    return project(raw, ["security_event"], ["timestamp", "symbol", "security_event"], False)


def system_events(raw: DataFrame) -> DataFrame:
    return project(raw, ["system_event"], ["timestamp", "symbol", "system_event"], False)


def book_events(raw: DataFrame) -> DataFrame:
    """Depth updates and trades in one projection, for book replays.

    side is 'B' or 'S' for updates and NULL for trades; price and size are
    the update's level or the trade's.
    """
    return project(
        raw,
        ["price_level_update_buy", "price_level_update_sell", "trade_report", "trade_break"],
        ["timestamp", "symbol", "side", "price", "size", "is_trade_break"],
    )


def closing_events(raw: DataFrame) -> DataFrame:
    """Official prices and auction messages in one projection."""
    return project(
        raw,
        ["official_price", "auction_information"],
        ["timestamp", "symbol", "price_type", "price", "auction_type", "indicative_clearing_price"],
    )


PROJECTIONS = {
    "price_level_updates": price_level_updates,
    "trades": trades,
    "official_prices": official_prices,
    "auctions": auctions,
    "security_directory": security_directory,
    "trading_statuses": trading_statuses,
    "operational_halts": operational_halts,
    "short_sale_statuses": short_sale_statuses,
    "retail_liquidity": retail_liquidity,
    "security_events": security_events,
    "system_events": system_events,
}
