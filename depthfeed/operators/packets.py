"""From pcapng blocks to network frames, and the feed's packet filter.

Two block kinds carry packets:

* enhanced packet blocks (type 6): the captured length is a u32 at body
  offset 12 and the frame is body[20 : 20 + captured length]. Bodies under 20
  bytes, or a captured length that runs past the body, give no frame.
* simple packet blocks (type 3): the original length is a u32 at body offset
  0 and the frame is body[4 : 4 + min(original length, body length - 4)], so
  an oversize length takes the padding and trailer along. Bodies under 8
  bytes give no frame.

Bodies here include the block's padding and 4-byte trailer, exactly as the
block scan cut them. All of it is one narrow projection per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthfeed.functions.binary import safe_int, u16_at, u32_at
from depthfeed.functions.layouts import (
    ENHANCED_PACKET_BLOCK,
    FEED_PROTOCOL,
    FRAME_COUNT_OFFSET,
    FRAME_PROTOCOL_OFFSET,
    MIN_FRAME_LENGTH,
    SIMPLE_PACKET_BLOCK,
)


def _enhanced_frame(body: Column) -> Column:
    size = F.length(body).cast("bigint")
    cap_len = u32_at(body, 12)
    ok = (size >= 20) & (F.lit(20) + cap_len <= size)
    return F.when(ok, body.substr(F.lit(21), safe_int(cap_len)))


def _simple_frame(body: Column) -> Column:
    size = F.length(body).cast("bigint")
    orig_len = u32_at(body, 0)
    ok = size >= 8
    return F.when(ok, body.substr(F.lit(5), safe_int(F.least(orig_len, size - F.lit(4)))))


def block_frame(kind: Column, body: Column, block_types=None) -> Column:
    """The frame a block carries, NULL for blocks that carry none."""
    block_types = block_types or [ENHANCED_PACKET_BLOCK, SIMPLE_PACKET_BLOCK]
    frame = None
    if ENHANCED_PACKET_BLOCK in block_types:
        frame = F.when(kind == ENHANCED_PACKET_BLOCK, _enhanced_frame(body))
    if SIMPLE_PACKET_BLOCK in block_types:
        simple = _simple_frame(body)
        frame = (
            F.when(kind == SIMPLE_PACKET_BLOCK, simple)
            if frame is None
            else frame.when(kind == SIMPLE_PACKET_BLOCK, simple)
        )
    return frame


def _frames(blocks: DataFrame, block_types: list[int]) -> DataFrame:
    body = F.col("body")
    kind = F.col("block_type")
    frame = block_frame(kind, body, block_types)
    return (
        blocks.where(kind.isin(block_types))
        .select("path", "trade_date", "block_no", frame.alias("frame"))
        .where(F.col("frame").isNotNull())
    )


def enhanced_packets(blocks: DataFrame) -> DataFrame:
    """Frames of valid enhanced packet blocks: path, trade_date, block_no, frame."""
    return _frames(blocks, [ENHANCED_PACKET_BLOCK])


def simple_packets(blocks: DataFrame) -> DataFrame:
    """Frames of simple packet blocks, clamped to the body: path, trade_date, block_no, frame."""
    return _frames(blocks, [SIMPLE_PACKET_BLOCK])


def capture_packets(blocks: DataFrame) -> DataFrame:
    """Frames from both packet block kinds in one projection, in file order.

    Columns: path, trade_date, block_no, frame_length, frame.
    """
    frames = _frames(blocks, [ENHANCED_PACKET_BLOCK, SIMPLE_PACKET_BLOCK])
    return frames.select(
        "path", "trade_date", "block_no",
        F.length("frame").alias("frame_length"), "frame",
    )


def frame_message_count(frame: Column) -> Column:
    return u16_at(frame, FRAME_COUNT_OFFSET)


def _u16_bytes(value: int) -> Column:
    return F.lit(bytearray(value.to_bytes(2, "little")))


def is_feed_frame(frame: Column) -> Column:
    """Long enough, the feed's protocol id, and at least one message.

    Both header fields are compared as raw little-endian bytes, so the
    filter needs no integer conversion.
    """
    return (
        (F.length(frame) >= MIN_FRAME_LENGTH)
        & (F.substring(frame, FRAME_PROTOCOL_OFFSET + 1, 2) == _u16_bytes(FEED_PROTOCOL))
        & (F.substring(frame, FRAME_COUNT_OFFSET + 1, 2) != _u16_bytes(0))
    )


def filter_feed_packets(packets: DataFrame) -> DataFrame:
    """Frames that carry feed messages, with their message_count.

    Heartbeats (frames of headers only), other protocols and frames that
    announce no messages drop out.
    Columns: path, trade_date, block_no, message_count, frame_length, frame.
    """
    frame = F.col("frame")
    return packets.where(is_feed_frame(frame)).select(
        "path", "trade_date", "block_no",
        frame_message_count(frame).alias("message_count"),
        "frame_length", "frame",
    )
