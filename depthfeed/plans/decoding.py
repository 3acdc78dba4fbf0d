"""The capture-to-messages chain, composed once for every job that needs it.

files (a binary-file listing) -> captures -> blocks -> frames -> feed frames
-> raw messages -> valid messages -> typed tables. Every step is narrow, so a
capture is inflated, framed and decoded inside one task with no shuffle; the
first shuffle in any job is its own aggregation or join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthfeed.functions.layouts import TYPE_CODES
from depthfeed.operators import messages, packets
from depthfeed.plans import workspace
from depthfeed.sources import blocks as block_scan
from depthfeed.sources import captures

#: A table of frames is split at row groups of so many, so that one long capture is enough work for many tasks.
ROW_GROUP_FRAMES = 1 << 13


@dataclass
class CaptureDecode:
    """Lazily built DataFrames for one listing of capture files."""

    files: DataFrame

    @cached_property
    def blocks(self) -> DataFrame:
        return block_scan.scan_blocks(captures.capture_sources(self.files))

    @cached_property
    def packets(self) -> DataFrame:
        return packets.capture_packets(self.blocks)

    def kept(self, path: str) -> KeptDecode:
        """The same captures, inflated once more and from then on read as frames from a table at ``path``.

        Its files can be split, so every later step runs in as many tasks as there are, whatever the captures' sizes.
        """
        rows = block_scan.frame_rows(self.blocks)
        writer = rows.write.mode("overwrite").option("compression", "zstd")
        writer.option("parquet.block.row.count.limit", str(ROW_GROUP_FRAMES)).parquet(path)
        return KeptDecode(rows.sparkSession.read.schema(rows.schema).parquet(path))

    def kept_messages(self, *names: str) -> KeptMessages:
        """The messages of the named types, still raw, found in one pass over the captures and checkpointed.

        For jobs that use several projections, each of which would otherwise inflate and walk all captures again.
        """
        workspace.shared_dir(self.files.sparkSession)
        codes = [TYPE_CODES[name] for name in names]
        return KeptMessages(self.raw.where(F.col("type_code").isin(codes)).checkpoint())

    @cached_property
    def feed_frames(self) -> DataFrame:
        return packets.filter_feed_packets(self.packets)

    @cached_property
    def raw(self) -> DataFrame:
        return messages.explode_messages(self.feed_frames)

    @cached_property
    def messages(self) -> DataFrame:
        return messages.decode_messages(self.raw)

    def projection(self, name: str) -> DataFrame:
        return messages.PROJECTIONS[name](self.raw)

    @cached_property
    def trades(self) -> DataFrame:
        return messages.trades(self.raw)

    @cached_property
    def trade_reports(self) -> DataFrame:
        return self.trades.where(~F.col("is_trade_break"))

    @cached_property
    def depth_updates(self) -> DataFrame:
        return messages.price_level_updates(self.raw)


class KeptDecode(CaptureDecode):
    """The chain from a table of frames and status rows on."""

    @cached_property
    def packets(self) -> DataFrame:
        return self.files.where("frame is not null").select(
            "path", "trade_date", "block_no", F.length("frame").alias("frame_length"), "frame"
        )

    @cached_property
    def summary(self) -> DataFrame:
        """Per capture: its status, and what each rule of the decode kept and dropped."""
        return block_scan.summarise_frames(self.files)


class KeptMessages(CaptureDecode):
    """The chain from a table of raw messages on."""

    @cached_property
    def raw(self) -> DataFrame:
        return self.files
