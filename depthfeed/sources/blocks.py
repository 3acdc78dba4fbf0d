"""The block scan as a DataFrame operation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthfeed.operators import packets
from depthfeed.plans import workspace
from depthfeed.sources import pcapng

#: The blocks of captures with more compressed bytes are spread over all tasks; others are decoded where they are cut.
LONG_BYTES = 256 << 20
#: Consecutive blocks that stay together when they are spread.
SPREAD_BLOCKS = 1 << 12


def _alone(located: DataFrame, *keys: str) -> DataFrame:
    """A small table of work with a task for each row."""
    if located.isStreaming:
        return located.repartition(*keys)
    return located.repartitionByRange(max(1, located.count()), *keys)


def _surveyed(captures: DataFrame) -> DataFrame:
    """The segments of captures that tasks open themselves, and a status row for each capture."""
    return _alone(captures, "path").mapInArrow(pcapng.survey_arrow_batches, pcapng.SEGMENT_DDL)


def _scan_located(captures: DataFrame) -> DataFrame:
    """Blocks of captures that tasks open themselves: surveyed by a task each, then cut by a task for each segment."""
    surveys = _surveyed(captures)
    if not captures.isStreaming:
        workspace.shared_dir(captures.sparkSession)
        surveys = surveys.checkpoint()
    status = surveys.where("scan_status is not null").select(
        "path", "trade_date", "block_no", F.lit(None).cast("bigint").alias("block_type"), F.lit(None).cast("binary").alias("body"),
        "scan_status", "error",
    )
    cut = lambda segments: _alone(segments, "path", "start").mapInArrow(pcapng.cut_arrow_batches, pcapng.BLOCK_DDL)
    segments = surveys.where("scan_status is null")
    if captures.isStreaming or "length" not in captures.columns:
        return cut(segments).union(status)
    long = captures.where(F.col("length") > LONG_BYTES).select("path").distinct()
    spread = cut(segments.join(long, "path", "left_semi")).repartition("path", F.expr(f"block_no div {SPREAD_BLOCKS}"))
    return cut(segments.join(long, "path", "left_anti")).union(spread).union(status)


def scan_blocks(captures: DataFrame) -> DataFrame:
    """Blocks of every capture, and a status row for each capture.

    ``captures`` has path and trade_date, plus either ``content`` (the file's
    bytes, as a binary-file listing gives them) or ``uri`` (a location that the
    tasks open and stream themselves, for captures of any size) and ``length``.

    Result: path, trade_date, block_no, block_type, body, scan_status, error.
    Block rows have NULL scan_status; the status row of each capture has NULL
    block_type and body, its number of blocks as block_no, and its scan_status
    is ok, truncated or failed.

    Captures with content are scanned where they are, so parallelism comes from
    the number of input splits. Those with a uri are surveyed by a task each.
    Then another task cuts each, or several where a long capture has several
    gzip members; the blocks of long captures are spread over all tasks. Either
    way each capture is inflated twice, however many tasks decode it.
    """
    if "uri" in captures.columns:
        return _scan_located(captures)
    return captures.mapInArrow(pcapng.scan_arrow_batches, pcapng.BLOCK_DDL)


def summarise_captures(captures: DataFrame, messages: bool = True) -> DataFrame:
    """One row per capture, from one scan.

    Result: path, trade_date, scan_status, error, frames, frames_dropped (by
    the feed filter), cut_packets (frames with fewer messages than announced),
    unknown_messages, short_messages, decoded. With ``messages=False`` only the
    status is found out and all counts are 0.
    """
    if "uri" in captures.columns and messages:
        return summarise_frames(frame_rows(scan_blocks(captures)))
    if "uri" in captures.columns:
        nothing = [F.lit(0).cast("bigint").alias(name) for name in pcapng.COUNTS]
        return _surveyed(captures).where("scan_status is not null").select("path", "trade_date", "scan_status", "error", *nothing)
    return captures.mapInArrow(lambda batches: pcapng.summarise_arrow_batches(batches, messages), pcapng.SUMMARY_DDL)


def frame_rows(blocks: DataFrame) -> DataFrame:
    """Blocks reduced to their network frames, with the status rows: path, trade_date, block_no, frame, scan_status, error."""
    frame = packets.block_frame(F.col("block_type"), F.col("body"))
    rows = blocks.select("path", "trade_date", "block_no", frame.alias("frame"), "scan_status", "error")
    return rows.where("frame is not null or scan_status is not null")


def summarise_frames(frames: DataFrame) -> DataFrame:
    """``summarise_captures`` for captures whose ``frame_rows`` are at hand, counted by all tasks that hold some."""
    counted = frames.where("frame is not null").select("path", "frame").mapInArrow(pcapng.count_arrow_batches, pcapng.COUNT_DDL)
    totals = counted.groupBy("path").agg(*[F.sum(name).alias(name) for name in pcapng.COUNTS])
    status = frames.where("scan_status is not null").select("path", "trade_date", "scan_status", "error")
    return status.join(totals, "path", "left").select(
        *status.columns, *[F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in pcapng.COUNTS]
    )


def content_digests(files: DataFrame) -> DataFrame:
    """The SHA-256 of each file's bytes: path, length, sha. ``files`` has content, or uri for files of any size."""
    if "uri" in files.columns:
        return _alone(files.select("path", "uri"), "path").mapInArrow(pcapng.digest_arrow_batches, "path string, length bigint, sha string")
    return files.select("path", F.length("content").cast("bigint").alias("length"), F.sha2("content", 256).alias("sha"))


def block_rows(blocks: DataFrame) -> DataFrame:
    """The blocks themselves, without the status rows."""
    return blocks.where(F.col("scan_status").isNull())
