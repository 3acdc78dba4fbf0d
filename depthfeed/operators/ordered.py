"""Arrival order within a capture.

Arrival order is (block_no, msg_no). ``arrival_seq`` packs them into one
BIGINT; msg_no is below 65,536 because a packet's message count is a u16.

Some questions look at all earlier messages of a capture. A window over the
capture would send it, possibly a third of all rows, to one task. Instead rows
are cut into chunks of consecutive blocks: each window holds one chunk, and
what lies before the chunk comes from a summary with one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from depthfeed.plans import workspace

# Consecutive blocks per chunk: a few hundred thousand messages at most.
CHUNK_BLOCKS = 1 << 14


def arrival_seq(block_no: Column | str = "block_no", msg_no: Column | str = "msg_no") -> Column:
    b = F.col(block_no) if isinstance(block_no, str) else block_no
    m = F.col(msg_no) if isinstance(msg_no, str) else msg_no
    return b * F.lit(65536) + m.cast("bigint")


def floor_div(column: str, divisor: int) -> Column:
    """Exact floor(column / divisor) of a BIGINT column for a positive divisor.

    Integer division only, so no value can overflow or lose precision.
    """
    c = f"`{column}`"
    d = int(divisor)
    return F.expr(f"CASE WHEN {c} >= 0 THEN {c} div {d} ELSE -((-({c} + 1)) div {d}) - 1 END")


def chunk_of(chunk_blocks: int = CHUNK_BLOCKS) -> Column:
    """The chunk of consecutive blocks a row's block_no falls in."""
    return F.expr(f"block_no div {int(chunk_blocks)}")


def max_before(
    df: DataFrame,
    group: list[str],
    column: str,
    name: str,
    chunk_blocks: int = CHUNK_BLOCKS,
    order: Column | None = None,
    chunk: Column | None = None,
) -> DataFrame:
    """Add ``name``: the largest ``column`` over all earlier rows of the group.

    Rows are in arrival order unless ``order`` and ``chunk``, which grows with
    it, say otherwise.

    ``df`` is read twice, for the rows and for the chunk summaries, so it is
    stored once in the shared folder. Select only the columns you need.
    """
    workspace.shared_dir(df.sparkSession)
    data = df.withColumns({
        "_seq": arrival_seq() if order is None else order,
        "_chunk": chunk_of(chunk_blocks) if chunk is None else chunk,
    }).checkpoint()
    inner = (
        Window.partitionBy(*group, "_chunk").orderBy("_seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    across = (
        Window.partitionBy(*group).orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_chunk = data.groupBy(*group, "_chunk").agg(F.max(column).alias("_chunk_max"))
    earlier = per_chunk.select(*group, "_chunk", F.max("_chunk_max").over(across).alias("_earlier"))
    joined = data.withColumn("_in_chunk", F.max(column).over(inner)).join(earlier, [*group, "_chunk"], "left")
    return joined.select(*df.columns, F.greatest("_in_chunk", "_earlier").alias(name))
