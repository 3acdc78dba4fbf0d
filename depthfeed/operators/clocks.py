"""How a recorder's clock runs against the feed's own send times.

Packets take a while to arrive, never less than none, so the clock's error
shows at the lower edge of the delays. That edge is the lower convex hull of
delay over send time. Each task keeps the hull of what it has seen, and the
hull of all hulls is the hull of all points.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthfeed.functions.binary import i64_at, u32_at
from depthfeed.functions.layouts import ENHANCED_PACKET_BLOCK, FRAME_SEND_TIME_OFFSET
from depthfeed.operators import packets

RESULT_DDL = "path string, trade_date date, packets bigint, at_time bigint, offset_ns double, drift_ppb double"


def lower_hull(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The corners of the points' lower edge, by ascending x. Numbers are whole, so the result is exact."""
    hull: list[tuple[int, int]] = []
    for x, y in sorted(points):
        if hull and hull[-1][0] == x:
            continue
        while len(hull) > 1:
            (x0, y0), (x1, y1) = hull[-2:]
            if (x1 - x0) * (y - y0) > (y1 - y0) * (x - x0):
                break
            hull.pop()
        hull.append((x, y))
    return hull


def possible_corners(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int]]:
    """The points without most of those that are no corner of the lower edge.

    A point above the line between two others is none. All points are held
    against their neighbours at once, and those that stay again, while many go.
    """
    order = np.lexsort((y, x))
    x, y = x[order], y[order]
    # Differences must fit into 64 bits; such points are left to the exact search.
    if any(int(v.max(initial=0)) - int(v.min(initial=0)) >= 1 << 62 for v in (x, y)):
        return list(zip(x.tolist(), y.tolist()))
    while len(x) > 2:
        dx, dy = np.diff(x).astype(np.float64), np.diff(y).astype(np.float64)
        before, after = dy[:-1] * dx[1:], dy[1:] * dx[:-1]
        # Products are rounded, so a point on the line or just above it stays.
        stays = np.ones(len(x), bool)
        stays[1:-1] = before - after <= 1e-12 * (np.abs(before) + np.abs(after))
        x, y = x[stays], y[stays]
        if stays.mean() > 0.9:
            break
    return list(zip(x.tolist(), y.tolist()))


def highest_line(hull: list[tuple[int, int]], at: int) -> tuple[float, float]:
    """Height at ``at`` and slope of the highest line there that passes above no point; of several, the flattest."""
    slopes = [Fraction(y1 - y0, x1 - x0) for (x0, y0), (x1, y1) in zip(hull, hull[1:])]
    for i, (x, y) in enumerate(hull):
        if x == at:
            # At a corner the line may turn between both edges, and freely beyond the first and last corner.
            slope = Fraction(0)
            if i and slopes[i - 1] > 0:
                slope = slopes[i - 1]
            if i < len(slopes) and slopes[i] < 0:
                slope = slopes[i]
            return float(y), float(slope)
        if x > at:
            x0, y0 = hull[i - 1]
            return float(y0 + slopes[i - 1] * (at - x0)), float(slopes[i - 1])
    raise ValueError("outside the points")


def packet_delays(blocks: DataFrame) -> DataFrame:
    """Feed packets of enhanced packet blocks: path, trade_date, sent and delay (capture time minus sent), in nanoseconds.

    Packets whose times exceed a BIGINT are left out.
    """
    body, frame = F.col("body"), F.col("frame")
    found = blocks.where(F.col("block_type") == ENHANCED_PACKET_BLOCK).select(
        "path", "trade_date", "body", packets.block_frame(F.col("block_type"), body, [ENHANCED_PACKET_BLOCK]).alias("frame")
    )
    high, low = u32_at(body, 4), u32_at(body, 8)
    captured = F.try_multiply(F.when(high < 1 << 31, high * F.lit(1 << 32) + low), F.lit(1000).cast("bigint"))
    sent = i64_at(frame, FRAME_SEND_TIME_OFFSET)
    return found.where(packets.is_feed_frame(frame)).select("path", "trade_date", sent.alias("sent"), F.try_subtract(captured, sent).alias("delay")).where(
        "delay is not null"
    )


def recorder_clocks(delays: DataFrame) -> DataFrame:
    """The clock error and drift of each recorder.

    Result: path, trade_date, packets, at_time (halfway between the first and
    last send time), offset_ns (the highest possible lower bound of the delay
    then) and drift_ppb (by how many nanoseconds a second it grows).
    """

    def hulls(batches):
        kept: dict = {}
        for batch in batches:
            paths = batch["path"].dictionary_encode()
            sent, delay = batch["sent"].to_numpy(), batch["delay"].to_numpy()
            code = paths.indices.to_numpy()
            for i, path in enumerate(paths.dictionary.to_pylist()):
                own = np.flatnonzero(code == i)
                day, n, hull = kept.get(path) or (batch["trade_date"][int(own[0])].as_py(), 0, [])
                kept[path] = day, n + len(own), lower_hull(hull + possible_corners(sent[own], delay[own]))
        rows = [(path, day, n if i == 0 else 0, *point) for path, (day, n, hull) in kept.items() for i, point in enumerate(hull)]
        types = [pa.string(), pa.date32(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*rows) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["path", "trade_date", "packets", "sent", "delay"])

    def joined(corners: pd.DataFrame) -> pd.DataFrame:
        hull = lower_hull(list(zip(corners["sent"].tolist(), corners["delay"].tolist())))
        at = (hull[0][0] + hull[-1][0]) // 2
        offset, slope = highest_line(hull, at)
        first = corners.iloc[0]
        return pd.DataFrame([(first["path"], first["trade_date"], corners["packets"].sum(), at, offset, slope * 1e9)])

    corners = delays.mapInArrow(hulls, "path string, trade_date date, packets bigint, sent bigint, delay bigint")
    return corners.groupBy("path").applyInPandas(joined, RESULT_DDL)
