"""The distributed decode against a plain-Python decoder, file by file."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

import bruteforce
from depthfeed.plans import jobs


def _files(folder):
    table = pq.read_table(os.path.join(folder, "capture_files.parquet"), columns=["path", "content"])
    return list(zip(table.column("path").to_pylist(), table.column("content").to_pylist()))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    expected = {}
    for path, content in _files(folder):
        if bruteforce.trade_day(path) is not None:
            expected[path] = bruteforce.decode_file(path, content)
    return folder, expected


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    return value


def _key(row: dict):
    return tuple(_norm(row[c]) for c in bruteforce.COLUMNS + ["trade_date", "source_file", "block_no", "msg_no"])


def test_scan_status_per_capture(spark, case):
    folder, expected = case
    got = {
        r["path"]: (r["scan_status"], r["block_no"])
        for r in jobs.scan_blocks(spark, folder).where("scan_status IS NOT NULL").collect()
    }
    want = {p: (e["status"], e["blocks"]) for p, e in expected.items()}
    assert got == want


def test_block_rows_per_capture(spark, case):
    folder, expected = case
    counts = {
        r["path"]: r["n"]
        for r in jobs.scan_blocks(spark, folder).where("scan_status IS NULL").groupBy("path").count()
        .withColumnRenamed("count", "n").collect()
    }
    want = {p: e["blocks"] for p, e in expected.items() if e["blocks"]}
    assert counts == want


def test_frames_and_feed_frames(spark, case):
    folder, expected = case
    frames = jobs.capture_packets(spark, folder).groupBy("path").count().collect()
    assert {r["path"]: r["count"] for r in frames} == {
        p: e["frames"] for p, e in expected.items() if e["frames"]
    }
    feed = jobs.filter_feed_packets(spark, folder).groupBy("path").count().collect()
    assert {r["path"]: r["count"] for r in feed} == {
        p: e["feed_frames"] for p, e in expected.items() if e["feed_frames"]
    }
    raw = jobs.explode_messages(spark, folder).groupBy("path").count().collect()
    assert {r["path"]: r["count"] for r in raw} == {p: e["raw"] for p, e in expected.items() if e["raw"]}


def test_decoded_rows_equal_bruteforce(spark, case):
    folder, expected = case
    got = sorted(_key(r.asDict()) for r in jobs.decode_messages(spark, folder).collect())
    want = sorted(_key(row) for e in expected.values() for row in e["rows"])
    assert len(got) == len(want)
    assert got == want


def test_daily_trade_volume_equals_bruteforce(spark, case):
    folder, expected = case
    want = {}
    for e in expected.values():
        for row in e["rows"]:
            if row["msg_type"] == "trade_report":
                key = (row["trade_date"], row["symbol"])
                trades, shares = want.get(key, (0, 0))
                want[key] = (trades + 1, shares + row["size"])
    got = {
        (r["trade_date"], r["symbol"]): (r["trades"], r["shares"])
        for r in jobs.daily_trade_volume(spark, folder).collect()
    }
    assert got == want
