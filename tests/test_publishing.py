"""Publishing again after captures changed, and streams and archive jobs in one table."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from depthfeed.plans import  jobs
from made_captures import capture, halt, listing, packet, system_event, trade

A, B, C = "data/20240102_a.pcap.gz", "data/20240102_b.pcap.gz", "data/20240103_c.pcap.gz"
ONE, NONE, BAD = capture(packet(system_event(1))), capture(), b"not gzip"


def store(table, path):
    """One Parquet file, as the jobs' folders have them."""
    pq.write_table(table.toArrow(), path)


@pytest.mark.parametrize("files", [{A: ONE}, {"landing/20240102_x.pcap.gz": ONE}, {"landing/20240102_x.pcap.gz": BAD}])
def test_streams_with_nothing_to_report(spark, tmp_path, files):
    store(listing(spark, files), f"{tmp_path}/capture_files.parquet")
    assert jobs.stream_trade_volume(spark, str(tmp_path)).collect() == []
    assert jobs.stream_halt_alerts(spark, str(tmp_path)).collect() == []
    n_landed = sum(path.startswith("landing/") for path in files)
    assert jobs.ingest_stream(spark, str(tmp_path)).count() == n_landed
    assert jobs.stream_capture_stats(spark, str(tmp_path)).count() == n_landed


def test_streams_report_trades_and_halts(spark, tmp_path):
    path = "landing/20240102_x.pcap.gz"
    store(listing(spark, {path: capture(packet(trade(1, "AB", 5), halt(2, "AB"), trade(3, "AB", 7)))}), f"{tmp_path}/capture_files.parquet")
    assert [tuple(r)[1:] for r in jobs.stream_trade_volume(spark, str(tmp_path)).collect()] == [("AB", 2, 12)]
    assert [(r["source_file"], r["symbol"], r["state"]) for r in jobs.stream_halt_alerts(spark, str(tmp_path)).collect()] == [(path, "AB", "halted")]


def test_archive_synchronised_from_both_sources(spark, small):
    rows = jobs.sync_message_archive(spark, small).collect()
    converted = {r["path"]: r["row_count"] for r in jobs.convert_captures(spark, small).where("row_count > 0").collect()}
    chosen = {r["path"] for r in jobs.prefer_staged(spark, small).where("path is not null").collect()}
    expected = {(path, "landing", n) for path, n in converted.items() if path.startswith("landing/")}
    expected |= {(path, "backfill", n) for path, n in converted.items() if path in chosen}
    assert {(r["source_file"], r["origin"], r["row_count"]) for r in rows} == expected and len(rows) == len(expected)
