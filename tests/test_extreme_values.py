"""One odd message never stops a job: stamps and sequence numbers at both ends of their range."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from depthfeed.plans import jobs
from made_captures import capture, halt, listing, packet, system_event, trade, update

LOW, HIGH = -(1 << 63), (1 << 63) - 1
JOBS = """
    daily_trade_volume daily_vwap daily_ohlc minute_bars top_symbols_by_volume trade_breaks_matched net_trades_after_breaks
    duplicate_packets message_mix peak_message_rate symbol_coverage decode_drop_counts convert_captures publish_days capture_stats
    book_levels_eod top_of_book_eod quote_spread_stats trades_asof_top_of_book order_flow_panel trade_markouts halt_intervals
    auction_summary closing_auction_vs_official security_master_latest session_milestones decode_messages stream_trade_volume
    stream_halt_alerts trade_size_quantiles_approx heavy_hitter_symbols_approx order_book_replay hot_symbol_daily_profile
    out_of_order_messages sequence_gaps send_to_event_latency convert_recordings merge_recordings missing_sequence_ranges
""".split()


@pytest.fixture(scope="module")
def extremes(spark, tmp_path_factory):
    """Made-up captures in which every kind of number reaches its limits."""
    folder = tmp_path_factory.mktemp("extremes")
    packets = []
    for stamp in (LOW, 0, HIGH, LOW + 1, HIGH - 1):
        for sequence in (LOW, HIGH, 5):
            found = [
                update(stamp, "AB", 100, HIGH), update(stamp, "AB", 4294967295, LOW, side="S"), trade(stamp, "AB", 4294967295, HIGH),
                trade(stamp, "AB", 1, LOW), halt(stamp, "AB"), system_event(stamp),
            ]
            packets.append(packet(*found, sequence=sequence, sent=-stamp if stamp > LOW else HIGH))
    content = capture(*packets)
    files = listing(spark, {"landing/20240102_a.pcap.gz": content, "landing/20240103_b.pcap.gz": content})
    pq.write_table(files.toArrow(), folder / "capture_files.parquet")
    chunks = spark.createDataFrame([("r/20240102_a.pcap.gz", 0, bytearray(content))], "path string, chunk_no long, content binary")
    pq.write_table(chunks.toArrow(), folder / "recording_chunks.parquet")
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_every_job_ends(spark, extremes, name):
    getattr(jobs, name)(spark, extremes).collect()


def test_values_beyond_the_range_are_null(spark, extremes):
    assert {r["lag_ns"] for r in jobs.out_of_order_messages(spark, extremes).collect()} == {None, 1}
    later = jobs.trade_markouts(spark, extremes).where(f"timestamp > {HIGH - 2}").select("mid_1s", "mid_60s", "mid_300s").distinct().collect()
    assert [tuple(r) for r in later] == [(None, None, None)]
    numbers = {r["sequence_no"] for r in jobs.merge_recordings(spark, extremes).collect()}
    assert numbers == {LOW + i for i in range(6)} | {HIGH} | {5 + i for i in range(6)}
