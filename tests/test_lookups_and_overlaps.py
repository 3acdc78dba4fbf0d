"""The symbol archive, overlapping captures and trades during halts, against plain Python over decoded files."""

from __future__ import annotations

import glob
import gzip
import itertools
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import bruteforce
from depthfeed.operators import messages, sessions
from depthfeed.plans import jobs, symbol_archive
from depthfeed.plans.decoding import CaptureDecode
from depthfeed.sources import tables
from made_captures import capture, halt, listing, packet, trade


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    files = pq.read_table(f"{folder}/capture_files.parquet", columns=["path", "content"]).to_pylist()
    return folder, {r["path"]: r["content"] for r in files if bruteforce.trade_day(r["path"])}


def test_symbols_held(spark, case):
    folder, files = case
    found = defaultdict(list)
    for path, content in files.items():
        for row in bruteforce.decode_file(path, content)["rows"]:
            found[row["symbol"]].append((row["trade_date"], row["timestamp"]))
    expected = {
        (symbol, len(rows), len({day for day, _ in rows}), min(t for _, t in rows), max(t for _, t in rows)) for symbol, rows in found.items()
    }
    result = jobs.symbol_archive(spark, folder).collect()
    assert {tuple(r) for r in result} == expected and len(result) == len(expected)


def test_a_lookup_reads_little(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(symbol_archive, "ROW_GROUP_ROWS", 100)
    names = [f"S{i:03}" for i in range(200)]
    packets = [packet(*[trade(i, name, 1) for name in names], *[trade(i, "S100", 2)] * 100) for i in range(40)]
    files = listing(spark, {f"x/2024010{day}_a.pcap.gz": capture(*packets) for day in (2, 3)})
    decoded = CaptureDecode(files).kept(f"{tmp_path}/frames").messages
    for _ in range(2):
        symbol_archive.write_symbol_archive(decoded, f"{tmp_path}/out", file_rows=5_000)
    history = symbol_archive.symbol_history(spark, f"{tmp_path}/out", "S042")
    assert history.count() == 80 and sorted(history.columns) == sorted(decoded.columns)
    groups = touched = 0
    for day in (2, 3):
        parts = glob.glob(f"{tmp_path}/out/trade_date=2024-01-0{day}/*.parquet")
        assert 2 <= len(parts) <= 4
        for part in parts:
            meta = pq.ParquetFile(part).metadata
            column = meta.schema.names.index("symbol")
            for i in range(meta.num_row_groups):
                groups += 1
                touched += meta.row_group(i).column(column).statistics.min <= "S042" <= meta.row_group(i).column(column).statistics.max
    assert groups >= 200 and touched <= 4


def test_messages_decoded_after_the_sort_are_those_decoded_before(spark, tmp_path):
    # Captures made up for the test: one twice, one without messages, and messages without a symbol or of a type unknown.
    day = capture(packet(trade(1, "AB", 1), trade(2, "", 2)), packet(trade(1, "AB", 1)), packet(b"?" + bytes(40)))
    decode = CaptureDecode(listing(spark, {"x/20240102_a.pcap.gz": day, "y/20240102_a.pcap.gz": day, "x/20240103_a.pcap.gz": capture()}))
    symbol_archive.write_symbol_archive(decode.messages, f"{tmp_path}/before")
    symbol_archive.write_symbol_archive(messages.with_symbol(decode.raw), f"{tmp_path}/after", decode=messages.decode_messages)
    before, after = (Counter(map(tuple, symbol_archive.read_symbol_archive(spark, f"{tmp_path}/{name}").collect())) for name in ("before", "after"))
    assert before == after and before.total() == 6


def test_overlapping_captures(spark, case):
    folder, files = case
    packets = {}
    for path, content in files.items():
        found, status, _ = bruteforce.blocks(content)
        frames = {bruteforce.frame_of(*b) for b in (found if status != "failed" else [])}
        packets[path] = {f for f in frames if f and bruteforce.messages_of(f)}
    expected = set()
    for a, b in itertools.combinations(sorted(packets, key=str.encode), 2):
        if n := len(packets[a] & packets[b]):
            sizes = len(packets[a]), len(packets[b])
            expected.add((a, b, *sizes, n, n / min(sizes)))
    result = jobs.overlapping_captures(spark, folder).collect()
    assert {tuple(r) for r in result} == expected and len(result) == len(expected)


def test_recompressed_and_cut_captures_overlap(spark, tmp_path):
    packets = [packet(trade(i, "AB", i), sequence=i) for i in range(50)]
    whole = capture(*packets)
    files = {"x/20240102_a.pcap.gz": whole, "x/20240103_b.pcap.gz": gzip.compress(gzip.decompress(whole), 1), "y/20240102_c.pcap.gz": capture(*packets[40:], *packets[:3])}
    pq.write_table(listing(spark, files).toArrow(), tmp_path / "capture_files.parquet")
    found = {(r["path_a"][0:12:11], r["path_b"][0:12:11], r["common_packets"], r["share"]) for r in jobs.overlapping_captures(spark, str(tmp_path)).collect()}
    assert found == {("xa", "xb", 50, 1.0), ("xa", "yc", 13, 1.0), ("xb", "yc", 13, 1.0)}


@pytest.mark.parametrize("bucket", [sessions.HALT_BUCKET_NS, 7])
def test_trades_during_halts(spark, bucket):
    days = {"a": "2024-01-02", "b": "2024-01-02", "c": "2024-01-03"}
    trades = [(days[f], f, i, 0, s, t, 1.0, 5, t % 7 == 0) for i, (f, s, t) in enumerate(itertools.product("abc", ["AB", "CD"], [-(1 << 63), -40, -3, 0, 5, 9, 10, 30, 400, (1 << 63) - 1]))]
    halts = [("a", "AB", 5, 10), ("b", "AB", 5, 10), ("b", "AB", 9, 31), ("c", "AB", 0, None), ("c", "AB", 400, 400), ("c", "AB", 30, 9), ("a", "CD", -40, (1 << 63) - 1), ("a", "EF", 0, None)]
    rows = spark.createDataFrame(trades, "trade_date string, source_file string, block_no long, msg_no int, symbol string, timestamp long, price double, size long, is_trade_break boolean")
    spans = spark.createDataFrame([(days[f], f, *rest) for f, *rest in halts], "trade_date string, source_file string, symbol string, start_ts long, end_ts long")
    expected = []
    for *trade_row, broken in trades:
        day, symbol, t = trade_row[0], trade_row[4], trade_row[5]
        over = [(a, b) for f, s, a, b in halts if days[f] == day and s == symbol and a <= t and (b is None or t < b)]
        if over and not broken:
            ends = [b for _, b in over]
            expected.append((*trade_row, len(over), min(a for a, _ in over), None if None in ends else max(ends)))
    found = sessions.trades_during_halts(rows, spans, bucket)
    assert Counter(tuple(r) for r in found.collect()) == Counter(expected) and expected
    assert "NestedLoop" not in found._jdf.queryExecution().toString() and "Cartesian" not in found._jdf.queryExecution().toString()


def test_trades_during_halts_of_an_archive(spark, case):
    folder, _ = case
    trades = [r for r in CaptureDecode(tables.capture_files(spark, folder)).trades.where(~F.col("is_trade_break")).collect()]
    halts = defaultdict(list)
    for r in jobs.halt_intervals(spark, folder).collect():
        halts[bruteforce.trade_day(r["source_file"]), r["symbol"]].append((r["start_ts"], r["end_ts"]))
    expected = set()
    for r in trades:
        over = [(a, b) for a, b in halts[r["trade_date"], r["symbol"]] if a <= r["timestamp"] and (b is None or r["timestamp"] < b)]
        if over:
            ends = [b for _, b in over]
            expected.add((r["source_file"], r["block_no"], r["msg_no"], len(over), min(a for a, _ in over), None if None in ends else max(ends)))
    found = jobs.trades_during_halts(spark, folder).select("source_file", "block_no", "msg_no", "halts", "halted_since", "halted_until").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_trades_during_halts_with_repeated_and_nameless_messages(spark, tmp_path):
    # Captures made up for the test: one comes twice, one is empty, and one halts the symbol without a name.
    day = capture(packet(halt(5, "AB"), trade(4, "AB", 1), trade(5, "AB", 1), trade(6, "", 1)), packet(trade(5, "AB", 1)))
    files = {"x/20240102_a.pcap.gz": day, "y/20240102_a.pcap.gz": day, "x/20240102_b.pcap.gz": capture(packet(halt(1, ""))), "x/20240103_c.pcap.gz": b""}
    pq.write_table(listing(spark, files).toArrow(), tmp_path / "capture_files.parquet")
    found = Counter((r["source_file"][0], r["block_no"], r["msg_no"], r["symbol"], r["halts"], r["halted_since"], r["halted_until"]) for r in jobs.trades_during_halts(spark, str(tmp_path)).collect())
    assert found == Counter((x, *row) for x in "xy" for row in [(1, 2, "AB", 2, 5, None), (1, 3, "", 1, 1, None), (2, 0, "AB", 2, 5, None)])
