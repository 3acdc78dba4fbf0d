"""Jobs on packets and messages against the plain-Python decoder, row by row."""

from __future__ import annotations

import math
import os
import struct
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import bruteforce
from depthfeed.plans import jobs

# Each typed table and the types whose messages it holds.
TABLES = {
    "price_level_updates": ["price_level_update_buy", "price_level_update_sell"], "trades": ["trade_report", "trade_break"],
    "official_prices": ["official_price"], "auctions": ["auction_information"], "security_directory": ["security_directory"],
    "trading_statuses": ["trading_status"], "operational_halts": ["operational_halt"], "short_sale_statuses": ["short_sale_status"],
    "retail_liquidity": ["retail_liquidity"], "security_events": ["security_event"], "system_events": ["system_event"],
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    """The folder and, for each capture, its status, blocks and decoded rows."""
    folder = os.path.join(data_dir, request.param)
    table = pq.read_table(os.path.join(folder, "capture_files.parquet"), columns=["path", "length", "content"])
    found = {}
    for path, length, content in zip(*(table[c].to_pylist() for c in table.column_names)):
        if bruteforce.trade_day(path) is not None:
            blocks, status, _ = bruteforce.blocks(content)
            found[path] = {"length": length, "status": status, "blocks": blocks if status != "failed" else [], **bruteforce.decode_file(path, content)} | {
                "blocks": blocks if status != "failed" else []}
    return folder, found


def frames(found, kinds=(3, 6)):
    for path, capture in found.items():
        for block_no, (kind, body) in enumerate(capture["blocks"]):
            if kind in kinds and (frame := bruteforce.frame_of(kind, body)) is not None:
                yield path, block_no, frame


def norm(value):
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return "nan" if isinstance(value, float) and math.isnan(value) else value


def check(found, expected):
    assert Counter(tuple(map(norm, row)) for row in found.collect()) == Counter(tuple(map(norm, row)) for row in expected)


@pytest.mark.parametrize("name", TABLES)
def test_typed_tables(spark, case, name):
    folder, found = case
    table = getattr(jobs, name)(spark, folder)
    rows = [row for capture in found.values() for row in capture["rows"] if row["msg_type"] in TABLES[name]]
    assert rows
    check(table, [[row[c] for c in table.columns] for row in rows])


def test_packets(spark, case):
    folder, found = case
    check(jobs.enhanced_packets(spark, folder), frames(found, [6]))
    check(jobs.simple_packets(spark, folder), frames(found, [3]))


def test_classified_and_long_enough_messages(spark, case):
    folder, found = case
    known = [
        (path, block_no, msg_no, code, bruteforce.TYPES[code][0], len(payload), bruteforce.TYPES[code][1])
        for path, block_no, frame in frames(found)
        for msg_no, code, payload in (bruteforce.messages_of(frame) or (0, []))[1] if code in bruteforce.TYPES
    ]
    check(jobs.classify_messages(spark, folder), [row[:5] for row in known])
    check(jobs.drop_short_messages(spark, folder), [(*row[:3], row[4], row[5]) for row in known if row[5] >= row[6]])


def test_drop_counts(spark, case):
    folder, found = case
    expected = []
    for path, capture in found.items():
        if capture["status"] == "failed":
            continue
        kept = [bruteforce.messages_of(frame) for _, _, frame in frames({path: capture})]
        read = [(code, len(payload)) for got in kept if got for _, code, payload in got[1]]
        unknown = sum(code not in bruteforce.TYPES for code, _ in read)
        expected.append((path, len(kept), kept.count(None), sum(len(got[1]) < got[0] for got in kept if got), unknown,
                         len(read) - unknown - len(capture["rows"]), len(capture["rows"])))
    check(jobs.decode_drop_counts(spark, folder), expected)


def test_repeated_packets(spark, case):
    folder, found = case
    expected = []
    for path, capture in found.items():
        kept = [frame for _, _, frame in frames({path: capture}) if bruteforce.messages_of(frame)]
        if capture["status"] != "failed":
            expected.append((path, len(kept), len(kept) - len(set(kept))))
    check(jobs.duplicate_packets(spark, folder), expected)


def test_capture_statistics(spark, case):
    folder, found = case
    days = defaultdict(list)
    for path, capture in found.items():
        days[bruteforce.trade_day(path)].append(capture)
    total = lambda day, value: sum(value(c) for c in day)
    check(jobs.capture_stats(spark, folder), [
        (date, len(day), total(day, lambda c: c["status"] == "failed"), total(day, lambda c: c["status"] == "truncated"),
         total(day, lambda c: c["length"]), total(day, lambda c: c["frames"]), total(day, lambda c: len(c["rows"])))
        for date, day in days.items()
    ])


def test_latency(spark, case):
    folder, found = case
    groups = defaultdict(list)
    stamps = defaultdict(list)
    for capture in found.values():
        for row in capture["rows"]:
            stamps[row["source_file"], row["block_no"]].append(row["timestamp"])
    for path, block_no, frame in frames(found):
        for stamp in stamps.get((path, block_no), []):
            sent = struct.unpack_from("<q", frame, 74)[0]
            groups[path, sent // 60_000_000_000 * 60_000_000_000].append(sent - stamp)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.send_to_event_latency(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for key, ns in groups.items():
        ns.sort()
        at = lambda percent: ns[-(-len(ns) * percent // 100) - 1]
        assert got[key][:5] == (len(ns), ns[0], at(50), at(99), ns[-1])
        assert got[key][5] == pytest.approx(sum(ns) / len(ns), abs=1)


def test_one_scan_for_each_query(spark, case):
    folder, _ = case
    for job in (jobs.halt_intervals, jobs.order_book_replay):
        assert job(spark, folder)._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    for job in (jobs.out_of_order_messages, jobs.sequence_gaps):
        # Both have stored what they need of the captures by now.
        assert "MapInArrow" not in job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in jobs.symbol_coverage(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in jobs.book_levels_eod(spark, folder)._jdf.queryExecution().executedPlan().toString()
