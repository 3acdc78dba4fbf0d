"""Analytics over decoded messages against plain-Python answers from the test decoder."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import bruteforce
from depthfeed.plans import jobs

NS_MINUTE = 60_000_000_000
NS_SECOND = 1_000_000_000


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    table = pq.read_table(os.path.join(folder, "capture_files.parquet"), columns=["path", "content"])
    rows = []
    for path, content in zip(table.column("path").to_pylist(), table.column("content").to_pylist()):
        if bruteforce.trade_day(path) is not None:
            rows.extend(bruteforce.decode_file(path, content)["rows"])
    return folder, rows


def _arrival(r):
    return (r["source_file"], r["block_no"], r["msg_no"])


def _order(r):
    return (r["timestamp"], r["source_file"], r["block_no"], r["msg_no"])


def _reports(rows):
    return [r for r in rows if r["msg_type"] == "trade_report"]


def _collect(df, key_cols):
    out = {}
    for r in df.collect():
        d = r.asDict()
        out[tuple(d[k] for k in key_cols)] = {k: v for k, v in d.items() if k not in key_cols}
    return out


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _assert_tables(got, want):
    assert set(got) == set(want)
    for key, values in want.items():
        for col, value in values.items():
            assert _same(got[key][col], value), (key, col, got[key][col], value)


def test_daily_ohlc(spark, case):
    folder, rows = case
    groups = defaultdict(list)
    for r in _reports(rows):
        groups[(r["trade_date"], r["symbol"])].append(r)
    want = {}
    for key, g in groups.items():
        g.sort(key=_order)
        prices = [r["price"] for r in g]
        want[key] = {"open": prices[0], "high": max(prices), "low": min(prices), "close": prices[-1],
                     "volume": sum(r["size"] for r in g), "trades": len(g)}
    _assert_tables(_collect(jobs.daily_ohlc(spark, folder), ["trade_date", "symbol"]), want)


def test_daily_vwap(spark, case):
    folder, rows = case
    groups = defaultdict(list)
    for r in _reports(rows):
        if r["size"] > 0:
            groups[(r["trade_date"], r["symbol"])].append(r)
    want = {
        k: {"vwap": sum(r["price"] * r["size"] for r in g) / sum(r["size"] for r in g),
            "shares": sum(r["size"] for r in g)}
        for k, g in groups.items()
    }
    _assert_tables(_collect(jobs.daily_vwap(spark, folder), ["trade_date", "symbol"]), want)


def test_minute_bars(spark, case):
    folder, rows = case
    groups = defaultdict(list)
    for r in _reports(rows):
        groups[(r["symbol"], r["timestamp"] // NS_MINUTE * NS_MINUTE)].append(r)
    want = {}
    for key, g in groups.items():
        g.sort(key=_order)
        prices = [r["price"] for r in g]
        want[key] = {"trade_date": min(r["trade_date"] for r in g), "first_price": prices[0],
                     "high": max(prices), "low": min(prices), "last_price": prices[-1],
                     "shares": sum(r["size"] for r in g), "trades": len(g)}
    _assert_tables(_collect(jobs.minute_bars(spark, folder), ["symbol", "minute_start"]), want)


def test_top_symbols_by_volume(spark, case):
    folder, rows = case
    shares = defaultdict(int)
    for r in _reports(rows):
        shares[(r["trade_date"], r["symbol"])] += r["size"]
    per_day = defaultdict(list)
    for (day, symbol), n in shares.items():
        per_day[day].append((symbol, n))
    want = {}
    for day, items in per_day.items():
        items.sort(key=lambda x: (-x[1], x[0].encode("utf-8")))
        for rank, (symbol, n) in enumerate(items[:10], start=1):
            want[(day, rank)] = {"symbol": symbol, "shares": n}
    _assert_tables(_collect(jobs.top_symbols_by_volume(spark, folder), ["trade_date", "rank"]), want)


def test_trade_breaks_and_net_trades(spark, case):
    folder, rows = case
    breaks, reports = Counter(), Counter()
    for r in rows:
        key = (r["trade_date"], r["symbol"], r["trade_id"])
        if r["msg_type"] == "trade_break":
            breaks[key] += 1
        elif r["msg_type"] == "trade_report":
            reports[key] += 1
    want = {k: {"breaks": n, "matched_reports": reports.get(k, 0)} for k, n in breaks.items()}
    _assert_tables(_collect(jobs.trade_breaks_matched(spark, folder), ["trade_date", "symbol", "trade_id"]), want)

    distinct = {(r["trade_date"], r["symbol"], r["trade_id"], r["timestamp"], r["price"], r["size"])
                for r in _reports(rows) if (r["trade_date"], r["symbol"], r["trade_id"]) not in breaks}
    net = defaultdict(lambda: [0, 0])
    for day, symbol, _, _, _, size in distinct:
        net[(day, symbol)][0] += 1
        net[(day, symbol)][1] += size
    want = {k: {"trades": v[0], "shares": v[1]} for k, v in net.items()}
    _assert_tables(_collect(jobs.net_trades_after_breaks(spark, folder), ["trade_date", "symbol"]), want)


def test_message_mix_and_peak_rate(spark, case):
    folder, rows = case
    mix = defaultdict(list)
    for r in rows:
        mix[(r["trade_date"], r["msg_type"])].append(r["symbol"])
    want = {k: {"messages": len(v), "symbols": len(set(v))} for k, v in mix.items()}
    _assert_tables(_collect(jobs.message_mix(spark, folder), ["trade_date", "msg_type"]), want)

    seconds = defaultdict(Counter)
    for r in rows:
        seconds[r["trade_date"]][r["timestamp"] // NS_SECOND] += 1
    want = {}
    for day, counts in seconds.items():
        second, n = min(counts.items(), key=lambda x: (-x[1], x[0]))
        want[(day,)] = {"second": second, "peak_messages": n, "messages": sum(counts.values())}
    _assert_tables(_collect(jobs.peak_message_rate(spark, folder), ["trade_date"]), want)


def test_symbol_coverage_and_hot_symbol(spark, case):
    folder, rows = case
    days = defaultdict(list)
    for r in rows:
        if r["msg_type"] != "system_event":
            days[r["trade_date"]].append(r)
    want = {}
    for day, g in days.items():
        symbols = [r["symbol"] for r in g]
        want[(day,)] = {
            "captures": len({r["source_file"] for r in g}), "symbols": len(set(symbols)),
            "blank_symbols": sum(s == "" for s in symbols),
            "odd_symbols": sum(s != "" and re.search(r"[^A-Z.+]", s) is not None for s in symbols),
        }
    _assert_tables(_collect(jobs.symbol_coverage(spark, folder), ["trade_date"]), want)

    want = {}
    for day, g in days.items():
        counts = Counter(r["symbol"] for r in g)
        symbol, n = min(counts.items(), key=lambda x: (-x[1], x[0].encode("utf-8")))
        reports = [r for r in g if r["symbol"] == symbol and r["msg_type"] == "trade_report"]
        want[(day,)] = {"symbol": symbol, "messages": n, "message_share": n / len(g),
                        "trades": len(reports), "shares": sum(r["size"] for r in reports)}
    _assert_tables(_collect(jobs.hot_symbol_daily_profile(spark, folder), ["trade_date"]), want)


def test_out_of_order_messages(spark, case):
    folder, rows = case
    want = {}
    highest = {}
    for r in sorted(rows, key=_arrival):
        top = highest.get(r["source_file"])
        if top is not None and r["timestamp"] < top:
            want[_arrival(r)] = {"msg_type": r["msg_type"], "lag_ns": top - r["timestamp"]}
        highest[r["source_file"]] = r["timestamp"] if top is None else max(top, r["timestamp"])
    _assert_tables(_collect(jobs.out_of_order_messages(spark, folder), ["source_file", "block_no", "msg_no"]), want)


def test_halt_intervals(spark, case):
    folder, rows = case
    per_symbol = defaultdict(list)
    for r in sorted(rows, key=_arrival):
        if r["msg_type"] == "trading_status":
            per_symbol[(r["source_file"], r["symbol"])].append(r)
    want = {}
    for (f, s), g in per_symbol.items():
        for i, r in enumerate(g):
            if r["trading_status"] != "halted" or (i > 0 and g[i - 1]["trading_status"] == "halted"):
                continue
            end = next((x for x in g[i + 1:] if x["trading_status"] != "halted"), None)
            want[(f, s, r["timestamp"])] = {
                "end_ts": end["timestamp"] if end else None, "reason": r["reason"],
                "resumed_to": end["trading_status"] if end else None,
            }
    _assert_tables(_collect(jobs.halt_intervals(spark, folder), ["source_file", "symbol", "start_ts"]), want)


def test_auctions_official_and_directory(spark, case):
    folder, rows = case
    latest_key = lambda r: (r["timestamp"], r["source_file"], r["block_no"], r["msg_no"])
    groups = defaultdict(list)
    for r in rows:
        if r["msg_type"] == "auction_information":
            groups[(r["trade_date"], r["symbol"], r["auction_type"])].append(r)
    want = {
        k: {"messages": len(g), "max_paired_shares": max(r["paired_shares"] for r in g),
            "last_indicative_price": max(g, key=latest_key)["indicative_clearing_price"]}
        for k, g in groups.items()
    }
    _assert_tables(_collect(jobs.auction_summary(spark, folder), ["trade_date", "symbol", "auction_type"]), want)

    official, auction = {}, {}
    for r in rows:
        key = (r["trade_date"], r["symbol"])
        if r["msg_type"] == "official_price" and r["price_type"] == "closing":
            if key not in official or latest_key(r) > latest_key(official[key]):
                official[key] = r
        if r["msg_type"] == "auction_information" and r["auction_type"] == "closing":
            if key not in auction or latest_key(r) > latest_key(auction[key]):
                auction[key] = r
    want = {}
    for key in set(official) | set(auction):
        o = official[key]["price"] if key in official else None
        a = auction[key]["indicative_clearing_price"] if key in auction else None
        want[key] = {"official_close": o, "auction_price": a,
                     "diff": o - a if o is not None and a is not None else None}
    _assert_tables(_collect(jobs.closing_auction_vs_official(spark, folder), ["trade_date", "symbol"]), want)

    master = {}
    directory_key = lambda r: (r["timestamp"], r["trade_date"], r["source_file"], r["block_no"], r["msg_no"])
    for r in rows:
        if r["msg_type"] == "security_directory":
            if r["symbol"] not in master or directory_key(r) > directory_key(master[r["symbol"]]):
                master[r["symbol"]] = r
    want = {(s,): {"flags": r["flags"], "round_lot_size": r["round_lot_size"], "adj_poc_price": r["adj_poc_price"],
                   "luld_tier": r["luld_tier"], "as_of": r["timestamp"]} for s, r in master.items()}
    _assert_tables(_collect(jobs.security_master_latest(spark, folder), ["symbol"]), want)


def test_session_milestones(spark, case):
    folder, rows = case
    names = ["start_of_messages", "start_of_system_hours", "start_of_regular_hours",
             "end_of_regular_hours", "end_of_system_hours", "end_of_messages"]
    per_file = defaultdict(list)
    for r in rows:
        if r["msg_type"] == "system_event":
            per_file[r["source_file"]].append(r)
    want = {}
    for f, g in per_file.items():
        values = {n: min((r["timestamp"] for r in g if r["system_event"] == n), default=None) for n in names}
        want[(f,)] = {"trade_date": g[0]["trade_date"], **values,
                      "complete": all(v is not None for v in values.values())}
    _assert_tables(_collect(jobs.session_milestones(spark, folder), ["source_file"]), want)


def test_approximate_queries_within_bounds(spark, case):
    folder, rows = case
    mix = defaultdict(set)
    for r in rows:
        mix[(r["trade_date"], r["msg_type"])].add(r["symbol"])
    got = _collect(jobs.distinct_symbols_approx(spark, folder), ["trade_date", "msg_type"])
    assert set(got) == set(mix)
    for key, symbols in mix.items():
        exact, est = len(symbols), got[key]["symbols"]
        assert est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact

    sizes = defaultdict(list)
    for r in _reports(rows):
        sizes[r["trade_date"]].append(r["size"])
    got = _collect(jobs.trade_size_quantiles_approx(spark, folder), ["trade_date"])
    assert set(got) == {(d,) for d in sizes}
    for day, values in sizes.items():
        values.sort()
        n = len(values)
        assert got[(day,)]["trades"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[(day,)][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 1)

    counts = defaultdict(Counter)
    for r in rows:
        if r["msg_type"] != "system_event":
            counts[r["trade_date"]][r["symbol"]] += 1
    got = _collect(jobs.heavy_hitter_symbols_approx(spark, folder), ["trade_date", "symbol"])
    for day, c in counts.items():
        n = sum(c.values())
        for symbol, k in c.items():
            if k > 0.02 * n:
                assert (day, symbol) in got
            if k < 0.01 * n:
                assert (day, symbol) not in got
    for (day, symbol), v in got.items():
        assert abs(v["messages"] - counts[day][symbol]) <= 0.005 * sum(counts[day].values())


def test_sequence_gaps(spark, case, data_dir):
    import struct

    folder, _ = case
    table = pq.read_table(os.path.join(folder, "capture_files.parquet"), columns=["path", "content"])
    want = {}
    for path, content in zip(table.column("path").to_pylist(), table.column("content").to_pylist()):
        if bruteforce.trade_day(path) is None:
            continue
        blocks, status, _ = bruteforce.blocks(content or b"")
        if status == "failed":
            continue
        expected = None
        for block_no, (kind, body) in enumerate(blocks):
            frame = bruteforce.frame_of(kind, body)
            if frame is None or bruteforce.messages_of(frame) is None:
                continue
            count = struct.unpack_from("<H", frame, 56)[0]
            seq = struct.unpack_from("<q", frame, 66)[0]
            if expected is not None and seq != expected:
                want[(path, block_no)] = {
                    "first_seq": seq, "expected_seq": expected,
                    "kind": "gap" if seq > expected else "repeat",
                    "missing": seq - expected if seq > expected else None,
                }
            expected = seq + count if expected is None else max(expected, seq + count)
    _assert_tables(_collect(jobs.sequence_gaps(spark, folder), ["path", "block_no"]), want)


def test_short_sales_and_retail_interest(spark, case):
    folder, rows = case
    restricted, retail = {}, {}
    for r in rows:
        if r["msg_type"] == "short_sale_status" and r["short_sale_status"] == 1:
            restricted.setdefault((r["trade_date"], r["symbol"]), []).append(r)
        if r["msg_type"] == "retail_liquidity":
            retail.setdefault(r["trade_date"], []).append(r["retail_indicator"])
    expected = {
        (*key, min(r["timestamp"] for r in found), len(found), sum(r["short_sale_detail"] == "activated" for r in found))
        for key, found in restricted.items()
    }
    found = jobs.short_sale_restricted(spark, folder).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0
    expected = {(day, kind, kinds.count(kind), kinds.count(kind) / len(kinds)) for day, kinds in retail.items() for kind in kinds}
    found = jobs.retail_interest_share(spark, folder).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0
