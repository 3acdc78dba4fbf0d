"""Book replays against a plain-Python replay of each capture in arrival order."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

import bruteforce
from depthfeed.plans import jobs

DEPTH = ("price_level_update_buy", "price_level_update_sell")
TRADES = ("trade_report", "trade_break")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    table = pq.read_table(os.path.join(folder, "capture_files.parquet"), columns=["path", "content"])
    rows = []
    for path, content in zip(table.column("path").to_pylist(), table.column("content").to_pylist()):
        if bruteforce.trade_day(path) is not None:
            rows.extend(bruteforce.decode_file(path, content)["rows"])
    rows.sort(key=lambda r: (r["source_file"], r["block_no"], r["msg_no"]))
    return folder, rows


def _best(levels, side):
    prices = [p for (s, p), size in levels.items() if s == side and size > 0]
    if not prices:
        return None
    return max(prices) if side == "B" else min(prices)


def replay(rows):
    """End books per capture, and quotes after each update / before each trade."""
    books = {}
    after_updates = []
    before_trades = []
    for r in rows:
        key = (r["source_file"], r["symbol"])
        levels = books.setdefault(key, {})
        if r["msg_type"] in DEPTH:
            levels[(r["side"], r["price"])] = r["size"]
            after_updates.append((key, _best(levels, "B"), _best(levels, "S")))
        elif r["msg_type"] in TRADES:
            before_trades.append((r, _best(levels, "B"), _best(levels, "S")))
    return books, after_updates, before_trades


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_book_levels_eod(spark, case):
    folder, rows = case
    books, _, _ = replay(rows)
    want = {
        (f, s, side, p): size
        for (f, s), levels in books.items()
        for (side, p), size in levels.items() if size > 0
    }
    got = {
        (r["source_file"], r["symbol"], r["side"], r["price"]): r["size"]
        for r in jobs.book_levels_eod(spark, folder).collect()
    }
    assert got == want


def test_top_of_book_eod(spark, case):
    folder, rows = case
    books, _, _ = replay(rows)
    want = {}
    for key, levels in books.items():
        if not any(size > 0 for size in levels.values()):
            continue
        bid, ask = _best(levels, "B"), _best(levels, "S")
        want[key] = (
            bid, levels.get(("B", bid)) if bid is not None else None,
            ask, levels.get(("S", ask)) if ask is not None else None,
            bid is not None and ask is not None and bid >= ask,
        )
    got = {
        (r["source_file"], r["symbol"]): (r["bid_price"], r["bid_size"], r["ask_price"], r["ask_size"], r["crossed"])
        for r in jobs.top_of_book_eod(spark, folder).collect()
    }
    assert got == want


def test_quote_spread_stats(spark, case):
    folder, rows = case
    _, after_updates, _ = replay(rows)
    stats = {}
    for key, bid, ask in after_updates:
        s = stats.setdefault(key, {"spreads": [], "crossed": 0})
        if bid is not None and ask is not None:
            if bid < ask:
                s["spreads"].append(ask - bid)
            else:
                s["crossed"] += 1
    want = {
        k: (len(v["spreads"]), min(v["spreads"]), max(v["spreads"]), sum(v["spreads"]) / len(v["spreads"]), v["crossed"])
        for k, v in stats.items() if v["spreads"]
    }
    got = {
        (r["source_file"], r["symbol"]): (r["quotes"], r["min_spread"], r["max_spread"], r["mean_spread"], r["crossed_updates"])
        for r in jobs.quote_spread_stats(spark, folder).collect()
    }
    assert set(got) == set(want)
    for k, (n, lo, hi, mean, crossed) in want.items():
        g = got[k]
        assert g[0] == n and g[4] == crossed
        assert _close(g[1], lo) and _close(g[2], hi) and _close(g[3], mean)


def test_trades_asof_top_of_book(spark, case):
    folder, rows = case
    _, _, before_trades = replay(rows)
    want = {}
    for r, bid, ask in before_trades:
        hint = "buy" if ask is not None and r["price"] >= ask else (
            "sell" if bid is not None and r["price"] <= bid else None)
        want[(r["source_file"], r["block_no"], r["msg_no"])] = (r["symbol"], r["price"], r["size"], bid, ask, hint)
    got = {
        (r["source_file"], r["block_no"], r["msg_no"]): (
            r["symbol"], r["price"], r["size"], r["bid_price"], r["ask_price"], r["side_hint"])
        for r in jobs.trades_asof_top_of_book(spark, folder).collect()
    }
    assert got == want


def test_order_flow_panel(spark, case):
    folder, rows = case
    kept = [r for r in rows if r["msg_type"] in (*DEPTH, "trade_report")]
    books, groups = {}, {}
    for r in kept:
        levels = books.setdefault((r["source_file"], r["symbol"]), {})
        if r["msg_type"] in DEPTH:
            levels[r["side"], r["price"]] = r["size"]
        bid, ask = _best(levels, "B"), _best(levels, "S")
        key = r["source_file"], r["symbol"], r["timestamp"] // 60_000_000_000 * 60_000_000_000
        flow = groups.setdefault(key, {"buy": 0, "sell": 0, "other": 0})
        flow["top"] = bid, levels.get(("B", bid)), ask, levels.get(("S", ask))
        if r["msg_type"] == "trade_report":
            side = "buy" if ask is not None and r["price"] >= ask else "sell" if bid is not None and r["price"] <= bid else "other"
            flow[side] += r["size"]
    mids = defaultdict(list)
    for key in sorted(groups):
        bid, _, ask, _ = groups[key]["top"]
        mids[key[:2]].append((bid + ask) / 2 if bid is not None and ask is not None and bid < ask else None)
    want = {}
    for key in sorted(groups):
        mid, flow = mids[key[:2]].pop(0), groups[key]
        want[key] = (*flow["top"], mid, flow["buy"], flow["sell"], flow["other"], next(iter(mids[key[:2]]), None))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.order_flow_panel(spark, folder).collect()} == want


def test_order_book_replay(spark, case):
    """After any update, the versions in force are the book of a plain replay."""
    folder, rows = case
    versions = {}
    for r in jobs.order_book_replay(spark, folder).collect():
        until = (r["next_block_no"], r["next_msg_no"]) if r["next_block_no"] is not None else (float("inf"),)
        versions.setdefault((r["source_file"], r["symbol"]), []).append(((r["block_no"], r["msg_no"]), until, r["side"], r["price"], r["size"]))
    books, n = {}, 0
    for r in rows:
        if r["msg_type"] in DEPTH:
            key, place = (r["source_file"], r["symbol"]), (r["block_no"], r["msg_no"])
            levels = books.setdefault(key, {})
            levels[r["side"], r["price"]] = r["size"]
            n += 1
            if n % 7 == 0:
                held = sorted((side, price, size) for start, until, side, price, size in versions[key] if start <= place < until and size)
                assert held == sorted((*level, size) for level, size in levels.items() if size)
    assert n == sum(map(len, versions.values()))
