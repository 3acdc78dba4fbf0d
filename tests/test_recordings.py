"""Long recordings: conversion and merging against the plain-Python decoder."""

from __future__ import annotations

import itertools
import os
import struct

import pyarrow.parquet as pq
import pytest

import bruteforce
from depthfeed.plans import jobs


def joined(folder):
    """The bytes of each recording, and whether later chunks were ignored."""
    table = pq.read_table(os.path.join(folder, "recording_chunks.parquet"))
    chunks = {}
    for path, number, content in zip(*(table[c].to_pylist() for c in ("path", "chunk_no", "content"))):
        chunks.setdefault(path, {})[number] = content
    for path, parts in chunks.items():
        n = next(i for i in range(len(parts) + 1) if i not in parts)
        yield path, b"".join(parts[i] for i in range(n)), n < len(parts)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, {path: (content, gap) for path, content, gap in joined(folder) if bruteforce.trade_day(path)}


def test_conversion(spark, case):
    folder, found = case
    expected = set()
    for path, (content, gap) in found.items():
        got = bruteforce.decode_file(path, content)
        status = "truncated" if gap and got["status"] == "ok" else got["status"]
        expected.add((path, bruteforce.trade_day(path), len(content), got["frames"], len(got["rows"]), status))
    assert {tuple(r) for r in jobs.convert_recordings(spark, folder).collect()} == expected


def test_merge(spark, case):
    folder, found = case
    first, read = {}, {}
    for path, (content, _) in found.items():
        kinds, status, _ = bruteforce.blocks(content)
        for block_no, (kind, body) in enumerate(kinds if status != "failed" else []):
            frame = bruteforce.frame_of(kind, body)
            for msg_no, code, payload in ((frame and bruteforce.messages_of(frame)) or (0, []))[1]:
                key = struct.unpack_from("<I", frame, 50)[0], struct.unpack_from("<q", frame, 66)[0] + msg_no
                read.setdefault(key[0], set()).add(key[1])
                if row := bruteforce.decode(code, payload):
                    place = path, block_no, msg_no, row["msg_type"], row["timestamp"]
                    first[key] = min(first.get(key, place), place)
    columns = ["source_file", "block_no", "msg_no", "msg_type", "timestamp"]
    merged = jobs.merge_recordings(spark, folder).collect()
    assert len(merged) == len(first)
    assert {(r["session"], r["sequence_no"]): tuple(r[c] for c in columns) for r in merged} == first
    missing = set()
    for session in {session for session, _ in first}:
        decoded = sorted(number for other, number in first if other == session)
        inside = sorted(n for n in read[session] if decoded[0] <= n <= decoded[-1])
        missing |= {(session, a + 1, b - 1) for a, b in itertools.pairwise(inside) if b - a > 1}
    assert {tuple(r) for r in jobs.missing_sequence_ranges(spark, folder).collect()} == missing
