"""File validation and the quarantine table against the plain-Python reader."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

import bruteforce
from depthfeed.plans import housekeeping
from depthfeed.sources import tables
from made_captures import capture, listing, packet, system_event


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_validate_and_quarantine(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    table = pq.read_table(os.path.join(folder, "capture_files.parquet"), columns=["path", "content"])
    want = {}
    for path, content in zip(table.column("path").to_pylist(), table.column("content").to_pylist()):
        name = path.rsplit("/", 1)[-1]
        kind = "partial" if name.endswith(".part") else (
            "capture" if bruteforce.trade_day(path) is not None else "other")
        health = bruteforce.blocks(content or b"")[1]
        want[path] = (kind, health, (kind == "capture" and health == "failed") or kind == "other")

    out = tempfile.mkdtemp(prefix="validate-test-")
    validated = housekeeping.validate_and_quarantine(
        tables.capture_files(spark, folder), f"{out}/validated", f"{out}/quarantine"
    )
    got = {r["path"]: (r["kind"], r["health"], r["quarantined"]) for r in validated.collect()}
    assert got == want

    quarantined = {r["path"]: r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert set(quarantined) == {p for p, v in want.items() if v[2]}
    assert all(reason for reason in quarantined.values())


def test_files_are_checked_by_location(spark, tmp_path):
    """A listing with locations gives what one with the bytes gives, for files of any kind."""
    good = capture(packet(system_event(1)))
    files = {"20240102_a.pcap.gz": good, "20240103_a.pcap.gz": good, "20240104_a.pcap.gz": good[:-9], "20240105_a.part": good, "notes.txt": b"", "b.txt": b"", "c.txt": b"c"}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    located = spark.createDataFrame([(name, (tmp_path / name).as_uri()) for name in files], "path string, uri string")
    for job in (housekeeping.validate_captures, housekeeping.duplicate_capture_content):
        found, expected = (sorted(map(repr, job(table).collect())) for table in (located, listing(spark, files)))
        assert found == expected and found
