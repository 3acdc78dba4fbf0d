"""Captures as a data source: whole results, and only the files of the days asked for are opened."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from depthfeed.sources import blocks, captures, pcapng, tree
from made_captures import capture, listing, packet, system_event

GOOD = packet(system_event(5))
FILES = {
    "a/20240102_a.pcap.gz": capture(GOOD, GOOD), "b/c/20240103_a.pcap.gz": capture(GOOD), "b/20240103_b.pcap.gz": b"no gzip",
    "20240104_a.pcap.gz": capture(GOOD)[:-9], "b/20240230_a.pcap.gz": capture(GOOD), "b/notes.txt": b"x",
}


@pytest.fixture()
def landing(spark, tmp_path, monkeypatch):
    """A folder of captures, and the names of those that tasks have opened since the last look."""
    log, read = tmp_path / "log", pcapng.file_chunks
    log.mkdir()

    def logged(uri, *args):
        (log / uri.rsplit("/", 1)[1]).touch()
        return read(uri, *args)

    def opened():
        names = sorted(entry.name[6:10] for entry in log.iterdir())
        for entry in log.iterdir():
            entry.unlink()
        return names

    monkeypatch.setattr(pcapng, "file_chunks", logged)
    for path, content in FILES.items():
        put(tmp_path / "in", path, content)
    tree.register(spark)
    return tmp_path / "in", opened


def put(root, path, content):
    target = root / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(content)


def seen(table):
    return sorted(map(repr, table.withColumn("body", F.md5("body")).collect()))


def test_days_are_chosen_by_name(spark, landing):
    folder, opened = landing
    found = spark.read.format("feed_captures").load(folder.as_uri())
    scanned = blocks.scan_blocks(captures.capture_sources(listing(spark, FILES)))
    assert seen(found) == seen(scanned) and opened() == ["02_a", "03_a", "03_b", "04_a"]
    for condition, names in {
        "trade_date = date'2024-01-03'": ["03_a", "03_b"], "trade_date > date'2024-01-03' and block_type = 6": ["04_a"],
        "trade_date in (date'2024-01-02', date'2024-01-04')": ["02_a", "04_a"], "trade_date <= date'2024-01-02'": ["02_a"],
        "trade_date < date'2023-01-01'": [],
    }.items():
        assert seen(found.where(condition)) == seen(scanned.where(condition)), condition
        assert opened() == names, condition


def test_a_stream_takes_each_capture_once(spark, landing, tmp_path):
    folder, opened = landing
    stream = spark.readStream.format("feed_captures").option("from_day", "2024-01-03").option("settle_seconds", 0).load(folder.as_uri())
    out = f"{tmp_path}/out"

    def run():
        query = stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/checkpoint").start(out)
        query.processAllAvailable()
        query.stop()

    run()
    assert opened() == ["03_a", "03_b", "04_a"]
    put(folder, "d/20240105_a.pcap.gz", capture(GOOD))
    put(folder, "d/20240101_a.pcap.gz", capture(GOOD))
    run()
    assert opened() == ["05_a"]
    expected = {path: content for path, content in FILES.items() if os.path.basename(path) >= "20240103"} | {"d/20240105_a.pcap.gz": capture(GOOD)}
    assert seen(spark.read.parquet(out)) == seen(blocks.scan_blocks(captures.capture_sources(listing(spark, expected))))
