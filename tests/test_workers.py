"""Tasks run where this package is not installed: workers start in another folder, without it on their path."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
import sys
sys.path[:0] = [{root!r}, {tests!r}]
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.checkpoint.dir", "checkpoints").config("spark.sql.session.timeZone", "UTC").getOrCreate())

def missing(batches):
    import importlib.util
    assert not importlib.util.find_spec("depthfeed")
    yield from batches

spark.range(1).mapInArrow(missing, "id long").collect()
from depthfeed.plans import jobs
for name in {names!r}:
    print(name, getattr(jobs, name)(spark, {folder!r}).count())
"""
NAMES = [
    "convert_recordings", "merge_recordings", "missing_sequence_ranges", "convert_captures", "capture_stats", "scan_blocks",
    "trade_markouts", "quote_spread_stats", "order_book_replay", "validate_captures", "ingest_stream",
]


def test_jobs_run_without_the_package_on_workers(small, tmp_path):
    tests = os.path.dirname(os.path.abspath(__file__))
    script = SCRIPT.format(root=os.path.dirname(tests), tests=tests, names=NAMES, folder=small)
    plain = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=plain, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    assert [line.split()[0] for line in done.stdout.splitlines()] == NAMES
