"""Jobs whose answer SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from depthfeed.plans import housekeeping, jobs
from depthfeed.sources import captures

TABLES = ["capture_files", "archive_objects", "feed_labels", "ledger"]

ORACLES = {
    "list_captures": captures.LIST_CAPTURES_SQL,
    "late_captures": housekeeping.LATE_CAPTURES_SQL,
    "duplicate_capture_content": housekeeping.DUPLICATE_CAPTURE_CONTENT_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    got = _rows(tuple(r) for r in df.collect())
    rel = con.sql(ORACLES[name])
    assert [c for c in rel.columns] == df.columns
    want = _rows(rel.fetchall())
    assert got == want
