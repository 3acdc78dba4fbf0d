"""Spark jobs that turn archives of market-data packet captures into tables.

Captures are gzipped pcapng files of an exchange depth feed. The jobs list and
scan them in parallel, cut them into blocks, packets and length-prefixed
messages, decode thirteen message types into a flat typed table, publish that
table as Parquet partitioned by trading day, and keep a ledger of which days
are done. Analytics over the decoded messages (bars, books, auctions, session
events) build on the same DataFrames.

Functions that run inside tasks travel with the job, so executors need
pyarrow, pandas and numpy but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
