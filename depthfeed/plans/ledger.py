"""The completion ledger: one row per day (or capture) attempted, per run.

Rows are appended only after the data they describe is written, and each
run writes its own ``run_id`` partition. Replaying a run (a retried batch)
overwrites that partition instead of adding copies, and readers take each
day's latest row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_COLUMNS = [
    "trade_date", "path", "status", "row_count", "truncated", "input_deletable", "error",
    "run_id", "recorded_at",
]
LEDGER_DDL = (
    "trade_date date, path string, status string, row_count bigint, truncated boolean, "
    "input_deletable boolean, error string, recorded_at timestamp_ntz, run_id string"
)
DONE_STATUSES = ("converted", "empty")


def new_run_id() -> str:
    return uuid.uuid4().hex


def outcome_status(scan_status, row_count):
    """converted, empty or failed from a capture's scan status and decoded rows."""
    return (
        F.when(scan_status == "failed", F.lit("failed"))
        .when(row_count == 0, F.lit("empty"))
        .otherwise(F.lit("converted"))
    )


def append_ledger(outcomes: DataFrame, ledger_path: str, run_id: str) -> None:
    """Write one ledger row per outcome under this run's partition."""
    (
        outcomes.select(
            *[c for c in LEDGER_COLUMNS if c not in ("run_id", "recorded_at")],
            F.lit(run_id).alias("run_id"),
            F.current_timestamp().cast("timestamp_ntz").alias("recorded_at"),
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(ledger_path)
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger folder's rows; none when no run has written there yet."""
    return read_output(spark, ledger_path, LEDGER_DDL).select(*LEDGER_COLUMNS)


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that jobs write to ``path``, also while it has no folder or no file yet."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def latest_ledger_rows(ledger: DataFrame) -> DataFrame:
    """Per trade_date, the row with the latest recorded_at (ties: largest run_id)."""
    latest = F.max_by(
        F.struct(*[c for c in LEDGER_COLUMNS if c != "trade_date"]),
        F.struct("recorded_at", "run_id"),
    )
    return ledger.groupBy("trade_date").agg(latest.alias("r")).select("trade_date", "r.*")
