"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from depthfeed.plans import workspace


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed now and read from the shared folder from here on."""
    workspace.shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df``, written as a Parquet table to a new folder of the shared one."""
    path = workspace.run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
