"""Where jobs put what they write: a folder under the session's shared checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach;
jobs take their output folders below it, one fresh folder per run, and the
same folder serves ``DataFrame.checkpoint``. Only a local-mode session
without that setting gets a private temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="depthfeed-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of the named job."""
    return f"{shared_dir(spark)}/depthfeed-runs/{name}-{uuid.uuid4().hex}"
