"""Loading the archive's tables from a folder of Parquet files.

A folder holds one Parquet file (or folder) per table:

* ``capture_files`` - a binary-file listing: path, modification_time, length, content
* ``archive_objects`` - the remote archive's catalog: object_name, metadata (JSON)
* ``feed_labels`` - archive feed labels and their preference: feed_label, priority
* ``recording_chunks`` - long recordings in pieces: path, chunk_no, content
* ``ledger`` - completion records of earlier runs
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def capture_files(spark: SparkSession, folder: str) -> DataFrame:
    """The file listing. Select only the columns you need: content is large."""
    return read_table(spark, folder, "capture_files")


def archive_objects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_objects")


def feed_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_labels")


def recording_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "recording_chunks")


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger")


def binary_file_listing(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """A live listing of a folder tree in the same shape as ``capture_files``.

    Paths are made relative to ``root`` so they compare with catalog object
    names. Content is read lazily; select it only where it is scanned.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    return listing.select(
        relative_path(F.col("path"), root).alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def relative_path(uri, root: str):
    """The part of a file URI below ``root`` (which may itself carry a scheme)."""
    bare = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//)?", "", root).rstrip("/").lstrip("/")
    return F.regexp_extract(uri, "^.*?" + re.escape(bare) + "/(.*)$", 1)
