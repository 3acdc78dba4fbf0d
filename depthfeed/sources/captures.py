"""Which stored files are captures, and which trading day each belongs to.

A capture's file name (the part after the last '/') ends in ``.pcap.gz``
(case matters) and starts with eight characters that form a real calendar
date in ``yyyyMMdd`` form. Partial downloads end in ``.part`` and never count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPTURE_SUFFIX = ".pcap.gz"
PARTIAL_SUFFIX = ".part"


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def name_date(path: Column) -> Column:
    """The date spelled by the first eight characters of the file name, else NULL."""
    head = F.substring(file_name(path), 1, 8)
    return F.when(head.rlike("^[0-9]{8}$"), F.try_to_date(head, "yyyyMMdd"))


def is_capture(path: Column) -> Column:
    return file_name(path).endswith(CAPTURE_SUFFIX) & name_date(path).isNotNull()


def is_partial(path: Column) -> Column:
    return file_name(path).endswith(PARTIAL_SUFFIX)


def list_captures(files: DataFrame) -> DataFrame:
    """Stored captures with their trading day: path, trade_date, length.

    Only the listing's metadata columns are read; content is pruned away.
    """
    path = F.col("path")
    return files.where(is_capture(path)).select(
        path, name_date(path).alias("trade_date"), F.col("length")
    )


LIST_CAPTURES_SQL = """
SELECT path, CAST(strptime(substr(name, 1, 8), '%Y%m%d') AS DATE) AS trade_date, length
FROM (SELECT *, regexp_extract(path, '[^/]*$', 0) AS name FROM capture_files)
WHERE name LIKE '%.pcap.gz' AND regexp_matches(name, '^[0-9]{8}')
  AND try_strptime(substr(name, 1, 8), '%Y%m%d') IS NOT NULL
  AND strftime(try_strptime(substr(name, 1, 8), '%Y%m%d'), '%Y%m%d') = substr(name, 1, 8)
"""


def capture_sources(files: DataFrame) -> DataFrame:
    """Captures ready for the block scan: path, trade_date, and content, or uri and length where ``files`` has a uri."""
    path = F.col("path")
    source = [name for name in ("uri", "length") if name in files.columns] if "uri" in files.columns else ["content"]
    return files.where(is_capture(path)).select(path, name_date(path).alias("trade_date"), *source)
