"""Health of the stored files: validation, quarantine, late arrivals and copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthfeed.sources import blocks as block_scan
from depthfeed.sources import captures

US_PER_HOUR = 3_600_000_000


def validate_captures(files: DataFrame) -> DataFrame:
    """Every stored file: path, kind, trade_date, health, quarantined, reason.

    kind: 'partial' (name ends in .part), 'capture' (the capture name rule) or
    'other'. health comes from inflating and cutting the whole file without
    keeping its blocks: 'failed', 'truncated' or 'ok'. Failed captures and all
    other files are quarantined; reason says why.
    """
    path = F.col("path")
    kind = (
        F.when(captures.is_partial(path), F.lit("partial"))
        .when(captures.is_capture(path), F.lit("capture"))
        .otherwise(F.lit("other"))
    )
    source = files.select(path, captures.name_date(path).alias("trade_date"), "uri" if "uri" in files.columns else "content")
    status = block_scan.summarise_captures(source, messages=False)
    checked = status.select(
        "path", kind.alias("kind"), "trade_date", F.col("scan_status").alias("health"), "error"
    )
    quarantined = ((F.col("kind") == "capture") & (F.col("health") == "failed")) | (
        F.col("kind") == "other"
    )
    reason = (
        F.when(F.col("kind") == "other", F.lit("not a capture file name"))
        .when(quarantined, F.concat(F.lit("cannot be converted: "), F.col("error")))
    )
    return checked.select(
        "path", "kind", "trade_date", "health", quarantined.alias("quarantined"),
        reason.alias("reason"),
    )


def quarantine(validated: DataFrame) -> DataFrame:
    """The quarantine table: path, kind, health and the reason text."""
    return validated.where("quarantined").select("path", "kind", "health", "reason")


def validate_and_quarantine(files: DataFrame, validated_path: str, quarantine_path: str) -> DataFrame:
    """Validate every file once, keep the result, and write the quarantine table.

    The validation (which inflates every capture) is written to
    ``validated_path``; the quarantine table at ``quarantine_path`` is cut from
    that copy, so no capture is read twice. Returns the validation read back.
    """
    spark = files.sparkSession
    validate_captures(files).write.mode("overwrite").parquet(validated_path)
    validated = spark.read.parquet(validated_path)
    quarantine(validated).write.mode("overwrite").parquet(quarantine_path)
    return validated


def late_captures(files: DataFrame, hours: float = 24.0) -> DataFrame:
    """Captures that landed more than ``hours`` after their trade day ended.

    delay_hours is modification_time minus midnight at the start of the next
    day, in hours. Both are wall-clock times without a zone.
    """
    path = F.col("path")
    day = captures.name_date(path)
    landed = F.col("modification_time").cast("timestamp_ntz")
    day_end = F.date_add(day, 1).cast("timestamp_ntz")
    delay = F.timestamp_diff("MICROSECOND", day_end, landed).cast("double") / F.lit(float(US_PER_HOUR))
    return (
        files.where(captures.is_capture(path))
        .select(path, day.alias("trade_date"), delay.alias("delay_hours"))
        .where(F.col("delay_hours") > F.lit(hours))
    )


LATE_CAPTURES_SQL = """
SELECT path, CAST(strptime(substr(name, 1, 8), '%Y%m%d') AS DATE) AS trade_date,
       CAST(epoch_us(modification_time) - epoch_us(CAST(strptime(substr(name, 1, 8), '%Y%m%d') AS DATE) + INTERVAL 1 DAY) AS DOUBLE) / 3600000000.0 AS delay_hours
FROM (SELECT *, regexp_extract(path, '[^/]*$', 0) AS name FROM capture_files)
WHERE name LIKE '%.pcap.gz' AND regexp_matches(name, '^[0-9]{8}')
  AND try_strptime(substr(name, 1, 8), '%Y%m%d') IS NOT NULL
  AND strftime(try_strptime(substr(name, 1, 8), '%Y%m%d'), '%Y%m%d') = substr(name, 1, 8)
  AND (epoch_us(modification_time) - epoch_us(CAST(strptime(substr(name, 1, 8), '%Y%m%d') AS DATE) + INTERVAL 1 DAY)) / 3600000000.0 > 24
"""


def duplicate_capture_content(files: DataFrame) -> DataFrame:
    """Rows whose bytes equal another row's: path, copies, first_path.

    Content is read once to compute a digest (length and SHA-256) per file; the
    digests, one small row per file, are checkpointed and then grouped. Empty
    files share one digest, so they count as copies of each other.
    """
    digests = block_scan.content_digests(files).checkpoint()
    key = ["length", "sha"]
    groups = digests.groupBy(*key).agg(
        F.count("*").alias("copies"), F.min("path").alias("first_path")
    ).where(F.col("copies") > 1)
    return digests.join(groups, key).select("path", "copies", "first_path")


DUPLICATE_CAPTURE_CONTENT_SQL = """
WITH g AS (
  SELECT length, content, CAST(count(*) AS BIGINT) AS copies, min(path) AS first_path
  FROM capture_files GROUP BY length, content HAVING count(*) > 1)
SELECT f.path, g.copies, g.first_path
FROM capture_files f JOIN g ON f.length = g.length AND f.content = g.content
"""

