"""Publishing days in versions: nothing that was published is ever changed, and readers switch at once.

Each publication writes the messages of newly landed captures to a folder of
its own, and after that one small file that records these captures. A day's
versions follow from the records alone: a version holds what had landed by its
run. So a message is stored once, however many versions hold it, and a
publication that ends early leaves nothing that a reader would see.

* ``<root>/messages/publication=P/run_date=R/trade_date=D`` - messages
* ``<root>/totals/publication=P`` - what each capture adds to its symbols' totals
* ``<root>/captures/publication=P`` - one record for each capture of P
* ``<root>/choices/choice=C`` - versions that were made current by hand
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depthfeed.functions.layouts import MESSAGE_SCHEMA
from depthfeed.plans import convert, workspace
from depthfeed.plans.decoding import CaptureDecode
from depthfeed.plans.ledger import read_output
from depthfeed.sources import captures

RECORD_DDL = (
    "path string, trade_date date, modification_time timestamp_ntz, length bigint, run_date date, row_count bigint, "
    "scan_status string, recorded_at timestamp_ntz, publication string"
)
TOTAL_DDL = (
    "trade_date date, source_file string, symbol string, messages bigint, trades bigint, shares bigint, publication string"
)
CHOICE_DDL = "trade_date date, version int, recorded_at timestamp_ntz, choice string"


def _stored(spark: SparkSession, root: str) -> DataFrame:
    """All messages of all publications, also while there are none."""
    columns = [field for field in MESSAGE_SCHEMA.fields if field.name != "trade_date"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns)
    return read_output(spark, f"{root}/messages", f"{schema}, publication string, run_date date, trade_date date")


def _records(spark: SparkSession, root: str) -> DataFrame:
    """Records of readable captures, each with the run that took it in and the one that replaced it."""
    run = F.struct("run_date", "recorded_at", "publication")
    records = read_output(spark, f"{root}/captures", RECORD_DDL).where("scan_status <> 'failed'").withColumn("run", run)
    return records.withColumn("until", F.lead("run").over(Window.partitionBy("path").orderBy("run")))


def publish_landed(files: DataFrame, root: str) -> DataFrame:
    """Publish the captures that have landed since the last time; returns ``versions``.

    ``files`` is a listing with path, modification_time, length and content
    (or uri). A capture belongs to the run of the day on which it landed. One
    that turns up later than the last run joins that run's day as a further
    version. A file that was changed in place is taken in again and replaces
    its earlier content from then on. Running this again on the same files
    publishes nothing.
    """
    spark = files.sparkSession
    records = read_output(spark, f"{root}/captures", RECORD_DDL)
    stamped = files.withColumn("modification_time", F.col("modification_time").cast("timestamp_ntz")).where(captures.is_capture(F.col("path")))
    new = stamped.join(records.select("path", "modification_time", "length"), ["path", "modification_time", "length"], "left_anti")
    last_run = F.lit(records.agg(F.max("run_date")).first()[0]).cast("date")
    landed = new.select("path", "modification_time", "length", F.greatest(F.to_date("modification_time"), last_run).alias("run_date"))
    if not landed.isEmpty():
        publication = uuid.uuid4().hex
        decode = CaptureDecode(new).kept(workspace.run_dir(spark, "frames"))
        messages = decode.messages.join(landed.select(F.col("path").alias("source_file"), "run_date"), "source_file")
        convert.message_writer(messages, "static").partitionBy("run_date", "trade_date").parquet(f"{root}/messages/publication={publication}")
        # Totals are added up from what each capture brought, so a later publication has no need to read these messages.
        shares = F.when(F.col("msg_type") == "trade_report", F.col("size"))
        _stored(spark, root).where(F.col("publication") == publication).groupBy("trade_date", "source_file", "symbol").agg(
            F.count("*").alias("messages"), F.count(shares).alias("trades"), F.coalesce(F.sum(shares), F.lit(0)).alias("shares")
        ).write.parquet(f"{root}/totals/publication={publication}")
        found = decode.summary.select("path", "trade_date", F.col("decoded").alias("row_count"), "scan_status").join(landed, "path")
        # One file, which appears when it is complete: from then on readers see the new versions.
        found.withColumn("recorded_at", F.lit(datetime.datetime.now()).cast("timestamp_ntz")).coalesce(1).write.parquet(
            f"{root}/captures/publication={publication}"
        )
    return versions(spark, root)


def _all_versions(spark: SparkSession, root: str) -> DataFrame:
    """trade_date, run, version, captures, row_count, with versions counted from 1 in each day."""
    records = _records(spark, root)
    full = (F.col("row_count") > 0).cast("bigint")
    came = records.select("trade_date", "run", full.alias("captures"), "row_count", (F.col("row_count") > 0).alias("made"))
    went = records.where("until is not null").select("trade_date", F.col("until").alias("run"), -full, -F.col("row_count"), F.lit(False))
    runs = came.union(went).groupBy("trade_date", "run").agg(
        F.sum("captures").alias("captures"), F.sum("row_count").alias("row_count"), F.bool_or("made").alias("made")
    )
    so_far = Window.partitionBy("trade_date").orderBy("run")
    return runs.select(
        "trade_date", "run", "made", F.sum(F.col("made").cast("int")).over(so_far).cast("int").alias("version"),
        F.sum("captures").over(so_far).alias("captures"), F.sum("row_count").over(so_far).alias("row_count"),
    ).where("made").drop("made")


def versions(spark: SparkSession, root: str) -> DataFrame:
    """All versions of all days: trade_date, version, run_date, captures (with messages), row_count, is_current.

    A run makes a version of a day if it brought messages for it. The last one
    is current, unless ``make_current`` has named another since.
    """
    found = _all_versions(spark, root)
    chosen = read_output(spark, f"{root}/choices", CHOICE_DDL).groupBy("trade_date").agg(
        F.max(F.struct("recorded_at", "version")).alias("chosen")
    )
    last = F.max(F.struct("version", "run.recorded_at")).over(Window.partitionBy("trade_date"))
    current = F.when(F.col("chosen.recorded_at") > F.col("last.recorded_at"), F.col("chosen.version")).otherwise(F.col("last.version"))
    return found.withColumn("last", last).join(chosen, "trade_date", "left").select(
        "trade_date", "version", "run.run_date", "captures", "row_count", (F.col("version") == current).alias("is_current")
    )


def make_current(spark: SparkSession, root: str, trade_date: str, version: int) -> None:
    """Let readers see another version of a day, until the day is published anew."""
    wanted = versions(spark, root).where((F.col("trade_date") == F.lit(trade_date).cast("date")) & (F.col("version") == version))
    if wanted.isEmpty():
        raise ValueError(f"{trade_date} has no version {version}")
    choice = wanted.select("trade_date", "version", F.lit(datetime.datetime.now()).cast("timestamp_ntz").alias("recorded_at"))
    choice.coalesce(1).write.parquet(f"{root}/choices/choice={uuid.uuid4().hex}")


def _held(spark: SparkSession, root: str, wanted: DataFrame | None) -> DataFrame:
    """Which captures of which publication the current or ``wanted`` versions hold: publication, trade_date, source_file."""
    if wanted is None:
        wanted = versions(spark, root).where("is_current")
    picked = _all_versions(spark, root).join(wanted.select("trade_date", "version"), ["trade_date", "version"], "left_semi")
    held = _records(spark, root).alias("r").join(picked.select("trade_date", F.col("run").alias("at")), "trade_date")
    return held.where("run <= at and (until is null or until > at)").select("publication", "trade_date", F.col("path").alias("source_file"))


def symbol_totals(spark: SparkSession, root: str, wanted: DataFrame | None = None) -> DataFrame:
    """Messages, trades and shares per trade_date and symbol, in the current or ``wanted`` versions.

    The totals are kept up to date: a publication adds those of its captures
    and takes back those of captures that it replaced. No messages are read.
    """
    totals = read_output(spark, f"{root}/totals", TOTAL_DDL)
    held = totals.join(_held(spark, root, wanted), ["publication", "trade_date", "source_file"], "left_semi")
    return held.groupBy("trade_date", "symbol").agg(*[F.sum(name).alias(name) for name in ("messages", "trades", "shares")])


def read_messages(spark: SparkSession, root: str, wanted: DataFrame | None = None) -> DataFrame:
    """The messages of the current version of each day, or of the ``wanted`` ones (trade_date, version)."""
    return _stored(spark, root).join(_held(spark, root, wanted), ["publication", "trade_date", "source_file"], "left_semi").select(*MESSAGE_SCHEMA.names)
