"""A folder tree of captures as a data source of its own: ``spark.read.format("feed_captures")``.

Its rows are those of ``blocks.scan_blocks``. Conditions on trade_date are
answered from the file names, so a query for one day opens that day's files
only. Register it once in a session::

    tree.register(spark)
    spark.read.format("feed_captures").load("hdfs:///landing").where("trade_date = '2024-01-02'")
    spark.readStream.format("feed_captures").option("from_day", "2024-01-02").load("hdfs:///landing")
"""

from __future__ import annotations

import datetime as dt
import operator
import re
import time
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import datasource as ds

from depthfeed.sources import pcapng
from depthfeed.sources.captures import CAPTURE_SUFFIX

COMPARED = {
    ds.EqualTo: operator.eq, ds.LessThan: operator.lt, ds.LessThanOrEqual: operator.le,
    ds.GreaterThan: operator.gt, ds.GreaterThanOrEqual: operator.ge, ds.In: lambda day, days: day in days,
}


@dataclass
class CaptureFile(ds.InputPartition):
    """A capture, which is one task's work."""

    path: str
    day: dt.date
    uri: str
    changed: int


def trade_day(name: str) -> dt.date | None:
    """The day that a capture's file name begins with."""
    if not name.endswith(CAPTURE_SUFFIX) or not re.match("[0-9]{8}", name):
        return None
    try:
        return dt.date(int(name[:4]), int(name[4:6]), int(name[6:8]))
    except ValueError:
        return None


def capture_tree(root: str, wanted) -> list[CaptureFile]:
    """The captures below ``root`` whose day is ``wanted``. Only names and times are looked at."""
    from pyarrow import fs

    filesystem, base = fs.FileSystem.from_uri(root)
    prefix = root[: len(root) - len(base)] if root.endswith(base) else root.split("//")[0] + "//"
    found = []
    for info in filesystem.get_file_info(fs.FileSelector(base, recursive=True)):
        day = trade_day(info.base_name) if info.is_file else None
        if day and wanted(day):
            found.append(CaptureFile(info.path[len(base) :].lstrip("/"), day, prefix + info.path, info.mtime_ns or 0))
    return sorted(found, key=lambda file: file.path)


def read_blocks(file: CaptureFile):
    """Arrow batches of the capture's blocks, with its status row last."""

    def rows():
        scan, block_no = pcapng.scan_capture(lambda: pcapng.file_chunks(file.uri)), 0
        while True:
            try:
                block_type, body = next(scan)
            except StopIteration as stop:
                yield file.path, file.day, block_no, None, None, *stop.value
                return
            yield file.path, file.day, block_no, block_type, body, None, None
            block_no += 1

    return pcapng.block_batches(rows())


class CaptureSource(ds.DataSource):
    """Options: path (a folder's URI), and from_day and to_day, which streams need since no filter reaches them."""

    @classmethod
    def name(cls) -> str:
        return "feed_captures"

    def schema(self) -> str:
        return pcapng.BLOCK_DDL

    def reader(self, schema) -> CaptureReader:
        return CaptureReader(self.options)

    def streamReader(self, schema) -> CaptureStream:
        return CaptureStream(self.options)


class _Days:
    """The folder and days that the options name."""

    def __init__(self, options):
        self.root = options["path"].rstrip("/")
        limits = [(operator.ge, options.get("from_day")), (operator.le, options.get("to_day"))]
        self.rules = [(rule, dt.date.fromisoformat(day)) for rule, day in limits if day]

    def wanted(self, day: dt.date) -> bool:
        return all(rule(day, value) for rule, value in self.rules)


class CaptureReader(_Days, ds.DataSourceReader):
    def pushFilters(self, filters):
        for condition in filters:
            rule = COMPARED.get(type(condition))
            if rule and condition.attribute == ("trade_date",):
                self.rules.append((rule, condition.value))
            else:
                yield condition

    def partitions(self) -> list[CaptureFile]:
        return capture_tree(self.root, self.wanted)

    def read(self, partition: CaptureFile):
        # A table without files still gets one task, without a file.
        return read_blocks(partition) if partition else iter(())


class CaptureStream(_Days, ds.DataSourceStreamReader):
    """New captures by the time of their last change.

    Files must appear whole, with the time at which they do, as a move within
    the folder's file system gives them. They are taken once they are
    ``settle_seconds`` old (2 unless stated), so that none slips in behind.
    """

    def __init__(self, options):
        super().__init__(options)
        self.settle = float(options.get("settle_seconds", 2))

    def initialOffset(self) -> dict:
        return {"changed": "0"}

    def latestOffset(self) -> dict:
        limit = time.time_ns() - int(self.settle * 1e9)
        return {"changed": str(max((f.changed for f in capture_tree(self.root, self.wanted) if f.changed <= limit), default=0))}

    def partitions(self, start: dict, end: dict) -> list[CaptureFile]:
        return [f for f in capture_tree(self.root, self.wanted) if int(start["changed"]) < f.changed <= int(end["changed"])]

    def read(self, partition: CaptureFile):
        # A table without files still gets one task, without a file.
        return read_blocks(partition) if partition else iter(())


def register(spark: SparkSession) -> None:
    """Make the format known to the session, and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(CaptureSource)
