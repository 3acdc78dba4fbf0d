"""The message table laid out for looking up single symbols.

Within each day, messages lie in the order of their symbols. A day's rows are
cut into a few files of similar size, also where one symbol has a large part
of them, and each file into small row groups. Their statistics tell a reader
which few of them hold a symbol, and a Bloom filter spares it those whose
range holds the symbol only by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthfeed.functions.layouts import MESSAGE_SCHEMA
from depthfeed.plans import convert
from depthfeed.plans.ledger import read_output

ROW_GROUP_ROWS = 50_000
#: Messages of a file, about; a day with fewer has one or two files. One task sorts a file's messages in memory.
FILE_ROWS = 2_000_000


def in_symbol_order(messages: DataFrame, file_rows: int = FILE_ROWS) -> DataFrame:
    """``messages`` in partitions of about ``file_rows``, each in the order of days and symbols.

    They are rows of the message table, or those of ``messages.with_symbol``, which take less than half the memory.
    """
    files = max(1, -(-messages.count() // file_rows))
    order = ["trade_date", "symbol", "source_file" if "source_file" in messages.columns else "path", "block_no", "msg_no"]
    # All of the order counts for the cut, so that a symbol with very many messages is spread as well.
    return messages.repartitionByRange(files, *order).sortWithinPartitions(*order)


def write_symbol_archive(
    messages: DataFrame, root: str, file_rows: int = FILE_ROWS, decode: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Replace the table at ``root`` with ``messages``, which are read three times: keep what they are decoded from.

    With ``decode``, messages come undecoded, as ``messages.with_symbol`` gives them, and are decoded once they are sorted.
    """
    dealt = in_symbol_order(messages, file_rows)
    (
        convert.message_writer(decode(dealt) if decode else dealt, "static").option("parquet.block.row.count.limit", str(ROW_GROUP_ROWS))
        .option("parquet.bloom.filter.enabled#symbol", "true").option("parquet.bloom.filter.expected.ndv#symbol", "10000")
        .partitionBy("trade_date").parquet(root)
    )


def read_symbol_archive(spark: SparkSession, root: str) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MESSAGE_SCHEMA.fields)
    return read_output(spark, root, schema)


def symbol_history(spark: SparkSession, root: str, symbol: str) -> DataFrame:
    """All messages of one symbol, over all days."""
    return read_symbol_archive(spark, root).where(F.col("symbol") == symbol)


def symbols_held(archive: DataFrame) -> DataFrame:
    """Per symbol: messages, days, first_timestamp and last_timestamp."""
    return archive.groupBy("symbol").agg(
        F.count("*").alias("messages"), F.countDistinct("trade_date").alias("days"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
    )
