"""Security status, auctions and session events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from depthfeed.functions.layouts import ENUMS
from depthfeed.operators import ordered

#: Trades and halts are joined within so many nanoseconds: five minutes.
HALT_BUCKET_NS = 300_000_000_000

MILESTONES = list(ENUMS["system_event"][0].values())


def _latest_key():
    return F.struct("timestamp", "source_file", "block_no", "msg_no")


def halt_intervals(statuses: DataFrame) -> DataFrame:
    """Halted intervals per (source_file, symbol) from trading status messages.

    An interval starts at a 'halted' row whose previous row for the symbol is
    not 'halted', and ends at the next row that is not 'halted' (end_ts and
    resumed_to are NULL while the halt is still open at the end of the capture).
    A symbol has few status messages in a capture, so a window holds them all.
    """
    arrival = Window.partitionBy("source_file", "symbol").orderBy("block_no", "msg_no")
    halted = F.col("trading_status") == "halted"
    follows_halt = F.coalesce(F.lag("trading_status").over(arrival) == "halted", F.lit(False))
    # From the end backwards, so that the frame grows by a row at a time.
    backwards = Window.partitionBy("source_file", "symbol").orderBy(F.desc("block_no"), F.desc("msg_no"))
    later = backwards.rowsBetween(Window.unboundedPreceding, -1)
    resumed = F.last(F.when(~halted, F.struct("timestamp", "trading_status")), ignorenulls=True).over(later)
    marked = statuses.withColumns({"starts": halted & ~follows_halt, "resumed": resumed})
    return marked.where("starts").select(
        "source_file", "symbol",
        F.col("timestamp").alias("start_ts"),
        F.col("resumed.timestamp").alias("end_ts"),
        "reason",
        F.col("resumed.trading_status").alias("resumed_to"),
    )


def trades_during_halts(trades: DataFrame, halts: DataFrame, bucket_ns: int = HALT_BUCKET_NS) -> DataFrame:
    """Trade reports stamped while their symbol was halted, with all halts that cover them.

    ``trades`` are those of ``messages.trades``, ``halts`` those of
    ``halt_intervals`` with their trade_date. A halt covers the times from
    start_ts up to but not including end_ts, or without end if that is NULL,
    in all captures of its trade_date. Result: the trade's columns, halts (how
    many cover it), halted_since (their first start) and halted_until (their
    last end, NULL if one has none).

    Trades and halts meet in buckets of time. A halt goes to the buckets in
    which its symbol has trades, so a very long one costs no more than they do.
    """
    reports = trades.where("not is_trade_break").withColumn("bucket", ordered.floor_div("timestamp", bucket_ns))
    spans = halts.where("end_ts is null or end_ts > start_ts").groupBy("trade_date", "symbol", "start_ts", "end_ts").agg(F.count("*").alias("n"))
    spans = spans.withColumns({"from": ordered.floor_div("start_ts", bucket_ns), "to": ordered.floor_div("end_ts", bucket_ns)})
    busy = reports.select("trade_date", "symbol", "bucket").distinct()
    placed = spans.join(busy, ["trade_date", "symbol"]).where("bucket >= from and (to is null or bucket <= to)")
    columns = ["trade_date", "source_file", "block_no", "msg_no", "symbol", "timestamp", "price", "size"]
    covered = reports.join(placed, ["trade_date", "symbol", "bucket"]).where("timestamp >= start_ts and (end_ts is null or timestamp < end_ts)")
    return covered.groupBy(*columns).agg(
        F.sum("n").alias("halts"), F.min("start_ts").alias("halted_since"),
        F.when(F.count("end_ts") == F.count("*"), F.max("end_ts")).alias("halted_until"),
    )


def auction_summary(auctions: DataFrame) -> DataFrame:
    """Per (trade_date, symbol, auction_type): messages, max paired shares, last indicative price."""
    return auctions.groupBy("trade_date", "symbol", "auction_type").agg(
        F.count("*").alias("messages"),
        F.max("paired_shares").alias("max_paired_shares"),
        F.max_by("indicative_clearing_price", _latest_key()).alias("last_indicative_price"),
    )


def closing_auction_vs_official(closing: DataFrame) -> DataFrame:
    """Per (trade_date, symbol): the latest official closing price against the last
    closing auction indication, and their difference.

    ``closing`` holds official price and auction messages together (msg_type,
    timestamp, lineage, symbol, price_type, price, auction_type,
    indicative_clearing_price), so one aggregation answers both sides.
    """
    official = (F.col("msg_type") == "official_price") & (F.col("price_type") == "closing")
    auction = (F.col("msg_type") == "auction_information") & (F.col("auction_type") == "closing")
    key = _latest_key()
    agg = closing.where(official | auction).groupBy("trade_date", "symbol").agg(
        F.max_by(F.when(official, F.col("price")), F.when(official, key)).alias("official_close"),
        F.max_by(F.when(auction, F.col("indicative_clearing_price")), F.when(auction, key))
        .alias("auction_price"),
    )
    return agg.select(
        "trade_date", "symbol", "official_close", "auction_price",
        (F.col("official_close") - F.col("auction_price")).alias("diff"),
    )


def security_master_latest(directory: DataFrame) -> DataFrame:
    """Per symbol, the latest security directory entry across all captures."""
    key = F.struct("timestamp", "trade_date", "source_file", "block_no", "msg_no")
    latest = F.max_by(
        F.struct("flags", "round_lot_size", "adj_poc_price", "luld_tier", "timestamp"), key
    )
    return directory.groupBy("symbol").agg(latest.alias("r")).select(
        "symbol", "r.flags", "r.round_lot_size", "r.adj_poc_price", "r.luld_tier",
        F.col("r.timestamp").alias("as_of"),
    )


def short_sale_restricted(statuses: DataFrame) -> DataFrame:
    """Per (trade_date, symbol) with a price test in effect: first_ts, messages, activated."""
    return statuses.where(F.col("short_sale_status") == 1).groupBy("trade_date", "symbol").agg(
        F.min("timestamp").alias("first_ts"),
        F.count("*").alias("messages"),
        F.count(F.when(F.col("short_sale_detail") == "activated", 1)).alias("activated"),
    )


def retail_interest_share(retail: DataFrame) -> DataFrame:
    """Per (trade_date, retail_indicator): messages and their share of the day's retail messages."""
    counts = retail.groupBy("trade_date", "retail_indicator").agg(F.count("*").alias("messages"))
    day = Window.partitionBy("trade_date")
    return counts.select(
        "trade_date", "retail_indicator", "messages",
        (F.col("messages") / F.sum("messages").over(day)).alias("share"),
    )


def session_milestones(system_events: DataFrame) -> DataFrame:
    """Per capture, when each of the six session milestones first occurred, and whether all did."""
    firsts = [
        F.min(F.when(F.col("system_event") == m, F.col("timestamp"))).alias(m) for m in MILESTONES
    ]
    agg = system_events.groupBy("source_file").agg(F.min("trade_date").alias("trade_date"), *firsts)
    complete = F.lit(True)
    for m in MILESTONES:
        complete = complete & F.col(m).isNotNull()
    return agg.select("source_file", "trade_date", *MILESTONES, complete.alias("complete"))
