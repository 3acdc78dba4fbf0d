"""Ready-to-run jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds ``capture_files``, ``archive_objects``, ``feed_labels`` and
``ledger`` as Parquet (see ``depthfeed.sources.tables``). Jobs that write
(conversion, publishing, backfill) put their output in a fresh folder under
the session's shared checkpoint folder and return what they wrote, read back.
The backfill range defaults to the archive's calendar, BACKFILL_START to
BACKFILL_END.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthfeed.operators import (
    activity,
    book,
    clocks,
    dated,
    markouts,
    messages,
    prices,
    replay,
    sessions,
    trading,
)
from depthfeed.operators import packets as packet_ops
from depthfeed.plans import backfill as bf
from depthfeed.plans import convert, housekeeping, recordings, versions, workspace
from depthfeed.plans import symbol_archive as symbols
from depthfeed.plans.decoding import CaptureDecode
from depthfeed.sources import captures, tables
from depthfeed.streaming import ingest
from depthfeed.streaming import recordings as arriving

BACKFILL_START = "2024-01-01"
BACKFILL_END = "2024-03-31"
#: Dealt captures are decoded in tasks of about so many compressed bytes. A task's Python holds all its captures, up to 64 MB.
DEALT_BYTES = 4 << 20


def _decode(spark: SparkSession, folder: str) -> CaptureDecode:
    return CaptureDecode(tables.capture_files(spark, folder))


def _dealt_decode(spark: SparkSession, folder: str) -> CaptureDecode:
    """``_decode`` for jobs that keep what they decode: captures are dealt over all tasks first, still compressed.

    A table's row group may hold hundreds of captures, which one task would decode alone. The larger the table, the
    more tasks there are, so that what each holds stays the same.
    """
    files = tables.capture_files(spark, folder)
    total = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, total // DEALT_BYTES + 1)
    return CaptureDecode(files.repartition(tasks, "path"))


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return tables.capture_files(spark, folder).select("path", "modification_time", "length")


# Captures, blocks, packets and messages.

def list_captures(spark: SparkSession, folder: str) -> DataFrame:
    return captures.list_captures(_listing(spark, folder))


def scan_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return _decode(spark, folder).blocks.select(
        "path", "block_no", "block_type", "body", "scan_status", "error"
    )


def enhanced_packets(spark: SparkSession, folder: str) -> DataFrame:
    return packet_ops.enhanced_packets(_decode(spark, folder).blocks).select("path", "block_no", "frame")


def simple_packets(spark: SparkSession, folder: str) -> DataFrame:
    return packet_ops.simple_packets(_decode(spark, folder).blocks).select("path", "block_no", "frame")


def capture_packets(spark: SparkSession, folder: str) -> DataFrame:
    return _decode(spark, folder).packets


def filter_feed_packets(spark: SparkSession, folder: str) -> DataFrame:
    return _decode(spark, folder).feed_frames.select(
        "path", "block_no", "message_count", "frame_length"
    )


def explode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return _decode(spark, folder).raw.select(
        "path", "block_no", "msg_no", "type_code", "payload_length", "payload"
    )


def classify_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.classify_messages(_decode(spark, folder).raw).select(
        "path", "block_no", "msg_no", "type_code", "msg_type"
    )


def drop_short_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.valid_messages(_decode(spark, folder).raw).select(
        "path", "block_no", "msg_no", "msg_type", "payload_length"
    )


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return _decode(spark, folder).messages


def _projection(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return _decode(spark, folder).projection(name)

    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} of all captures, one row per message."
    return job


price_level_updates = _projection("price_level_updates")
trades = _projection("trades")
official_prices = _projection("official_prices")
auctions = _projection("auctions")
security_directory = _projection("security_directory")
trading_statuses = _projection("trading_statuses")
operational_halts = _projection("operational_halts")
short_sale_statuses = _projection("short_sale_statuses")
retail_liquidity = _projection("retail_liquidity")
security_events = _projection("security_events")
system_events = _projection("system_events")


def decode_drop_counts(spark: SparkSession, folder: str) -> DataFrame:
    return convert.decode_drop_counts(convert.capture_summary(tables.capture_files(spark, folder)))


def decode_by_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of all types that a table of dated layouts describes, with their fields by name."""
    return dated.decode_by_layout(_decode(spark, folder).raw, dated.layout_table(spark))


# Conversion and publishing.

def convert_captures(spark: SparkSession, folder: str) -> DataFrame:
    run = workspace.run_dir(spark, "convert")
    return convert.convert_captures(
        tables.capture_files(spark, folder), f"{run}/messages", f"{run}/stats"
    )


def capture_stats(spark: SparkSession, folder: str) -> DataFrame:
    stats = convert.decode_statistics(tables.capture_files(spark, folder))
    return convert.capture_stats(stats, _listing(spark, folder))


def publish_days(spark: SparkSession, folder: str) -> DataFrame:
    run = workspace.run_dir(spark, "publish")
    return convert.publish_days(
        tables.capture_files(spark, folder), f"{run}/messages", f"{run}/ledger", f"{run}/stats"
    )


def versioned_days(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every day, one for each date on which captures with messages landed."""
    return versions.publish_landed(tables.capture_files(spark, folder), workspace.run_dir(spark, "versions"))


def symbol_archive(spark: SparkSession, folder: str) -> DataFrame:
    """What a message table made for looking up single symbols holds of each."""
    run = workspace.run_dir(spark, "symbols")
    raw = _decode(spark, folder).kept(f"{run}/frames").raw
    symbols.write_symbol_archive(messages.with_symbol(raw), f"{run}/messages", decode=messages.decode_messages)
    return symbols.symbols_held(symbols.read_symbol_archive(spark, f"{run}/messages"))


def symbol_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, trades and shares per day and symbol, added up from what each published capture brought."""
    root = workspace.run_dir(spark, "totals")
    versions.publish_landed(tables.capture_files(spark, folder), root)
    return versions.symbol_totals(spark, root)


# Long recordings.

def convert_recordings(spark: SparkSession, folder: str) -> DataFrame:
    run = workspace.run_dir(spark, "recordings")
    return recordings.convert_recordings(tables.recording_chunks(spark, folder), f"{run}/messages", f"{run}/work")


def merge_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """The merged message table; the missing ranges are written beside it."""
    return _merge(spark, folder, workspace.run_dir(spark, "merge"))


def missing_sequence_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per session, the unbroken ranges of sequence numbers that all recorders lost."""
    run = workspace.run_dir(spark, "merge")
    _merge(spark, folder, run)
    return spark.read.parquet(f"{run}/missing")


def _merge(spark: SparkSession, folder: str, run: str) -> DataFrame:
    return recordings.merge_recordings(
        tables.recording_chunks(spark, folder), f"{run}/messages", f"{run}/missing", f"{run}/work"
    )


def stream_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """What came of each recording whose chunks arrived as a stream, and how many chunks it still lacks."""
    root = workspace.run_dir(spark, "stream-recordings")
    arriving.stream_recordings(ingest.listing_stream(spark, folder, "recording_chunks"), root, f"{root}/checkpoint").awaitTermination()
    arriving.publish_arrived(spark, root)
    return arriving.recording_results(spark, root)


def recorder_clocks(spark: SparkSession, folder: str) -> DataFrame:
    """The clock error and drift of each recorder against the feed's send times."""
    run = workspace.run_dir(spark, "clocks")
    return clocks.recorder_clocks(clocks.packet_delays(recordings.recording_blocks(tables.recording_chunks(spark, folder), run)))


# Archive housekeeping.

def validate_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored file classified; the quarantine table is written beside it."""
    run = workspace.run_dir(spark, "validate")
    return housekeeping.validate_and_quarantine(
        tables.capture_files(spark, folder), f"{run}/validated", f"{run}/quarantine"
    ).drop("reason")


def late_captures(spark: SparkSession, folder: str) -> DataFrame:
    return housekeeping.late_captures(_listing(spark, folder))


def duplicate_capture_content(spark: SparkSession, folder: str) -> DataFrame:
    workspace.shared_dir(spark)
    return housekeeping.duplicate_capture_content(tables.capture_files(spark, folder))


# Backfill.

def _pending(spark: SparkSession, folder: str) -> DataFrame:
    days = bf.date_range(spark, BACKFILL_START, BACKFILL_END)
    return bf.pending_dates(days, tables.ledger(spark, folder))


def pending_dates(spark: SparkSession, folder: str) -> DataFrame:
    return _pending(spark, folder)


def backlog_summary(spark: SparkSession, folder: str) -> DataFrame:
    return bf.backlog_summary(_pending(spark, folder))


def parse_catalog_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return bf.parse_catalog_metadata(tables.archive_objects(spark, folder))


def feed_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return bf.feed_candidates(
        _pending(spark, folder), tables.feed_labels(spark, folder), tables.archive_objects(spark, folder)
    )


def verify_capture_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return bf.verify_capture_sizes(feed_candidates(spark, folder), _listing(spark, folder)).select(
        "trade_date", "feed_label", "object_name", "path", "length", "size_ok"
    )


def choose_captures(spark: SparkSession, folder: str) -> DataFrame:
    verified = bf.verify_capture_sizes(feed_candidates(spark, folder), _listing(spark, folder))
    return bf.choose_captures(verified)


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return bf.archive_manifest(
        _pending(spark, folder), _listing(spark, folder),
        tables.archive_objects(spark, folder), tables.feed_labels(spark, folder),
    )


def prefer_staged(spark: SparkSession, folder: str) -> DataFrame:
    return _manifest(spark, folder)


def stale_partials(spark: SparkSession, folder: str) -> DataFrame:
    return bf.stale_partials(_listing(spark, folder), _pending(spark, folder))


def day_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    manifest = _manifest(spark, folder)
    selected = bf.manifest_captures(tables.capture_files(spark, folder), manifest)
    return bf.day_outcomes(manifest, convert.decode_statistics(selected))


def backfill(spark: SparkSession, folder: str) -> DataFrame:
    run = workspace.run_dir(spark, "backfill")
    return bf.backfill(
        spark, BACKFILL_START, BACKFILL_END,
        files=tables.capture_files(spark, folder),
        catalog=tables.archive_objects(spark, folder),
        labels=tables.feed_labels(spark, folder),
        earlier_ledger=tables.ledger(spark, folder),
        data_root=f"{run}/messages",
        ledger_path=f"{run}/ledger",
        work_path=f"{run}/work",
    )


def sync_message_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One message table fed by the landing stream and the backfill.

    Each writes under an origin of its own, so either can run first, or again.
    Returns what is published: source_file, trade_date, origin, row_count.
    """
    run = workspace.run_dir(spark, "sync")
    ingest.ingest_stream(
        _stream_source(spark, folder), f"{run}/messages", f"{run}/stream-ledger", f"{run}/work", f"{run}/checkpoint"
    ).awaitTermination()
    bf.backfill(
        spark, BACKFILL_START, BACKFILL_END,
        files=tables.capture_files(spark, folder),
        catalog=tables.archive_objects(spark, folder),
        labels=tables.feed_labels(spark, folder),
        earlier_ledger=tables.ledger(spark, folder),
        data_root=f"{run}/messages",
        ledger_path=f"{run}/ledger",
        work_path=f"{run}/work",
    )
    origin = F.when(F.col("origin") == convert.ARCHIVE, "backfill").otherwise("landing")
    published = convert.read_published(spark, f"{run}/messages")
    return published.groupBy("source_file", "trade_date", origin.alias("origin")).agg(F.count("*").alias("row_count"))


def published_days(spark: SparkSession, folder: str) -> DataFrame:
    return bf.published_days(tables.ledger(spark, folder))


def deletable_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return bf.deletable_inputs(
        _listing(spark, folder), tables.ledger(spark, folder), _pending(spark, folder)
    )


# Trades.

def daily_trade_volume(spark: SparkSession, folder: str) -> DataFrame:
    return trading.daily_trade_volume(_decode(spark, folder).trades)


def daily_vwap(spark: SparkSession, folder: str) -> DataFrame:
    return trading.daily_vwap(_decode(spark, folder).trades)


def daily_ohlc(spark: SparkSession, folder: str) -> DataFrame:
    return trading.daily_ohlc(_decode(spark, folder).trades)


def minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    return trading.minute_bars(_decode(spark, folder).trades)


def top_symbols_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    return trading.top_symbols_by_volume(daily_trade_volume(spark, folder))


def trade_breaks_matched(spark: SparkSession, folder: str) -> DataFrame:
    return trading.trade_breaks_matched(_decode(spark, folder).trades)


def net_trades_after_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return trading.net_trades_after_breaks(_decode(spark, folder).trades)


def trade_size_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return trading.trade_size_quantiles_approx(_decode(spark, folder).trades)


# Prices over many days.

def adjusted_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Official closes, adjusted for splits and other corporate actions."""
    decode = _decode(spark, folder).kept(f"{workspace.run_dir(spark, 'closes')}/frames")
    closes = sessions.closing_auction_vs_official(messages.closing_events(decode.raw))
    return prices.adjusted_closes(closes, decode.projection("security_directory"), messages.valid_messages(decode.raw).select("trade_date"))


def return_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """How closely the daily returns of every two symbols move together."""
    workspace.shared_dir(spark)
    return prices.return_correlations(prices.daily_returns(daily_ohlc(spark, folder)).checkpoint())


# Message activity.

def message_mix(spark: SparkSession, folder: str) -> DataFrame:
    return activity.message_mix(_decode(spark, folder).messages)


def peak_message_rate(spark: SparkSession, folder: str) -> DataFrame:
    return activity.peak_message_rate(_decode(spark, folder).messages)


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return activity.symbol_coverage(_decode(spark, folder).messages)


def distinct_symbols_approx(spark: SparkSession, folder: str) -> DataFrame:
    return activity.distinct_symbols_approx(_decode(spark, folder).messages)


def heavy_hitter_symbols_approx(spark: SparkSession, folder: str) -> DataFrame:
    return activity.heavy_hitter_symbols_approx(_decode(spark, folder).messages)


def hot_symbol_daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    return activity.hot_symbol_daily_profile(_decode(spark, folder).messages)


def out_of_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    return activity.out_of_order_messages(_decode(spark, folder).messages)


def sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return activity.sequence_gaps(_decode(spark, folder).feed_frames)


def send_to_event_latency(spark: SparkSession, folder: str) -> DataFrame:
    return activity.send_to_event_latency(_decode(spark, folder).feed_frames)


def duplicate_packets(spark: SparkSession, folder: str) -> DataFrame:
    return activity.duplicate_packets(_decode(spark, folder).blocks)


def overlapping_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of captures that hold the same packets although their files differ."""
    return activity.overlapping_captures(_decode(spark, folder).feed_frames)


# Books.

def book_levels_eod(spark: SparkSession, folder: str) -> DataFrame:
    return book.book_levels_eod(_decode(spark, folder).depth_updates)


def top_of_book_eod(spark: SparkSession, folder: str) -> DataFrame:
    return book.top_of_book_eod(book_levels_eod(spark, folder))


def order_book_replay(spark: SparkSession, folder: str) -> DataFrame:
    return book.order_book_replay(_decode(spark, folder).depth_updates)


def _quotes(spark: SparkSession, folder: str, *kinds: int, breaks: bool = True) -> DataFrame:
    events = messages.book_events(_dealt_decode(spark, folder).raw)
    return book.best_quotes(events if breaks else events.where("is_trade_break is not true"), kinds)


def quote_spread_stats(spark: SparkSession, folder: str) -> DataFrame:
    return book.quote_spread_stats(messages.book_events(_dealt_decode(spark, folder).raw))


def trades_asof_top_of_book(spark: SparkSession, folder: str) -> DataFrame:
    return book.trades_asof_top_of_book(_quotes(spark, folder, replay.TRADE))


def order_flow_panel(spark: SparkSession, folder: str) -> DataFrame:
    return book.order_flow_panel(_quotes(spark, folder, replay.DEPTH_UPDATE, replay.TRADE, breaks=False))


def trade_markouts(spark: SparkSession, folder: str) -> DataFrame:
    workspace.shared_dir(spark)
    return markouts.trade_markouts(_dealt_decode(spark, folder).messages)


# Status, auctions and session events.

def halt_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.halt_intervals(_decode(spark, folder).projection("trading_statuses"))


def trades_during_halts(spark: SparkSession, folder: str) -> DataFrame:
    """Trade reports stamped while their symbol was halted, whichever capture recorded the halt."""
    decode = _decode(spark, folder).kept_messages("trading_status", "trade_report")
    halts = sessions.halt_intervals(decode.projection("trading_statuses"))
    return sessions.trades_during_halts(decode.trades, halts.withColumn("trade_date", captures.name_date(F.col("source_file"))))


def auction_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.auction_summary(_decode(spark, folder).projection("auctions"))


def closing_auction_vs_official(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.closing_auction_vs_official(messages.closing_events(_decode(spark, folder).raw))


def security_master_latest(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.security_master_latest(_decode(spark, folder).projection("security_directory"))


def short_sale_restricted(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.short_sale_restricted(_decode(spark, folder).projection("short_sale_statuses"))


def retail_interest_share(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.retail_interest_share(_decode(spark, folder).projection("retail_liquidity"))


def session_milestones(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_milestones(_decode(spark, folder).projection("system_events"))


# Streams over the landing zone. Each runs until the files present are done.

def _stream_source(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.listing_stream(spark, folder)


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = workspace.run_dir(spark, "ingest")
    query = ingest.ingest_stream(
        _stream_source(spark, folder), f"{run}/messages", f"{run}/ledger", f"{run}/work",
        f"{run}/checkpoint",
    )
    query.awaitTermination()
    return ingest.ingested_captures(spark, f"{run}/ledger")


def stream_trade_volume(spark: SparkSession, folder: str) -> DataFrame:
    run = workspace.run_dir(spark, "trade-volume")
    query = ingest.stream_trade_volume(_stream_source(spark, folder), f"{run}/out", f"{run}/checkpoint")
    query.awaitTermination()
    return ingest.latest_trade_volume(spark, f"{run}/out")


def stream_halt_alerts(spark: SparkSession, folder: str) -> DataFrame:
    run = workspace.run_dir(spark, "halt-alerts")
    query = ingest.stream_halt_alerts(_stream_source(spark, folder), f"{run}/out", f"{run}/checkpoint")
    query.awaitTermination()
    return ingest.halt_alerts(spark, f"{run}/out")


def stream_capture_stats(spark: SparkSession, folder: str) -> DataFrame:
    run = workspace.run_dir(spark, "capture-stats")
    query = ingest.stream_capture_stats(_stream_source(spark, folder), f"{run}/out", f"{run}/checkpoint")
    query.awaitTermination()
    return ingest.daily_capture_stats(spark, f"{run}/out")


__all__ = [name for name in dir() if not name.startswith("_") and name not in (
    "annotations", "DataFrame", "SparkSession", "F", "activity", "book", "messages", "sessions",
    "trading", "packet_ops", "bf", "convert", "housekeeping", "workspace", "CaptureDecode",
    "captures", "tables", "ingest", "BACKFILL_START", "BACKFILL_END",
)]
