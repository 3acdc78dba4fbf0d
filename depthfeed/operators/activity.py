"""Message-level activity: mix, rates, symbol coverage, duplicates and ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from depthfeed.functions import binary
from depthfeed.functions.layouts import FRAME_SEND_TIME_OFFSET, FRAME_SEQUENCE_OFFSET
from depthfeed.operators import messages as decoding
from depthfeed.operators import ordered, packets
from depthfeed.operators.trading import minute_start

NS_PER_SECOND = 1_000_000_000
#: Where a message's payload has its timestamp, whatever its type.
MESSAGE_TIMESTAMP_OFFSET = 1


def message_mix(messages: DataFrame) -> DataFrame:
    """Per (trade_date, msg_type): messages and distinct symbols ('' included)."""
    return messages.groupBy("trade_date", "msg_type").agg(
        F.count("*").alias("messages"),
        F.countDistinct("symbol").alias("symbols"),
    )


def peak_message_rate(messages: DataFrame) -> DataFrame:
    """Per day, the busiest whole second (ties: earliest), its count and the day total."""
    second = ordered.floor_div("timestamp", NS_PER_SECOND)
    per_second = (
        messages.select("trade_date", second.alias("second"))
        .groupBy("trade_date", "second")
        .agg(F.count("*").alias("n"))
    )
    best = F.min_by(F.struct("second", "n"), F.struct((-F.col("n")).alias("neg"), F.col("second")))
    return per_second.groupBy("trade_date").agg(
        best.alias("best"), F.sum("n").cast("bigint").alias("messages")
    ).select(
        "trade_date", F.col("best.second").alias("second"),
        F.col("best.n").alias("peak_messages"), "messages",
    )


def _symbol_messages(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("msg_type") != "system_event")


def symbol_coverage(messages: DataFrame) -> DataFrame:
    """Per day: captures, distinct symbols, blank symbols, and symbols with odd characters.

    System events carry no symbol and are left out. A symbol is odd when it is
    not blank and has a character other than A-Z, '.' and '+'.
    """
    sym = F.col("symbol")
    blank, odd = sym == "", (sym != "") & sym.rlike("[^A-Z.+]")
    # The many messages of a symbol shrink to one row first; the sets then hold names only.
    per_symbol = _symbol_messages(messages).groupBy("trade_date", "source_file", "symbol").agg(F.count("*").alias("n"))
    count = lambda rule: F.coalesce(F.sum(F.when(rule, F.col("n"))), F.lit(0)).cast("bigint")
    return per_symbol.groupBy("trade_date").agg(
        F.size(F.collect_set("source_file")).cast("bigint").alias("captures"),
        F.size(F.collect_set("symbol")).cast("bigint").alias("symbols"),
        count(blank).alias("blank_symbols"), count(odd).alias("odd_symbols"),
    )


def distinct_symbols_approx(messages: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per (trade_date, msg_type), an HLL estimate of the distinct symbols.

    The sketch is mergeable, so each task sends one small sketch per group.
    Symbols are prefixed before hashing so that '' counts as a value. With
    lg_k = 14 the relative standard error is under 1%, and small counts are
    kept exactly in the sketch's list mode.
    """
    tagged = F.concat(F.lit("#"), F.col("symbol"))
    return messages.groupBy("trade_date", "msg_type").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg(tagged, lg_k))).cast("bigint").alias("symbols")
    )


def heavy_hitter_symbols_approx(messages: DataFrame, share: float = 0.015) -> DataFrame:
    """Per day, symbols whose share of the day's symbol messages exceeds ``share``.

    Per-symbol counts combine map-side, so a hot symbol costs one partial row
    per task; the day total is a window over one row per symbol. Counts are exact, which is
    within any error bound asked of an estimate. The default threshold sits
    between the 1% a symbol must exceed to possibly appear and the 2% that
    guarantees it does.
    """
    counts = _symbol_messages(messages).groupBy("trade_date", "symbol").agg(
        F.count("*").alias("messages")
    )
    day = Window.partitionBy("trade_date")
    return (
        counts.withColumn("n", F.sum("messages").over(day))
        .where(F.col("messages") > F.lit(share) * F.col("n"))
        .select("trade_date", "symbol", "messages")
    )


def hot_symbol_daily_profile(messages: DataFrame) -> DataFrame:
    """Per day, the symbol with the most messages (ties: smallest symbol) and its share.

    Also its trades and shares from non-break trade reports.
    """
    is_report = F.col("msg_type") == "trade_report"
    per_symbol = _symbol_messages(messages).groupBy("trade_date", "symbol").agg(
        F.count("*").alias("messages"),
        F.count(F.when(is_report, 1)).alias("trades"),
        F.coalesce(F.sum(F.when(is_report, F.col("size"))), F.lit(0)).cast("bigint").alias("shares"),
    )
    w = Window.partitionBy("trade_date").orderBy(F.col("messages").desc(), F.col("symbol"))
    day = Window.partitionBy("trade_date")
    ranked = per_symbol.select(
        "*",
        F.row_number().over(w).alias("rank"),
        F.sum("messages").over(day).alias("day_messages"),
    )
    return ranked.where(F.col("rank") == 1).select(
        "trade_date", "symbol", "messages",
        (F.col("messages") / F.col("day_messages")).alias("message_share"),
        "trades", "shares",
    )


def out_of_order_messages(messages: DataFrame, chunk_blocks: int = ordered.CHUNK_BLOCKS) -> DataFrame:
    """Messages whose timestamp is below the largest earlier timestamp of the capture.

    lag_ns is that largest earlier timestamp minus the message's own, NULL where a BIGINT can't hold it.
    """
    base = messages.select("source_file", "block_no", "msg_no", "msg_type", "timestamp")
    with_max = ordered.max_before(base, ["source_file"], "timestamp", "earlier_max", chunk_blocks)
    return with_max.where(F.col("timestamp") < F.col("earlier_max")).select(
        "source_file", "block_no", "msg_no", "msg_type",
        F.try_subtract("earlier_max", "timestamp").alias("lag_ns"),
    )


def duplicate_packets(blocks: DataFrame) -> DataFrame:
    """Per non-failed capture: kept frames, and those repeating an earlier frame exactly.

    Kept frames are grouped by capture and content digest (MD5, a 64-bit hash
    and the length); a group of c copies holds c - 1 repeats. Copies in other
    files are not compared. One pass over the blocks: the status rows ride
    along as their own group, so the captures are scanned once.
    """
    frame = packets.block_frame(F.col("block_type"), F.col("body"))
    rows = blocks.select("path", "scan_status", frame.alias("frame"))
    kept = F.col("frame").isNotNull() & packets.is_feed_frame(F.col("frame"))
    keyed = rows.select(
        "path",
        "scan_status",
        kept.alias("kept"),
        F.when(kept, F.length("frame")).alias("frame_length"),
        F.when(kept, F.md5("frame")).alias("md5"),
        F.when(kept, F.xxhash64("frame")).alias("xx"),
    ).where(F.col("kept") | F.col("scan_status").isNotNull())
    groups = keyed.groupBy("path", "frame_length", "md5", "xx").agg(
        F.count(F.when(F.col("kept"), 1)).alias("c"),
        F.max("scan_status").alias("scan_status"),
    )
    per_file = groups.groupBy("path").agg(
        F.sum("c").cast("bigint").alias("frames"),
        F.sum(F.greatest(F.col("c") - 1, F.lit(0))).cast("bigint").alias("duplicate_frames"),
        F.max("scan_status").alias("scan_status"),
    )
    return per_file.where(F.col("scan_status") != "failed").select(
        "path", "frames", "duplicate_frames"
    )


def overlapping_captures(feed_frames: DataFrame) -> DataFrame:
    """Pairs of captures that hold the same packets, however their files differ.

    Result: path_a and path_b (in binary order), packets_a and packets_b
    (distinct ones), common_packets, share (of the smaller capture's packets).

    Packets are told apart by their MD5, a 64-bit hash and their length. What
    is paired up are not packets but groups of captures: all packets that the
    same captures hold count as one row before any pair is made.
    """
    frame = F.col("frame")
    held = feed_frames.select("path", F.md5(frame).alias("md5"), F.xxhash64(frame).alias("xx"), "frame_length").distinct()
    groups = held.groupBy("md5", "xx", "frame_length").agg(F.sort_array(F.collect_list("path")).alias("paths"))
    groups = groups.groupBy("paths").agg(F.count("*").alias("n"))
    totals = groups.select(F.explode("paths").alias("path"), "n").groupBy("path").agg(F.sum("n").alias("packets"))
    pairs = groups.where("size(paths) > 1").select("n", "paths", F.posexplode("paths").alias("at", "path_a"))
    pairs = pairs.select("n", "path_a", F.explode(F.slice("paths", F.col("at") + 2, F.size("paths"))).alias("path_b"))
    common = pairs.groupBy("path_a", "path_b").agg(F.sum("n").alias("common_packets"))
    named = lambda side: totals.select(F.col("path").alias(f"path_{side}"), F.col("packets").alias(f"packets_{side}"))
    return common.join(named("a"), "path_a").join(named("b"), "path_b").select(
        "path_a", "path_b", "packets_a", "packets_b", "common_packets",
        (F.col("common_packets") / F.least("packets_a", "packets_b")).alias("share"),
    )


def sequence_gaps(feed_frames: DataFrame, chunk_blocks: int = ordered.CHUNK_BLOCKS) -> DataFrame:
    """Feed frames whose first sequence number breaks the capture's run.

    Each frame's transport header names the sequence number of its first
    message, so it ends at that number plus its message count. Per capture in
    arrival order, expected_seq is the highest end of all earlier frames. A
    frame starting above it is a 'gap' (missing = the messages skipped); one
    starting below it is a 'repeat' (a retransmission or a reset). The run
    then continues from the highest end, so a retransmitted frame is reported
    once. The first frame of a capture has nothing to follow.
    Columns: path, block_no, first_seq, expected_seq, kind, missing.
    """
    first_seq = binary.i64_at(F.col("frame"), FRAME_SEQUENCE_OFFSET)
    frames = feed_frames.select(
        "path", "block_no", F.lit(0).alias("msg_no"),
        first_seq.alias("first_seq"),
        F.try_add(first_seq, F.col("message_count").cast("bigint")).alias("end_seq"),
    )
    with_expected = ordered.max_before(frames, ["path"], "end_seq", "expected_seq", chunk_blocks)
    kind = (
        F.when(F.col("first_seq") > F.col("expected_seq"), F.lit("gap"))
        .when(F.col("first_seq") < F.col("expected_seq"), F.lit("repeat"))
    )
    return (
        with_expected.where(
            F.col("expected_seq").isNotNull() & (F.col("first_seq") != F.col("expected_seq"))
        )
        .select(
            "path", "block_no", "first_seq", "expected_seq", kind.alias("kind"),
            F.when(kind == "gap", F.try_subtract(F.col("first_seq"), F.col("expected_seq")))
            .alias("missing"),
        )
    )


def send_to_event_latency(feed_frames: DataFrame) -> DataFrame:
    """Per capture and minute of sending, how long after its timestamp each message was sent.

    Columns: source_file, minute_start, messages, min_ns, p50_ns, p99_ns,
    max_ns, mean_ns. Percentiles are values that occur: the smallest that at
    least so many messages do not exceed. Messages stamped after their packet
    was sent count with a negative latency.
    """
    sent = feed_frames.withColumn("send_time", binary.i64_at(F.col("frame"), FRAME_SEND_TIME_OFFSET))
    valid = decoding.valid_messages(decoding.explode_messages(sent, "send_time"))
    latencies = valid.select(
        F.col("path").alias("source_file"),
        minute_start(F.col("send_time")).alias("minute_start"),
        F.try_subtract("send_time", binary.i64_at(F.col("payload"), MESSAGE_TIMESTAMP_OFFSET)).alias("ns"),
    )
    # Equal latencies are counted first, so a busy minute is shared out before it is put in order.
    counts = latencies.groupBy("source_file", "minute_start", "ns").agg(F.count("*").alias("n"))
    minute = Window.partitionBy("source_file", "minute_start")
    ranked = counts.withColumns({"upto": F.sum("n").over(minute.orderBy("ns")), "of": F.sum("n").over(minute)})
    reached = lambda percent: F.min(F.when(F.col("upto") * 100 >= F.col("of") * percent, F.col("ns")))
    return ranked.groupBy("source_file", "minute_start").agg(
        F.sum("n").alias("messages"), F.min("ns").alias("min_ns"),
        reached(50).alias("p50_ns"), reached(99).alias("p99_ns"),
        F.max("ns").alias("max_ns"),
        (F.sum(F.col("ns").cast("double") * F.col("n")) / F.sum("n")).alias("mean_ns"),
    )
