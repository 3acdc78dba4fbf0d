"""Prices over many days: closes adjusted for corporate actions, and how symbols move together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Symbols whose returns are compared with each other in one task.
BLOCK_SYMBOLS = 256
MIN_DAYS = 3


def adjusted_closes(closes: DataFrame, directory: DataFrame, days: DataFrame) -> DataFrame:
    """Official closes in today's terms: trade_date, symbol, close, factor, adjusted_close.

    ``closes`` has trade_date, symbol and official_close, ``directory`` the
    security directory messages, which carry the adjusted close of the day
    before, and ``days`` all trade_dates with messages. A day's factor is that
    adjusted close by the real one, or 1 where either is missing or not above
    0. A close is multiplied by the factors of all later days.
    """
    latest = F.struct("timestamp", "source_file", "block_no", "msg_no")
    stated = directory.groupBy("trade_date", "symbol").agg(F.max_by("adj_poc_price", latest).alias("stated"))
    calendar = days.distinct().withColumn("day_before", F.lag("trade_date").over(Window.orderBy("trade_date")))
    known = closes.where("official_close is not null").select("trade_date", "symbol", F.col("official_close").alias("close"))
    before = known.select(F.col("trade_date").alias("day_before"), "symbol", F.col("close").alias("close_before"))
    factors = stated.join(calendar, "trade_date").join(before, ["day_before", "symbol"]).where("stated > 0 and close_before > 0").select(
        "trade_date", "symbol", (F.col("stated") / F.col("close_before")).alias("factor")
    )
    dated = known.join(factors, ["trade_date", "symbol"], "full").withColumn("factor", F.coalesce("factor", F.lit(1.0)))
    later = Window.partitionBy("symbol").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    adjusted = F.col("close") * F.coalesce(F.product("factor").over(later), F.lit(1.0))
    return dated.select("trade_date", "symbol", "close", "factor", adjusted.alias("adjusted_close")).where("close is not null")


def daily_returns(ohlc: DataFrame) -> DataFrame:
    """The logarithm of each close by the symbol's close before it: trade_date, symbol, change."""
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    priced = ohlc.select("trade_date", "symbol", "close", before.alias("before")).where("close > 0 and before > 0")
    return priced.select("trade_date", "symbol", F.log(F.col("close") / F.col("before")).alias("change"))


def correlated(own: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of one symbol with each row of ``others``. A missing return is NaN."""
    both = ~np.isnan(others) & ~np.isnan(own)
    days = both.sum(axis=1)

    def centred(values):
        held = np.where(both, values, 0.0)
        level = np.where(both, values, np.inf).min(axis=1) == np.where(both, values, -np.inf).max(axis=1)
        return np.where(both, values - (held.sum(axis=1) / np.maximum(days, 1))[:, None], 0.0), level

    (a, a_level), (b, b_level) = centred(np.broadcast_to(own, others.shape)), centred(others)
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    return days, np.where(a_level | b_level, np.nan, found)


def return_correlations(returns: DataFrame, block_symbols: int = BLOCK_SYMBOLS, min_days: int = MIN_DAYS) -> DataFrame:
    """Pearson correlation of each two symbols' returns over the days that both have.

    Result: symbol_a, symbol_b (in binary order), days (at least ``min_days``),
    correlation, NULL where a symbol's returns on them are all equal.

    Symbols are dealt into blocks and each pair of blocks is one task's work, so
    a symbol's returns are sent once for each block and no row is made for a
    pair and day.
    """
    series = returns.groupBy("symbol").agg(F.collect_list("trade_date").alias("dates"), F.collect_list("change").alias("changes"))
    blocks = max(1, -(-returns.select("symbol").distinct().count() // block_symbols))
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks))
    dealt = series.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "symbol", "dates", "changes", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        names = group["symbol"].to_numpy(object)
        dates = sorted({day for days in group["dates"] for day in days})
        place = {day: i for i, day in enumerate(dates)}
        table = np.full((len(group), len(dates)), np.nan)
        for row, (days, changes) in enumerate(zip(group["dates"], group["changes"])):
            table[row, [place[day] for day in days]] = changes
        home = group["block"].to_numpy() == group["low"].to_numpy()
        same = group["low"].iloc[0] == group["high"].iloc[0]
        found = []
        for i in np.flatnonzero(home):
            others = np.arange(i + 1, len(group)) if same else np.flatnonzero(~home)
            days, values = correlated(table[i], table[others])
            found += [(*sorted((names[i], names[j]), key=str.encode), n, v) for j, n, v in zip(others, days.tolist(), values.tolist()) if n >= min_days]
        return pd.DataFrame(found, columns=["symbol_a", "symbol_b", "days", "correlation"])

    pairs = dealt.groupBy("low", "high").applyInPandas(compare, "symbol_a string, symbol_b string, days bigint, correlation double")
    return pairs.withColumn("correlation", F.when(~F.isnan("correlation"), F.col("correlation")))
