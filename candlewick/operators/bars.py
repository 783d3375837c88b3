"""Bars: build them from trades, roll them up, pick the newest, restrict them.

All builders are hash aggregations keyed by (symbol, interval start). A hot
symbol does not concentrate work, because each of its intervals is a group
of its own and partial aggregation combines trades before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.clock import bucket_start, in_regular_session, local_date

TRADE_ORDER = ["ts", "seq", "trade_id"]


def ohlcv(price: str = "price", size: str = "size",
          order: list[str] | None = None) -> list:
    """Aggregations turning trades into one bar: first, max, min, last, sum, count."""
    key = F.struct(*(order or TRADE_ORDER))
    return [F.min_by(price, key).alias("open"),
            F.max(price).alias("high"),
            F.min(price).alias("low"),
            F.max_by(price, key).alias("close"),
            F.sum(F.coalesce(F.col(size), F.lit(0))).cast("bigint").alias("volume"),
            F.count(F.lit(1)).alias("n_trades")]


def ticks_to_bars(ticks: DataFrame, interval: str = "1 minute",
                  order: list[str] | None = None) -> DataFrame:
    """OHLCV bars per symbol and epoch-aligned ``interval`` with trades.

    open/close are the prices of the first/last trade by ``order``
    (ts, seq, trade_id by default); zero-size trades count.
    """
    return (ticks
            .groupBy("symbol", bucket_start(F.col("ts"), interval).alias("ts"))
            .agg(*ohlcv(order=order)))


def resample_bars(bars: DataFrame, interval: str) -> DataFrame:
    """Roll bars up to a coarser epoch-aligned interval.

    open of the earliest bar, close of the latest, max high, min low (nulls
    ignored), volume summed with nulls as 0, and the number of bars.
    """
    return (bars
            .groupBy("symbol", bucket_start(F.col("ts"), interval).alias("bucket"))
            .agg(F.min_by("open", "ts").alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", "ts").alias("close"),
                 F.sum(F.coalesce("volume", F.lit(0))).cast("bigint").alias("volume"),
                 F.count(F.lit(1)).alias("n_bars"))
            .withColumnRenamed("bucket", "ts"))


def regular_hours(ticks: DataFrame, tz: str = "America/New_York") -> DataFrame:
    """Trades made in the regular session: weekdays 09:30 to 16:00 local time."""
    return ticks.where(in_regular_session(F.col("ts"), tz))


def session_bars(ticks: DataFrame, tz: str = "America/New_York") -> DataFrame:
    """Daily bars per symbol from regular-session trades, by local trading date."""
    return (regular_hours(ticks, tz)
            .groupBy("symbol", local_date(F.col("ts"), tz).alias("session_date"))
            .agg(*ohlcv()))


def latest_bar(bars: DataFrame) -> DataFrame:
    """The newest bar of every symbol by bar time (a partial + final aggregate)."""
    rest = [c for c in bars.columns if c not in ("symbol", "ts")]
    return (bars.groupBy("symbol")
            .agg(F.max_by(F.struct("ts", *rest), "ts").alias("_bar"))
            .select("symbol", "_bar.*"))


def latest_bars(bars: DataFrame, n: int) -> DataFrame:
    """The newest ``n`` bars of every symbol, numbered ``rn`` from 1 = newest.

    One pass over ``bars``: each task keeps the newest ``n`` of every symbol it
    holds before rows are exchanged, so a symbol's history never meets in one
    task. Spark does so for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``
    (1,000 by default); raise that setting together with ``n``.
    """
    by_newest = Window.partitionBy("symbol").orderBy(F.desc("ts"))
    return (bars.withColumn("rn", F.row_number().over(by_newest))
            .where(F.col("rn") <= n))


def normalise_symbol(symbol):
    """A symbol as typed by a user: trimmed of all white space and upper-cased."""
    return F.upper(F.regexp_replace(symbol, r"^\s+|\s+$", ""))


def watchlist_entries(watchlists: DataFrame) -> DataFrame:
    """Distinct (watchlist_id, symbol) with symbols trimmed and upper-cased."""
    return (watchlists
            .select("watchlist_id", normalise_symbol(F.col("symbol")).alias("symbol"))
            .distinct())


def restrict_to_watchlists(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Bars whose symbol is on any watchlist; each bar once.

    A left-semi join: the bars are never multiplied by the number of lists
    naming a symbol. The planner broadcasts the list side when its measured
    size is under the broadcast threshold and shuffles both sides otherwise.
    """
    symbols = watchlist_entries(watchlists).select("symbol").distinct()
    return bars.join(symbols, "symbol", "left_semi")
