"""Jobs straight from trade prints (``ticks``).

Trades are cleaned first: prints without price or size are dropped and each
trade_id keeps its earliest delivery. Bars are then built per whole UTC
minute, so a trade feed can stand in for the vendor's bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.clock import local_date
from candlewick.operators import bars as B
from candlewick.operators import leaders as L
from candlewick.operators import rsi as R
from candlewick.operators import windows as W
from candlewick.operators.clean import BAR_INPUT_FIELDS, dedupe_ticks
from candlewick.session import use_utc
from candlewick.sources import tables


def load_trades(spark: SparkSession, folder: str,
                fields: list[str] | None = BAR_INPUT_FIELDS) -> DataFrame:
    """Clean trades from ``<folder>/ticks.parquet``, one row per trade_id.

    By default only the columns bars are built from are kept, so the scan
    and the shuffle carry nothing else; ``fields=None`` keeps every column.
    """
    use_utc(spark)
    return dedupe_ticks(tables.ticks(spark, folder), fields)


def minute_bars_from_trades(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute OHLCV bars with the number of trades."""
    return B.ticks_to_bars(load_trades(spark, folder))


def regular_hours_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Trades made in the regular New York session."""
    return B.regular_hours(load_trades(spark, folder, None)).select(*tables.TICK_COLUMNS)


def session_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars per symbol and New York trading date, regular session only."""
    return B.session_bars(load_trades(spark, folder)).select(
        "symbol", "session_date", "open", "high", "low", "close", "volume", "n_trades")


def trade_sma(spark: SparkSession, folder: str) -> DataFrame:
    """SMA of minute closes built from trades, 10-minute windows every 5 minutes."""
    return W.sma(minute_bars_from_trades(spark, folder))


def trade_top_profit(spark: SparkSession, folder: str) -> DataFrame:
    """The most profitable symbol per 10-minute window every 5 minutes, from trades."""
    profits = W.window_profit_grouped(minute_bars_from_trades(spark, folder))
    return W.flatten_window(L.top_profit(profits))


def trade_top_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The most traded symbol per 10-minute tumbling window, from trades.

    Volume is summed per (window, symbol) straight from the trades: building
    minute bars first would add a shuffle without changing the sums.
    """
    trades = load_trades(spark, folder)
    volumes = W.window_volume_grouped(trades.withColumnRenamed("size", "volume"))
    return W.flatten_window(L.top_volume(volumes))


def trade_rsi_wilder(spark: SparkSession, folder: str) -> DataFrame:
    """Wilder's 10-period RSI over minute bars built from trades."""
    return R.rsi_wilder(minute_bars_from_trades(spark, folder))


def daily_most_traded(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """The ``top`` most traded symbols of each regular session, by New York date."""
    trades = B.regular_hours(load_trades(spark, folder))
    daily = (trades.groupBy(local_date(F.col("ts")).alias("session_date"), "symbol")
             .agg(F.sum("size").cast("bigint").alias("volume")))
    order = Window.partitionBy("session_date").orderBy(F.desc("volume"), F.asc("symbol"))
    return (daily.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("session_date", "rank", "symbol", "volume"))
