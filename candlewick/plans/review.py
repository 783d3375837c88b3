"""Jobs that review the stored history and the analyses' advice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import history as H
from candlewick.operators import signals as S
from candlewick.operators import windows as W
from candlewick.operators.bars import regular_hours
from candlewick.operators.leaders import top_profit, top_volume
from candlewick.operators.rsi import rsi_smoothed, with_zone
from candlewick.plans import history, ingest, trades
from candlewick.session import computed_once
from candlewick.sources.snapshots import first_arrivals


def bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """What to fetch again: minutes of a polled day with regular-hours trades but no bar."""
    return H.bar_gaps(history.load_bars(spark, folder), regular_hours(trades.load_trades(spark, folder)))


def bar_history(spark: SparkSession, folder: str) -> DataFrame:
    """One history from stored bars, snapshot files and vendor responses."""
    payloads = ingest.payload_bars(spark, folder).where(F.col("interval") == "1min")
    return H.merged_history({
        "bars": history.deduplicated_bars(spark, folder),
        "snapshots": first_arrivals(ingest.parse_snapshots(spark, folder)),
        "payloads": payloads.withColumnRenamed("fetched_at", "arrival_ts"),
    })


def rsi_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Windows where a symbol's price makes a new high of the day and its RSI does not."""
    bars = computed_once(history.load_bars(spark, folder), "rsi_divergence_bars")
    return S.rsi_divergence(bars, rsi_smoothed(bars))


def backtest_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Return of every profit leader, volume leader and newly oversold symbol over the next ten minutes.

    The cleaned bars and the picks, each used several times, are stored first. A
    symbol's bars of a day are stored together: neighbours share most windows, so
    a task that sums up windows holds about one per bar instead of ten.
    """
    bars = history.load_bars(spark, folder).repartition("symbol", F.to_date("ts"))
    bars = computed_once(bars, "backtest_bars")
    kinds = {"profit": W.flatten_window(top_profit(W.window_profit_grouped(bars))).where("symbol is not null"),
             "volume": W.flatten_window(top_volume(W.window_volume_grouped(bars))),
             "oversold": S.zone_entries(with_zone(rsi_smoothed(bars)), "oversold")}
    picks = None
    for kind, rows in kinds.items():
        rows = rows.select(F.lit(kind).alias("kind"), "window_start", "window_end", "symbol")
        picks = rows if picks is None else picks.unionByName(rows)
    return S.pick_returns(bars, computed_once(picks, "backtest_picks"))
