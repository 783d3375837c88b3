"""Jobs over the stored one-minute bars (``minute_bars``).

Every job starts from the same cleaning: bars without open or close are
dropped and each (symbol, minute) keeps the bar that arrived first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import bars as B
from candlewick.operators import leaders as L
from candlewick.operators import rsi as R
from candlewick.operators import windows as W
from candlewick.operators.clean import clean_bars, dedupe_bars
from candlewick.operators.sequence import sma_periods as sma_last_n
from candlewick.session import computed_once, run_folder, use_utc
from candlewick.sinks.reports import report_line, write_reports
from candlewick.sources import tables

OHLCV = ["symbol", "ts", "open", "high", "low", "close", "volume"]


def load_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bars from ``<folder>/minute_bars.parquet``."""
    use_utc(spark)
    return clean_bars(tables.minute_bars(spark, folder))


def deduplicated_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One stored bar per symbol and minute, the first that arrived, all columns."""
    use_utc(spark)
    return dedupe_bars(tables.minute_bars(spark, folder)).select(
        *OHLCV, "arrival_ts", "source")


def newest_bar(spark: SparkSession, folder: str) -> DataFrame:
    """The newest bar of every symbol by bar time."""
    use_utc(spark)
    bars = dedupe_bars(tables.minute_bars(spark, folder)).select(*OHLCV, "arrival_ts")
    return B.latest_bar(bars).select(*OHLCV, "arrival_ts")


def newest_100_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 100 bars of every symbol, rn = 1 for the newest."""
    return B.latest_bars(load_bars(spark, folder), 100).select(*OHLCV, "rn")


def watchlist_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars of the symbols on any user watchlist."""
    bars = load_bars(spark, folder)
    return B.restrict_to_watchlists(bars, tables.watchlists(spark, folder)).select(*OHLCV)


def bar_change(spark: SparkSession, folder: str) -> DataFrame:
    """close - open of every bar, exact."""
    return R.bar_change(load_bars(spark, folder))


def _resampled(minutes: int):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return B.resample_bars(load_bars(spark, folder), f"{minutes} minutes").select(
            *OHLCV, "n_bars")
    job.__name__ = f"resample_{minutes}min"
    job.__doc__ = f"One-minute bars rolled up to {minutes}-minute bars."
    return job


resample_5min = _resampled(5)
resample_15min = _resampled(15)
resample_30min = _resampled(30)
resample_60min = _resampled(60)


def sma(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis 1: SMA of close per symbol, 10-minute windows every 5 minutes."""
    return W.sma(load_bars(spark, folder))


def avg_open_close(spark: SparkSession, folder: str) -> DataFrame:
    """Mean open and mean close per symbol, 10-minute windows every 5 minutes."""
    return W.avg_open_close(load_bars(spark, folder))


def window_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Mean close - mean open per symbol and window, also floored at 0."""
    return W.window_profit(load_bars(spark, folder))


def top_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis 2: the most profitable symbol of every window, or none."""
    profits = W.window_profit_grouped(load_bars(spark, folder))
    return W.flatten_window(L.top_profit(profits))


def rank_by_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Each window's symbols ranked by floored profit, best first."""
    profits = W.window_profit(load_bars(spark, folder))
    return L.rank_within_window(profits, "profit").select(
        "window_start", "window_end", "symbol", "profit", "rank")


def window_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Traded volume per symbol in 10-minute tumbling windows."""
    return W.window_volume(load_bars(spark, folder))


def top_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis 4: the most traded symbol of every 10-minute tumbling window."""
    volumes = W.window_volume_grouped(load_bars(spark, folder))
    return W.flatten_window(L.top_volume(volumes))


def rank_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Each tumbling window's symbols ranked by volume, largest first."""
    volumes = W.window_volume(load_bars(spark, folder))
    return L.rank_within_window(volumes, "volume").select(
        "window_start", "window_end", "symbol", "volume", "rank")


def profit_leader_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each symbol was the most profitable, over the windows it traded in."""
    profits = W.window_profit_grouped(load_bars(spark, folder))
    return L.leader_counts(L.top_profit(profits), profits)


def volume_leader_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each symbol was the most traded, over the windows it traded in."""
    volumes = W.window_volume_grouped(load_bars(spark, folder))
    return L.leader_counts(L.top_volume(volumes), volumes)


def watchlist_top_volume(spark: SparkSession, folder: str) -> DataFrame:
    """For every watchlist, its most traded symbol per 10-minute tumbling window.

    Volumes are aggregated per (window, symbol) before the join, so the join
    carries one row per symbol and window, not one per bar.
    """
    volumes = W.window_volume_grouped(load_bars(spark, folder))
    entries = B.watchlist_entries(tables.watchlists(spark, folder))
    listed = volumes.join(entries, "symbol")
    best = F.min_by(F.struct("symbol", "volume"),
                    F.struct(-F.col("volume"), F.col("symbol"))).alias("_best")
    return (listed.groupBy("watchlist_id", "window").agg(best)
            .select("watchlist_id", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    F.col("_best.symbol").alias("symbol"),
                    F.col("_best.volume").alias("volume")))


def sma_periods(spark: SparkSession, folder: str) -> DataFrame:
    """SMA over the last 10 bars of each symbol."""
    return sma_last_n(load_bars(spark, folder), 10)


def gain_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Gain and loss sums per symbol, 10-minute windows sliding every minute."""
    return R.gain_loss(load_bars(spark, folder))


def gain_loss_both(spark: SparkSession, folder: str) -> DataFrame:
    """Gain and loss sums only where a symbol both gained and lost."""
    return R.gain_loss(load_bars(spark, folder), require_both=True)


def rsi_window(spark: SparkSession, folder: str) -> DataFrame:
    """RSI of each sliding window on its own."""
    return R.rsi_window(load_bars(spark, folder))


def rsi_smoothed(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis 3: smoothed 10-period RSI over windows sliding every minute."""
    return R.rsi_smoothed(load_bars(spark, folder))


def rsi_wilder(spark: SparkSession, folder: str) -> DataFrame:
    """Wilder's 10-period RSI over single bars, change within each bar."""
    return R.rsi_wilder(load_bars(spark, folder))


def rsi_wilder_close(spark: SparkSession, folder: str) -> DataFrame:
    """Wilder's 10-period RSI on the close-to-close change."""
    return R.rsi_wilder(load_bars(spark, folder), basis="close_to_close")


def rsi_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Overbought / oversold / neutral marks on the smoothed RSI."""
    return R.with_zone(rsi_smoothed(spark, folder)).select(
        "window_start", "window_end", "symbol", "rsi", "zone")


def rsi_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each symbol sat in each zone of the smoothed RSI."""
    return R.zone_counts(rsi_zones(spark, folder))


def rsi_wilder_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Overbought / oversold / neutral marks on Wilder's RSI, bar by bar."""
    return R.with_zone(rsi_wilder(spark, folder)).select("symbol", "ts", "rsi", "zone")


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One sentence per window naming the most profitable or most traded symbol."""
    bars = load_bars(spark, folder)
    profit = (W.flatten_window(L.top_profit(W.window_profit_grouped(bars)))
              .select(F.lit("profit").alias("kind"), "window_start", "window_end", "symbol",
                      F.col("profit").alias("value")))
    volume = (W.flatten_window(L.top_volume(W.window_volume_grouped(bars)))
              .select(F.lit("volume").alias("kind"), "window_start", "window_end", "symbol",
                      F.col("volume").cast("double").alias("value")))
    both = profit.unionByName(volume)
    return both.withColumn("line", report_line(F.col("kind"), F.col("symbol"),
                                               F.col("value"), F.col("window_end")))


def report_files(spark: SparkSession, folder: str) -> DataFrame:
    """The report sentences, also written as one file per window under the checkpoint root.

    Files are named '<kind>_<window end in epoch milliseconds>.txt'; a replay
    of the same history writes the same names.
    """
    reports = computed_once(report_lines(spark, folder), "report_rows")
    write_reports(reports, run_folder(spark, "report_lines"))
    return reports
