"""Per-symbol measures over event-time windows.

Windows are half-open [start, start + length), aligned to multiples of the
slide since 1970-01-01 UTC; a bar falls in every window that contains its
start. Spark's ``window`` expands each bar into its windows inside one
codegen stage and the measures are partial + final hash aggregates.

Averages are exact: decimal sums are cast to double and divided by the row
count, so results do not depend on the order of the reduction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMA_WINDOW = ("10 minutes", "5 minutes")
PROFIT_WINDOW = ("10 minutes", "5 minutes")
VOLUME_WINDOW = ("10 minutes", "10 minutes")


def exact_mean(col: str | Column) -> Column:
    """sum / count with the sum kept exact (decimal) until the division."""
    return F.sum(col).cast("double") / F.count(F.lit(1))


def windowed(bars: DataFrame, length: str, slide: str,
             time_col: str = "ts"):
    """Group bars by (window, symbol)."""
    return bars.groupBy(F.window(time_col, length, slide).alias("window"), "symbol")


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the window struct with window_start and window_end columns."""
    rest = [c for c in df.columns if c != "window"]
    return df.select(F.col("window.start").alias("window_start"),
                     F.col("window.end").alias("window_end"), *rest)


def sma(bars: DataFrame, length: str = SMA_WINDOW[0], slide: str = SMA_WINDOW[1],
        time_col: str = "ts") -> DataFrame:
    """Simple moving average of close per symbol and window, with n_bars."""
    return flatten_window(
        windowed(bars, length, slide, time_col)
        .agg(exact_mean("close").alias("sma"), F.count(F.lit(1)).alias("n_bars")))


def avg_open_close(bars: DataFrame, length: str = PROFIT_WINDOW[0],
                   slide: str = PROFIT_WINDOW[1]) -> DataFrame:
    """Mean open and mean close per symbol and window, with n_bars."""
    return flatten_window(
        windowed(bars, length, slide)
        .agg(exact_mean("open").alias("avg_open"), exact_mean("close").alias("avg_close"),
             F.count(F.lit(1)).alias("n_bars")))


def profit_columns(df: DataFrame) -> DataFrame:
    """Signed and floored profit from exact close and open sums."""
    signed = (F.col("sum_close") - F.col("sum_open")).cast("double") / F.col("n_bars")
    return (df.withColumn("profit_signed", signed)
            .withColumn("profit", F.greatest(F.col("profit_signed"), F.lit(0.0)))
            .drop("sum_close", "sum_open"))


def window_profit_grouped(bars: DataFrame, length: str = PROFIT_WINDOW[0],
                          slide: str = PROFIT_WINDOW[1]) -> DataFrame:
    """(window struct, symbol, profit_signed, profit, n_bars); keeps the struct."""
    agg = windowed(bars, length, slide).agg(
        F.sum("close").alias("sum_close"), F.sum("open").alias("sum_open"),
        F.count(F.lit(1)).alias("n_bars"))
    return profit_columns(agg)


def window_profit(bars: DataFrame, length: str = PROFIT_WINDOW[0],
                  slide: str = PROFIT_WINDOW[1]) -> DataFrame:
    """Mean close minus mean open per symbol and window; ``profit`` floored at 0."""
    return flatten_window(window_profit_grouped(bars, length, slide)).select(
        "window_start", "window_end", "symbol", "profit_signed", "profit", "n_bars")


def window_volume_grouped(bars: DataFrame, length: str = VOLUME_WINDOW[0],
                          slide: str = VOLUME_WINDOW[1]) -> DataFrame:
    """(window struct, symbol, volume, n_bars); null volumes count as 0."""
    return windowed(bars, length, slide).agg(
        F.sum(F.coalesce("volume", F.lit(0))).cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("n_bars"))


def window_volume(bars: DataFrame, length: str = VOLUME_WINDOW[0],
                  slide: str = VOLUME_WINDOW[1]) -> DataFrame:
    """Traded volume per symbol and window."""
    return flatten_window(window_volume_grouped(bars, length, slide))
