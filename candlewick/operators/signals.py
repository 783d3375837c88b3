"""Signals from the analyses, and whether following them would have paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.clock import local_date
from candlewick.operators.rsi import RSI_WINDOW
from candlewick.operators.windows import flatten_window, windowed

#: RSI values closer than this count as equal.
SAME_RSI = 1e-9


def rsi_divergence(bars: DataFrame, rsi: DataFrame) -> DataFrame:
    """Windows whose price is a new high of the New York day while the RSI is not.

    ``rsi`` holds smoothed RSI rows over ``bars``; a window's price is its highest
    close. Earlier windows without an RSI count by their price only.
    """
    prices = flatten_window(windowed(bars, *RSI_WINDOW).agg(F.max("close").alias("price")))
    earlier = (Window.partitionBy("symbol", local_date(F.col("window_start"))).orderBy("window_start")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (rsi.select("window_start", "window_end", "symbol", "rsi")
            .join(prices.drop("window_end"), ["window_start", "symbol"])
            .withColumns({"prior_price": F.max("price").over(earlier), "prior_rsi": F.max("rsi").over(earlier)})
            .where((F.col("price") > F.col("prior_price")) & (F.col("rsi") < F.col("prior_rsi") + SAME_RSI))
            .select("window_start", "window_end", "symbol", "price", "prior_price", "rsi", "prior_rsi"))


def zone_entries(zoned: DataFrame, zone: str) -> DataFrame:
    """Rows in ``zone`` whose symbol's row before is not; a symbol's first row counts.

    Rows are ordered within days; a day's first row looks at the last zone of the
    symbol's day before, so no symbol's whole history is sorted in one task.
    """
    day = F.window("window_start", "1 day").start
    rows = zoned.withColumn("day", day)
    last = (rows.groupBy("symbol", "day").agg(F.max_by(F.struct("zone"), "window_start").alias("last"))
            .select("symbol", "day", F.lag("last.zone").over(
                Window.partitionBy("symbol").orderBy("day")).alias("zone_yesterday")))
    in_day = Window.partitionBy("symbol", "day").orderBy("window_start")
    before = F.when(F.row_number().over(in_day) == 1, F.col("zone_yesterday")).otherwise(F.lag("zone").over(in_day))
    return (rows.join(last, ["symbol", "day"]).withColumn("before", before)
            .where((F.col("zone") == zone) & ~F.col("before").eqNullSafe(F.lit(zone)))
            .select(*zoned.columns))


def _return(entry: Column, after: Column) -> Column:
    return F.when(entry != 0, (after - entry).cast("double") / entry.cast("double"))


def pick_returns(bars: DataFrame, picks: DataFrame) -> DataFrame:
    """Return of each pick over the ten minutes after its window, beside the market's.

    ``picks`` has kind, window_start, window_end and symbol, for windows of ten
    minutes that start at any minute. A pick is bought at its last close in the
    window and sold at its last close in the ten minutes after. The market is the
    plain mean over all symbols with a bar in the window and one after it.
    """
    closes = flatten_window(windowed(bars, *RSI_WINDOW).agg(F.max_by("close", "ts").alias("entry")))
    after = closes.select("symbol", (F.col("window_start") - F.expr("INTERVAL 10 MINUTES")).alias("window_start"),
                          F.col("entry").alias("exit"))
    returns = (closes.drop("window_end").join(after, ["symbol", "window_start"], "left")
               .withColumn("pick_return", _return(F.col("entry"), F.col("exit"))))
    market = returns.groupBy("window_start").agg(F.avg("pick_return").alias("market_return"))
    return (picks.join(returns, ["symbol", "window_start"], "left").join(market, "window_start", "left")
            .select("kind", "window_start", "window_end", "symbol", "entry", "exit", "pick_return", "market_return"))
