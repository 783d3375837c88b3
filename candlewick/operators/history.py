"""Completeness of the bar history: what is missing, and what several stores hold together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.clock import bucket_start, local_date
from candlewick.operators.bars import normalise_symbol

VALUES = ["open", "high", "low", "close", "volume"]


def bar_gaps(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Stretches of minutes in which a symbol traded but has no bar.

    Only New York dates on which the symbol has a bar are looked at. Minutes
    without trades neither count nor end a gap; a bar does. Trades are summed per
    minute first, so what is ordered is at most one day's minutes of one symbol.
    """
    minute = bucket_start(F.col("ts"), "1 minute").alias("minute")
    traded = trades.select("symbol", minute, F.lit(1).alias("trade"), "size", F.lit(0).alias("bar"))
    stored = bars.select("symbol", minute, F.lit(0).alias("trade"), F.lit(0).cast("long").alias("size"),
                         F.lit(1).alias("bar"))
    minutes = (traded.unionByName(stored).groupBy("symbol", "minute")
               .agg(F.sum("trade").alias("n_trades"), F.sum("size").cast("bigint").alias("volume"),
                    F.max("bar").alias("bar"))
               .withColumn("day", local_date(F.col("minute"))))
    day = Window.partitionBy("symbol", "day")
    return (minutes
            .withColumn("bars_before", F.sum("bar").over(day.orderBy("minute")))
            .withColumn("polled", F.max("bar").over(day) == 1)
            .where(F.col("polled") & (F.col("bar") == 0))
            .groupBy("symbol", "day", "bars_before")
            .agg(F.min("minute").alias("gap_start"),
                 (F.max("minute") + F.expr("INTERVAL 1 MINUTE")).alias("gap_end"),
                 F.count(F.lit(1)).alias("n_missing"), F.sum("n_trades").alias("n_trades"),
                 F.sum("volume").cast("bigint").alias("volume"))
            .drop("day", "bars_before"))


def merged_history(stores: dict[str, DataFrame]) -> DataFrame:
    """One bar per symbol and ts from several stores: the one that arrived first.

    Each store has symbol, ts, open, high, low, close, volume and arrival_ts.
    Symbols match without case and outer white space. Ties go to the smallest
    store name, then to the smallest symbol as written. ``n_stores`` says how many
    stores hold the bar, ``differs`` whether any two of its copies disagree on a value.
    """
    copies = reduce(DataFrame.unionByName, [
        rows.select(normalise_symbol(F.col("symbol")).alias("symbol"), "ts", "arrival_ts",
                    F.lit(name).alias("store"), F.col("symbol").alias("written"), *VALUES)
        for name, rows in stores.items()])
    differs = reduce(lambda a, b: a | b, [
        F.coalesce(F.min(c) != F.max(c), F.lit(False)) for c in VALUES])
    held = sum((F.max(F.when(F.col("store") == name, 1).otherwise(0)) for name in stores), F.lit(0))
    return (copies.groupBy("symbol", "ts")
            .agg(F.min(F.struct("arrival_ts", "store", "written", *VALUES)).alias("first"),
                 held.cast("int").alias("n_stores"), differs.alias("differs"))
            .select("symbol", "ts", *[f"first.{c}" for c in [*VALUES, "arrival_ts", "store"]],
                    "n_stores", "differs"))
