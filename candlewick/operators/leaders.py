"""Leaders per window: the most profitable and the most traded symbol.

The winner of a window is a ``min_by`` over an ordering key, a partial +
final aggregate, so no window is sorted in full to pick one row. Ties go to
the smallest symbol in binary order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_profit(profits: DataFrame) -> DataFrame:
    """Per window, the symbol with the greatest profit above 0 and that profit.

    ``profits`` holds (window, symbol, profit) with profit floored at 0. A
    window where nothing gained gets a null symbol and profit 0.
    """
    best = F.min_by(F.struct("symbol", "profit"),
                    F.struct(-F.col("profit"), F.col("symbol"))).alias("_best")
    out = (profits.groupBy("window").agg(best)
           .select("window",
                   F.when(F.col("_best.profit") > 0, F.col("_best.symbol")).alias("symbol"),
                   F.when(F.col("_best.profit") > 0, F.col("_best.profit"))
                   .otherwise(F.lit(0.0)).alias("profit")))
    return out


def top_volume(volumes: DataFrame) -> DataFrame:
    """Per window, the symbol with the greatest volume (no threshold)."""
    best = F.min_by(F.struct("symbol", "volume"),
                    F.struct(-F.col("volume"), F.col("symbol"))).alias("_best")
    return (volumes.groupBy("window").agg(best)
            .select("window", F.col("_best.symbol").alias("symbol"),
                    F.col("_best.volume").alias("volume")))


def rank_within_window(df: DataFrame, measure: str) -> DataFrame:
    """rank = 1, 2, ... per window by ``measure`` descending, ties by symbol."""
    order = Window.partitionBy("window_start").orderBy(F.desc(measure), F.asc("symbol"))
    return df.withColumn("rank", F.row_number().over(order))


def leader_counts(winners: DataFrame, presence: DataFrame) -> DataFrame:
    """How often each symbol won, against the windows it took part in.

    ``winners`` holds one (window, symbol) row per won window; ``presence``
    one (window, symbol) row per window in which the symbol had bars.
    """
    wins = (winners.where(F.col("symbol").isNotNull())
            .groupBy("symbol").agg(F.count(F.lit(1)).alias("wins")))
    windows = presence.groupBy("symbol").agg(F.count(F.lit(1)).alias("windows"))
    return (wins.join(windows, "symbol")
            .select("symbol", "wins", "windows",
                    (F.col("wins") / F.col("windows")).alias("win_share")))
