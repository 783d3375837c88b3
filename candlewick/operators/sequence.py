"""Averages over the last bars of each symbol.

A symbol's history grows without bound, so it is cut into chunks of time. Each chunk
gets the closes of the last few bars before it; nothing else crosses chunks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick._shipping import ship_with_tasks
from candlewick.operators.rsi import CHUNK_STEPS, UNITS, steps_since_1970
from candlewick.operators.smoothing import lists, once

MINUTE_US = 60_000_000


def _moving_means(periods: int):
    """Mean of each bar's close and those of the bars before it, from exact running sums."""
    def run(bars: pa.Array, before: pa.Array) -> pa.Array:
        t, close, cuts = lists(bars)
        times, means = [], []
        for i, j, held in zip(cuts[:-1], cuts[1:], before.to_pylist(), strict=True):
            sums = np.cumsum(np.concatenate([[0], held, close[i:j]]).astype(np.int64))
            found = (sums[periods:] - sums[:-periods]) / UNITS / periods
            times.append(t[j - len(found):j])
            means.append(found)
        ends = pa.array(np.concatenate([[0], np.cumsum([len(m) for m in means])]), pa.int32())
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
            [np.concatenate(times), np.concatenate(means)], ["t", "sma"]))
    return once(run, "array<struct<t:long,sma:double>>")


def sma_periods(bars: DataFrame, periods: int = 10, chunk_steps: int = CHUNK_STEPS) -> DataFrame:
    """Mean close of each bar and the ``periods - 1`` bars before it.

    Bars with fewer earlier bars give no row. The sum is exact and divided by the
    count as a double. Chunks span ``chunk_steps`` minutes.
    """
    t = F.unix_micros("ts")
    chunks = (bars.select("symbol", steps_since_1970(t, chunk_steps * MINUTE_US).alias("chunk"),
                          F.struct(t.alias("t"), (F.col("close") * UNITS).cast("long").alias("close")).alias("bar"))
              .groupBy("symbol", "chunk").agg(F.sort_array(F.collect_list("bar")).alias("bars")))
    # Every chunk has a bar, so the last closes lie in as many chunks at most.
    earlier = Window.partitionBy("symbol").orderBy("chunk").rowsBetween(1 - periods, -1)
    last = F.slice("bars.close", F.greatest(F.size("bars") - periods + 2, F.lit(1)), periods - 1)
    if periods == 1:
        before = F.array().cast("array<long>")
    else:
        held = F.flatten(F.collect_list("last").over(earlier))
        before = F.slice(held, F.greatest(F.size(held) - periods + 2, F.lit(1)), periods - 1)
    rows = chunks.withColumn("last", last).withColumn("before", before).withColumn(
        "row", F.explode(_moving_means(periods)("bars", "before")))
    return rows.select("symbol", F.timestamp_micros("row.t").alias("ts"), "row.sma")


ship_with_tasks(__name__)
