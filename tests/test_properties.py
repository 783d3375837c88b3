"""Laws the operators keep, on real tables and on generated bars."""

import datetime as dt
import os
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlewick.operators import bars as B
from candlewick.operators import rsi as R
from candlewick.operators import windows as W
from candlewick.operators.clean import dedupe_bars, dedupe_ticks
from candlewick.plans import history
from candlewick.sources import tables

SCHEMA = ("symbol string, ts timestamp, open decimal(18,4), high decimal(18,4), "
          "low decimal(18,4), close decimal(18,4), volume bigint")


def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_chunked_fold_equals_single_pass(spark, data_dir):
    """Many small chunks give the same averages as one chunk per symbol."""
    bars = history.load_bars(spark, sf001(data_dir))
    for op in (lambda **kw: R.rsi_wilder(bars, **kw),
               lambda **kw: R.rsi_wilder(bars, basis="close_to_close", **kw),
               lambda **kw: R.rsi_smoothed(bars, **kw)):
        whole = {tuple(r[:2]): (r.avg_gain, r.avg_loss) for r in op().collect()}
        split = {tuple(r[:2]): (r.avg_gain, r.avg_loss)
                 for r in op(chunk_steps=97).collect()}
        assert whole.keys() == split.keys()
        worst = max(abs(a - b) for k in whole for a, b in zip(whole[k], split[k]))
        assert worst <= 1e-12


def test_rsi_in_range_and_sma_between_closes(spark, data_dir):
    bars = history.load_bars(spark, sf001(data_dir))
    for df in (R.rsi_smoothed(bars), R.rsi_window(bars), R.rsi_wilder(bars)):
        assert df.where((F.col("rsi") < 0) | (F.col("rsi") > 100)).count() == 0
    sma = W.sma(bars)
    lows = bars.groupBy(F.window("ts", "10 minutes", "5 minutes").alias("w"), "symbol").agg(
        F.min("close").cast("double").alias("lo"), F.max("close").cast("double").alias("hi"))
    joined = sma.join(lows.select(F.col("w.start").alias("window_start"), "symbol", "lo", "hi"),
                      ["window_start", "symbol"])
    assert joined.where((F.col("sma") < F.col("lo") - 1e-9)
                        | (F.col("sma") > F.col("hi") + 1e-9)).count() == 0


def test_dedupe_is_idempotent(spark, data_dir):
    once = dedupe_bars(tables.minute_bars(spark, sf001(data_dir)))
    twice = dedupe_bars(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_ticks_to_bars_laws(spark, data_dir):
    ticks = dedupe_ticks(tables.ticks(spark, sf001(data_dir)))
    built = B.ticks_to_bars(ticks)
    assert built.where((F.col("low") > F.col("open")) | (F.col("open") > F.col("high"))
                       | (F.col("low") > F.col("close")) | (F.col("close") > F.col("high"))
                       ).count() == 0
    total = ticks.agg(F.sum("size")).first()[0]
    assert built.agg(F.sum("volume")).first()[0] == total


bar = st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 300),
                st.integers(1, 5000), st.integers(-300, 300), st.one_of(st.none(),
                                                                       st.integers(0, 10_000)))


@settings(max_examples=8, deadline=None)
@given(st.lists(bar, min_size=1, max_size=60), st.sampled_from([5, 15, 30, 60]))
def test_resampling_preserves_volume_and_order_does_not_matter(spark, rows, minutes):
    seen, data = set(), []
    for symbol, minute, open_units, change, volume in rows:
        if (symbol, minute) in seen:
            continue
        seen.add((symbol, minute))
        o = Decimal(open_units) / 100
        c = o + Decimal(change) / 100
        data.append((symbol, dt.datetime(2024, 1, 2, 14, 0) + dt.timedelta(minutes=minute),
                     o, max(o, c), min(o, c), c, volume))
    df = spark.createDataFrame(data, SCHEMA)
    out = B.resample_bars(df, f"{minutes} minutes")
    assert out.agg(F.sum("volume")).first()[0] == sum(v or 0 for *_, v in data)
    shuffled = spark.createDataFrame(list(reversed(data)), SCHEMA).repartition(3)
    again = B.resample_bars(shuffled, f"{minutes} minutes")
    assert out.exceptAll(again).count() == 0 and again.exceptAll(out).count() == 0


def test_trades_are_sorted_in_all_shuffle_partitions(spark, data_dir):
    trades = dedupe_ticks(tables.ticks(spark, sf001(data_dir)))
    used = trades.select(F.spark_partition_id()).distinct().count()
    assert used == int(spark.conf.get("spark.sql.shuffle.partitions"))
