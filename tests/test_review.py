"""Gaps, merged histories and signals on hand-worked rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from candlewick.operators.history import bar_gaps, merged_history
from candlewick.operators.signals import pick_returns, rsi_divergence, zone_entries
from candlewick.plans import review

BAR = ("symbol string, ts timestamp, open decimal(18,4), high decimal(18,4), low decimal(18,4), "
       "close decimal(18,4), volume bigint, arrival_ts timestamp")


def at(minute, second=0, day=2):
    return dt.datetime(2024, 1, day, 15, minute, second)


def bar(symbol, minute, close, arrived=None, volume=1):
    price = None if close is None else Decimal(close)
    return symbol, at(minute), price, price, price, price, volume, arrived or at(minute)


def test_gaps_end_at_bars_and_not_at_quiet_minutes(spark):
    bars = spark.createDataFrame([bar("A", 0, 1), bar("A", 5, 1)], BAR)
    trades = spark.createDataFrame(
        [("A", at(m, s), 10) for m, s in [(0, 5), (1, 0), (1, 30), (3, 0), (6, 59)]] + [("B", at(1), 1)]
        + [("A", at(1, day=3), 1)], "symbol string, ts timestamp, size bigint")
    rows = sorted(tuple(r) for r in bar_gaps(bars, trades).collect())
    assert rows == [("A", at(1), at(4), 2, 3, 30), ("A", at(6), at(7), 1, 1, 10)]


def test_history_takes_the_first_arrival_and_marks_disagreement(spark):
    stores = {
        "bars": spark.createDataFrame([bar("A", 0, 5, at(9)), bar("A", 1, 7), bar("A", 2, None)], BAR),
        "payloads": spark.createDataFrame([bar(" a\t", 0, 6, at(8)), bar("a", 1, 7)], BAR),
        "snapshots": spark.createDataFrame([bar("a", 2, 3, at(9))], BAR),
    }
    rows = {r.ts: r for r in merged_history(stores).collect()}
    assert len(rows) == 3
    assert (rows[at(0)].close, rows[at(0)].store, rows[at(0)].n_stores, rows[at(0)].differs) == (6, "payloads", 2, True)
    assert (rows[at(1)].store, rows[at(1)].n_stores, rows[at(1)].differs) == ("bars", 2, False)
    assert (rows[at(2)].close, rows[at(2)].n_stores, rows[at(2)].differs) == (None, 2, False)


def test_divergence_needs_a_new_price_high_and_no_new_rsi_high(spark):
    ten = dt.timedelta(minutes=10)
    bars = spark.createDataFrame([bar("A", m, p) for m, p in [(0, 10), (10, 12), (20, 13), (30, 13)]], BAR)
    rsi = spark.createDataFrame([(at(m), at(m) + ten, "A", v) for m, v in [(0, 60.0), (10, 55.0), (20, 61.0), (30, 1.0)]],
                                "window_start timestamp, window_end timestamp, symbol string, rsi double")
    rows = [tuple(r) for r in rsi_divergence(bars, rsi).collect()]
    assert rows == [(at(10), at(20), "A", 12, 10, 55.0, 60.0)]


def test_zone_entries_look_back_over_midnight(spark):
    rows = [(at(0), "low"), (at(1), "low"), (at(2), None), (at(3), "low"), (at(0, day=4), "low"), (at(1, day=4), "high"),
            (at(0, day=5), "low")]
    zoned = spark.createDataFrame([("A", *r) for r in rows], "symbol string, window_start timestamp, zone string")
    assert sorted(r.window_start for r in zone_entries(zoned, "low").collect()) == [at(0), at(3), at(0, day=5)]


def test_returns_of_picks_and_market(spark):
    bars = spark.createDataFrame([bar("A", 0, 9), bar("A", 9, 10), bar("A", 19, 11), bar("B", 5, 4), bar("B", 10, 2),
                                  bar("C", 5, 1), bar("Z", 5, 0), bar("Z", 15, 1)], BAR)
    picks = spark.createDataFrame([("x", at(0), at(10), s) for s in "ACZ"],
                                  "kind string, window_start timestamp, window_end timestamp, symbol string")
    rows = {r.symbol: r for r in pick_returns(bars, picks).collect()}
    assert (rows["A"].entry, rows["A"].exit, rows["A"].pick_return) == (10, 11, pytest.approx(0.1))
    assert (rows["C"].exit, rows["C"].pick_return, rows["Z"].pick_return) == (None, None, None)
    assert rows["A"].market_return == pytest.approx((0.1 - 0.5) / 2)


def test_backtest_stores_a_symbols_day_together(spark, scratch_dir, monkeypatch):
    rows = [bar(s, m, m + 1) for s in "ABCD" for m in range(20)]
    spark.createDataFrame(rows, BAR).withColumn("source", F.lit("x")).write.parquet(f"{scratch_dir}/minute_bars.parquet")
    stored = {}
    monkeypatch.setattr(review, "computed_once", lambda df, job: stored.setdefault(job, df))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else so few rows share one partition
    try:
        review.backtest_picks(spark, scratch_dir)
        places = stored["backtest_bars"].select("symbol", F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert places == 4
