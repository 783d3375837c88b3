"""Trade and vendor feeds that arrive in several batches, with a restart before each."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from candlewick.sources import payloads as P
from candlewick.streaming import ticks as T
from candlewick.streaming.payloads import read_payload_bars, start_payload_ingest
from candlewick.streaming.ticks import current_bars, start_tick_bars, stored_trades

TRADES = ("trade_id long, symbol string, ts timestamp, seq long, price decimal(18,4), size long, "
          "received_at timestamp")


def at(day, hour, minute, second=0):
    return dt.datetime(2024, 1, day, hour, minute, second)


def trade(number, ts, price, size, received=None):
    """A print made up for the test."""
    return number, "AAA", ts, number, Decimal(price), size, received or ts


def deliver(spark, scratch, rows):
    """Add one file to the feed and run the stream until it has read it."""
    incoming = os.path.join(scratch, "incoming")
    spark.createDataFrame(rows, TRADES).coalesce(1).write.mode("append").parquet(incoming)
    ticks = spark.readStream.schema(TRADES).parquet(incoming)
    root = os.path.join(scratch, "tables")
    start_tick_bars(ticks, root, os.path.join(scratch, "checkpoint"), available_now=True).awaitTermination()
    return {r.ts: (float(r.open), float(r.high), float(r.low), float(r.close), r.volume, r.n_trades)
            for r in current_bars(spark, root).collect()}


def test_trades_in_several_batches(spark, scratch_dir):
    first = trade(1, at(2, 15, 0, 5), "10", 100)
    bars = deliver(spark, scratch_dir, [first, trade(2, at(2, 15, 0, 40), "12", 10), trade(3, at(2, 15, 1), "11", 1)])
    assert bars == {at(2, 15, 0): (10, 12, 10, 12, 110, 2), at(2, 15, 1): (11, 11, 11, 11, 1, 1)}
    # The next day, with a trade sent again, a late one for the first minute and one too late to count.
    bars = deliver(spark, scratch_dir, [
        (*first[:-1], at(2, 15, 9)), trade(4, at(2, 15, 0, 1), "9", 5, at(2, 18, 0)), trade(5, at(3, 15, 0), "20", 2),
        trade(6, at(2, 15, 1, 30), "99", 1, at(3, 15, 2))])
    assert bars == {at(2, 15, 0): (9, 12, 9, 12, 115, 3), at(2, 15, 1): (11, 11, 11, 11, 1, 1),
                    at(3, 15, 0): (20, 20, 20, 20, 2, 1)}
    assert deliver(spark, scratch_dir, [first]) == bars


def test_a_trade_sent_again_with_another_day_counts_once(spark, scratch_dir):
    bars = deliver(spark, scratch_dir, [trade(1, at(2, 15, 0), "10", 100), trade(None, at(2, 15, 5), "11", 7)])
    assert deliver(spark, scratch_dir, [trade(1, at(3, 15, 0), "10", 100), trade(None, at(3, 15, 5), "11", 7)]) == bars


def test_a_batch_opens_only_its_own_days(spark, scratch_dir):
    deliver(spark, scratch_dir, [trade(1, at(2, 15, 0), "10", 100), trade(2, at(3, 15, 0), "10", 100)])
    day = (dt.date(2024, 1, 3) - dt.date(1970, 1, 1)).days
    held = stored_trades(spark, os.path.join(scratch_dir, "tables"), [day, day + 1])
    assert [r.trade_id for r in held.collect()] == [2]
    assert all(f"/day={day}/" in name for name in held.inputFiles())


def test_a_batch_looks_up_only_earlier_trades(spark, scratch_dir, monkeypatch):
    read, build = [], T.ticks_to_bars
    monkeypatch.setattr(T, "ticks_to_bars", lambda trades: read.append(trades.inputFiles()) or build(trades))
    deliver(spark, scratch_dir, [trade(1, at(2, 15, 0), "10", 100)])
    assert read == [[]]
    bars = deliver(spark, scratch_dir, [trade(2, at(2, 15, 0, 30), "12", 5), trade(3, at(2, 15, 1), "11", 1)])
    assert read[1]
    assert bars == {at(2, 15, 0): (10, 12, 10, 12, 105, 2), at(2, 15, 1): (11, 11, 11, 11, 1, 1)}


def test_trades_without_a_symbol_make_no_bar(spark, scratch_dir):
    number, _, *rest = trade(1, at(2, 15, 0), "10", 100)
    assert deliver(spark, scratch_dir, [(number, None, *rest)]) == {}
    number, _, *rest = trade(2, at(2, 15, 0, 1), "10", 100)
    bars = deliver(spark, scratch_dir, [(number, None, *rest), trade(3, at(2, 15, 0, 2), "11", 1)])
    assert bars == {at(2, 15, 0): (11, 11, 11, 11, 1, 1)}


def test_payloads_in_several_batches_load_like_one(spark, data_dir, scratch_dir):
    stored = spark.read.parquet(os.path.join(data_dir, "sf0.001", "quote_payloads.parquet"))
    cuts = [r.t for r in stored.select(F.percentile_approx("fetched_at", [0.3, 0.7]).alias("ts")).select(
        F.explode("ts").alias("t")).collect()]
    incoming, root = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "tables")
    parts = [stored.where(F.col("fetched_at") < cuts[0]),
             stored.where((F.col("fetched_at") >= cuts[0]) & (F.col("fetched_at") < cuts[1])),
             stored.where(F.col("fetched_at") >= cuts[1])]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(incoming)
        start_payload_ingest(spark.readStream.schema(stored.schema).parquet(incoming), root,
                             os.path.join(scratch_dir, "checkpoint"), available_now=True).awaitTermination()
    loaded, whole = read_payload_bars(spark, root), P.ingest_payload_bars(P.flatten_payloads(stored))
    columns = ["symbol", "interval", "ts", "open", "high", "low", "close", "volume"]
    assert loaded.count() == whole.count() > 0
    assert loaded.select(columns).exceptAll(whole.select(columns)).count() == 0
