"""Inputs that once lost data or stopped a job. All bars and payloads here are made up."""

import json
import os
import random
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.operators.bars import watchlist_entries
from candlewick.operators.rsi import rsi_smoothed, rsi_wilder
from candlewick.sources.payloads import flatten_payloads, payload_rejects
from candlewick.sources.tables import table_stream
from candlewick.streaming.rsi import SmoothedWindows

PRICES = {"open": "1.0000", "high": "2.0000", "low": "1.0000", "close": "2.0000", "volume": "5"}
BAR = {"symbol": "AAA", "timestamp": "2024-01-02 10:00:00", "priceData": PRICES}


def test_stream_reads_a_file_and_a_folder_alike(spark, data_dir, scratch_dir):
    ticks = spark.read.parquet(os.path.join(data_dir, "sf0.001", "ticks.parquet"))
    ticks.repartition(3).write.parquet(os.path.join(scratch_dir, "parts", "ticks.parquet"))
    ticks.limit(5).write.parquet(os.path.join(scratch_dir, "parts", "ticks_old.parquet"))
    counts = []
    for name, folder in (("one", os.path.join(data_dir, "sf0.001")), ("many", os.path.join(scratch_dir, "parts"))):
        query = (table_stream(spark, folder, "ticks").writeStream.format("memory").queryName(f"ticks_{name}")
                 .option("checkpointLocation", os.path.join(scratch_dir, name)).trigger(availableNow=True).start())
        query.awaitTermination()
        counts.append(spark.table(f"ticks_{name}").count())
    assert counts == [ticks.count()] * 2


@pytest.mark.parametrize(("zone", "bars"), [("America/New_York", 1), ("US/Eastern", 1), ("Mars/Base", 0), ("", 0)])
def test_unknown_zone_rejects_the_payload_only(spark, zone, bars):
    entry = {"1. open": "1.0", "2. high": "2.0", "3. low": "1.0", "4. close": "2.0", "5. volume": "5"}
    body = json.dumps({"Meta Data": {"2. Symbol": "AAA", "6. Time Zone": zone},
                       "Time Series (1min)": {"2024-01-02 10:00:00": entry}})
    rows = spark.createDataFrame([(1, 1, "AAA", 200, body)],
                                 "payload_id long, round_id long, requested_symbol string, http_status int, body string")
    rows = rows.withColumn("fetched_at", F.lit("2024-01-02 15:01:00").cast("timestamp"))
    assert flatten_payloads(rows).count() == bars
    assert payload_rejects(rows).count() == 1 - bars


@pytest.mark.parametrize("periods", [10, 200])
def test_long_flat_run_keeps_the_rsi(spark, periods):
    bars = spark.range(3000).select(
        F.lit("AAA").alias("symbol"), F.timestamp_seconds(F.col("id") * 60).alias("ts"),
        F.lit(5).cast("decimal(18,4)").alias("open"),
        F.when(F.col("id") < 400, 5 + F.col("id") % 3 - 1).otherwise(5).cast("decimal(18,4)").alias("close"))
    whole, cut = ({r.ts: r.rsi for r in rsi_wilder(bars, periods, chunk_steps=n).collect()} for n in (10_000, 700))
    assert len(whole) == 3001 - periods and None not in whole.values()
    assert cut == pytest.approx(whole, rel=1e-9)


MINUTE = 60_000_000


class StateOfOneSymbol:
    """Stands in for the state and timers that Spark keeps for a key."""

    def __init__(self, processor):
        self.maps, self.value, self.timers, self.mark = {}, None, set(), 0
        self.registerTimer = self.timers.add
        self.processor = processor
        processor.init(self)

    def getMapState(self, name, key_schema, value_schema):
        held = self.maps
        return SimpleNamespace(getValue=held.get, containsKey=held.__contains__, updateValue=held.__setitem__,
                               removeKey=held.pop, keys=lambda: iter(list(held)))

    def getValueState(self, name, schema):
        return SimpleNamespace(exists=lambda: self.value is not None, get=lambda: self.value,
                               update=lambda value: setattr(self, "value", value))

    def getCurrentWatermarkInMs(self):
        return self.mark

    def batch(self, bars, watermark_minute):
        """Frames that one micro-batch gives."""
        self.mark, out = watermark_minute * 60_000, []
        if bars:
            frame = pd.DataFrame(bars, columns=["t", "change_units"])
            out += self.processor.handleInputRows(("AAA",), iter([frame]), self)
        while due := sorted(t for t in self.timers if t <= self.mark):
            self.timers.remove(due[0])
            out += self.processor.handleExpiredTimer(("AAA",), self, None)
        return out


def rows_of(frames):
    return [r for f in frames for r in f.itertuples(index=False, name=None)]


def test_live_rsi_counts_an_earlier_bar_of_a_later_batch():
    def run(batches):
        state = StateOfOneSymbol(SmoothedWindows(10 * MINUTE, 10))
        return rows_of([frame for bars, mark in batches for frame in state.batch(bars, mark)])

    early, late = [(100 * MINUTE, -18_000)], [(101 * MINUTE, 10_000), (103 * MINUTE, 5_000)]
    assert run([(late, 90), (early, 95), ([], 200)]) == run([(early + late, 90), ([], 200)])


def test_live_rsi_folds_a_year_at_once_hour_by_hour(spark):
    rng = random.Random(3)
    minutes = [day * 1440 + m for day in range(365) if day % 7 < 5 for m in range(870, 1260) if rng.random() < 0.9]
    bars = [(m * MINUTE, rng.randrange(-500, 500)) for m in minutes]
    backfill = StateOfOneSymbol(SmoothedWindows(10 * MINUTE, 10))
    frames = backfill.batch(bars, 0) + backfill.batch([], minutes[-1] + 100)
    assert max(map(len, frames)) <= 80 and not backfill.maps and not backfill.timers
    live = StateOfOneSymbol(SmoothedWindows(10 * MINUTE, 10))
    steps = [frame for k in range(0, len(bars), 500) for frame in live.batch(bars[k:k + 500], bars[k][0] // MINUTE)]
    assert rows_of(frames) == rows_of(steps + live.batch([], minutes[-1] + 100))
    table = spark.createDataFrame(pd.DataFrame(bars, columns=["t", "change"])).select(
        F.lit("AAA").alias("symbol"), F.timestamp_micros("t").alias("ts"), F.lit(9).cast("decimal(18,4)").alias("open"),
        (9 + F.col("change") / 10_000).cast("decimal(18,4)").alias("close"))
    stored = rsi_smoothed(table).select(F.unix_micros("window_start"), "avg_gain", "avg_loss").collect()
    want = {start: averages for start, *averages in stored}
    got = {row[1]: list(row[3:5]) for row in rows_of(frames)}
    assert got.keys() == want.keys()
    assert max(abs(a - b) for k in got for a, b in zip(got[k], want[k])) < 1e-9


def test_watchlist_symbols_lose_all_white_space(spark):
    rows = spark.createDataFrame([(1, "\taaa \r\n"), (1, "AAA")], "watchlist_id long, symbol string")
    assert [r.symbol for r in watchlist_entries(rows).collect()] == ["AAA"]
