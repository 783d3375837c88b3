"""Reject counts of the live feed, over several batches and a restart."""

import datetime as dt
import json
import os

from candlewick.streaming.quarantine import read_quarantine_counts, start_quarantine_counts

SCHEMA = "file_name string, modified_at timestamp, line string"
PRICES = {"open": "1", "high": "1", "low": "1", "close": "1", "volume": "1"}
GOOD = {"symbol": "A", "timestamp": "2024-01-02 10:00:00", "priceData": PRICES}


def without(*path):
    element = json.loads(json.dumps(GOOD))
    inner = element
    for key in path[:-1]:
        inner = inner[key]
    del inner[path[-1]]
    return element


# Deliberately broken records, made up for this test.
FILES = {
    "a": [GOOD, without("symbol"), GOOD | {"symbol": 7}, 5, without("timestamp")],
    "b": [without("priceData"), without("priceData", "low"), without("priceData", "volume"), without("symbol")],
    "c": [],
    "d": "[{",
}
EXPECTED = {("a", "symbol"): 3, ("a", "timestamp"): 1, ("b", "price"): 2, ("b", "volume"): 1, ("b", "symbol"): 1,
            ("d", "line"): 1}


def test_counts_survive_a_restart(spark, scratch_dir):
    landing, table = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "counts")
    for names in ("ab", "cd"):
        rows = [(n, dt.datetime(2024, 1, 2), FILES[n] if isinstance(FILES[n], str) else json.dumps(FILES[n]))
                for n in names]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        start_quarantine_counts(stream, table, os.path.join(scratch_dir, "ck"), available_now=True).awaitTermination()
    rows = read_quarantine_counts(spark, table).collect()
    assert len(rows) == len(EXPECTED)
    assert {(r.file_name, r.reason): r.n_rejected for r in rows} == EXPECTED
