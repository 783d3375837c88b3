"""The mean of the last n closes against a plain version, however the history is cut."""

import datetime as dt
import random

import pytest

from candlewick.operators.sequence import sma_periods


@pytest.mark.parametrize(("periods", "chunk_steps"), [(1, 5), (3, 4), (10, 7), (10, 43_200), (25, 3)])
def test_moving_means_equal_plain_version(spark, periods, chunk_steps):
    rng, start = random.Random(periods), dt.datetime(2024, 1, 2, 14, 30)
    bars = {s: [(m, rng.randrange(10_000, 90_000)) for m in range(120) if rng.random() < share]
            for s, share in (("AAA", 0.9), ("BBB", 0.2), ("CCC", 0.03))}
    rows = [(s, start + dt.timedelta(minutes=m), f"{c / 10_000:.4f}") for s, held in bars.items() for m, c in held]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "symbol string, ts timestamp, close string").selectExpr(
        "symbol", "ts", "cast(close as decimal(18,4)) as close")
    got = {(r.symbol, r.ts): r.sma for r in sma_periods(table, periods, chunk_steps).collect()}
    want = {(s, start + dt.timedelta(minutes=held[k][0])): sum(c for _, c in held[k - periods + 1:k + 1]) / 10_000 / periods
            for s, held in bars.items() for k in range(periods - 1, len(held))}
    assert got == want
