"""The analyses on hand-checkable bars (values computed with exact fractions)."""

import pytest
from golden import at, golden_bars

from candlewick.operators import leaders as L
from candlewick.operators import rsi as R
from candlewick.operators import windows as W

SMA = {  # window start: {symbol: sma}
    at(14, 25): {"AAA": 102.6, "BBB": 51.5, "CCC": 20.2, "DDD": 77.0, "EEE": 10.0},
    at(14, 30): {"AAA": 103.4, "BBB": 52.75, "CCC": 20.1, "DDD": 74.5, "EEE": 10.0},
    at(14, 35): {"AAA": 104.142857, "BBB": 54.5, "CCC": 20.0, "DDD": 71.0, "EEE": 10.0},
    at(14, 40): {"AAA": 104.0, "BBB": 55.75, "CCC": 20.0, "DDD": 68.5, "EEE": 10.0},
}
N_BARS = {at(14, 25): 5, at(14, 30): 10, at(14, 35): 7, at(14, 40): 2}
TOP_PROFIT = {at(14, 25): ("AAA", 1.0), at(14, 30): ("AAA", 0.6), at(14, 35): ("BBB", 0.5),
              at(14, 40): ("BBB", 0.5)}
NONE = None
RSI_WINDOW = {"AAA": [71.428571, 56.25, 56.25], "BBB": [100, 100, 100], "CCC": [50, 0, NONE],
              "DDD": [0, 0, 0], "EEE": [NONE, NONE, NONE]}
RSI_SMOOTHED = {"AAA": [71.428571, 69.718310, 68.219750], "BBB": [100, 100, 100],
                "CCC": [50, 47.368421, 47.368421], "DDD": [0, 0, 0], "EEE": [NONE, NONE, NONE]}
RSI_WILDER = {"AAA": [71.428571, 57.692308, 62.967581], "BBB": [100, 100, 100],
              "CCC": [50, 50, 50], "DDD": [0, 0, 0], "EEE": [NONE, NONE, NONE]}


def close(a, b):
    if b is None:
        return a is None
    return a is not None and abs(a - b) < 1e-6


def test_sma(spark):
    rows = W.sma(golden_bars(spark)).collect()
    assert len(rows) == 20
    for r in rows:
        assert close(r.sma, SMA[r.window_start][r.symbol])
        assert r.n_bars == N_BARS[r.window_start]


def test_top_profit(spark):
    rows = W.flatten_window(L.top_profit(W.window_profit_grouped(golden_bars(spark)))).collect()
    assert {r.window_start: (r.symbol, round(r.profit, 9)) for r in rows} == TOP_PROFIT


def test_no_winner_when_nothing_gains(spark):
    bars = golden_bars(spark, ["DDD", "EEE"])
    rows = W.flatten_window(L.top_profit(W.window_profit_grouped(bars))).collect()
    assert len(rows) == 4
    assert all(r.symbol is None and r.profit == 0.0 for r in rows)


def test_top_volume_ties_to_smallest_symbol(spark):
    rows = W.flatten_window(L.top_volume(W.window_volume_grouped(golden_bars(spark)))).collect()
    assert {r.window_start: (r.symbol, r.volume) for r in rows} == {
        at(14, 30): ("BBB", 3000), at(14, 40): ("BBB", 600)}


def _first_three(rows, key):
    out = {}
    for r in sorted(rows, key=lambda r: (r.symbol, r[key])):
        out.setdefault(r.symbol, []).append(r.rsi)
    return {s: v[:3] for s, v in out.items()}


@pytest.mark.parametrize("chunk_steps", [100_000, 3])
def test_rsi_window_and_smoothed(spark, chunk_steps):
    bars = golden_bars(spark)
    window = R.rsi_window(bars).collect()
    smoothed = R.rsi_smoothed(bars, chunk_steps=chunk_steps).collect()
    assert min(r.window_start for r in window) == at(14, 30)
    for got, want in ((_first_three(window, "window_start"), RSI_WINDOW),
                      (_first_three(smoothed, "window_start"), RSI_SMOOTHED)):
        for symbol, values in want.items():
            assert all(close(a, b) for a, b in zip(got[symbol], values)), (symbol, got[symbol])


@pytest.mark.parametrize("chunk_steps", [100_000, 4])
def test_rsi_wilder(spark, chunk_steps):
    rows = R.rsi_wilder(golden_bars(spark), chunk_steps=chunk_steps).collect()
    got = _first_three(rows, "ts")
    assert {r.ts for r in rows} == {at(14, 39), at(14, 40), at(14, 41)}
    for symbol, values in RSI_WILDER.items():
        assert all(close(a, b) for a, b in zip(got[symbol], values)), (symbol, got[symbol])


def test_gain_loss_both(spark):
    rows = R.gain_loss(golden_bars(spark), require_both=True).collect()
    kept = {(r.symbol, r.window_start) for r in rows
            if at(14, 30) <= r.window_start <= at(14, 32)}
    assert kept == {("AAA", at(14, 30)), ("AAA", at(14, 31)), ("AAA", at(14, 32)),
                    ("CCC", at(14, 30))}
    assert all(r.gain_sum > 0 and r.loss_sum > 0 for r in rows)
