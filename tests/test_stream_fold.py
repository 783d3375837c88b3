"""The live RSI fold gives the same averages however the watermark advances."""

from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.operators.rsi import smooth_windows
from candlewick.streaming.rsi import MINUTE_US, fold_ready_windows

LENGTH = 10 * MINUTE_US
BASE = 1_704_205_800_000_000  # 2024-01-02 14:30 UTC in microseconds


def fold_in_steps(bars, cuts):
    first = min(bars)
    rows, next_start, avg = [], None, None
    for watermark in cuts:
        kept = {t: c for t, c in bars.items() if next_start is None or t >= next_start}
        out, next_start, avg = fold_ready_windows(kept, first, next_start, watermark, LENGTH, 10,
                                                  avg)
        rows.extend(out)
    return rows


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(0, 90), st.integers(-500, 500), min_size=1, max_size=40),
       st.lists(st.integers(0, 120), max_size=6))
def test_stepwise_fold_equals_one_fold(minutes, steps):
    bars = {BASE + m * MINUTE_US + (m % 3) * 1_000_000: c for m, c in minutes.items()}
    end = BASE + 200 * MINUTE_US
    cuts = sorted(BASE + s * MINUTE_US for s in steps) + [end]
    assert fold_in_steps(bars, cuts) == fold_in_steps(bars, [end])


def test_fold_matches_window_smoothing():
    bars = {BASE + m * MINUTE_US: c for m, c in enumerate([100, -200, 0, 300, -100, 50])}
    rows = fold_in_steps(bars, [BASE + 100 * MINUTE_US])
    starts = sorted({s for s in range(BASE - 9 * MINUTE_US, BASE + 6 * MINUTE_US, MINUTE_US)
                     if s >= BASE})
    gains = [sum(c for t, c in bars.items() if s <= t < s + LENGTH and c > 0) / 10_000
             for s in starts]
    losses = [sum(-c for t, c in bars.items() if s <= t < s + LENGTH and c < 0) / 10_000
              for s in starts]
    avg_gain, avg_loss = smooth_windows(gains, losses, 10)
    assert [r[0] for r in rows] == starts
    assert [r[2] for r in rows] == avg_gain and [r[3] for r in rows] == avg_loss
