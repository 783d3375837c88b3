"""Smoothed RSI on a stream, with each symbol's averages and open bars kept as state.

Input: deduplicated, watermarked bars. New bars only join a symbol's state, hour by
hour. A timer at the end of its next window folds, once the watermark has passed it,
every window [s, s + 10 min) with a whole-minute start s at or after the symbol's
first bar that holds some of its bars, in start order:
avg = (prev * 9 + window_sum / 10) / 10, the first one avg = window_sum / 10.

Folding reads one hour of bars after another, hands out its windows and drops hours
that no open window needs. So a symbol's whole history may arrive at once: a task
holds an hour of it at a time, and the rest stays in the state store on disk. Timers
also flush a symbol that has gone quiet when the watermark moves on.

The state survives restarts through the query checkpoint, so averages resume instead
of starting from zero. It also holds the averages of the last window with an RSI,
which tell whether a window's zone is new to the symbol.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from candlewick._shipping import ship_with_tasks
from candlewick.functions.rsi import rsi_value, rsi_zone
from candlewick.operators.bars import watchlist_entries

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
UNITS = 10_000
AVERAGES_SCHEMA = ("first_ts long, next_start long, avg_gain double, avg_loss double, "
                   "last_gain double, last_loss double")
OUTPUT_SCHEMA = ("symbol string, window_start long, window_end long, avg_gain double, "
                 "avg_loss double, last_gain double, last_loss double")
NOT_STARTED = -1


def fold_ready_windows(bars: dict, first_ts: int, next_start: int | None, watermark: int,
                       length: int, periods: int, avg: tuple | None):
    """Fold the windows whose end is at or before ``watermark``.

    ``bars`` maps bar time (micros) to change (price units). Window sums
    come from prefix sums over the bars in time order. Returns the emitted
    rows, the next start to fold and the averages.
    """
    times = sorted(bars)
    gains, losses = [0], [0]
    for t in times:
        c = bars[t]
        gains.append(gains[-1] + (c if c > 0 else 0))
        losses.append(losses[-1] + (-c if c < 0 else 0))
    starts = set()
    for t in times:
        top = t - t % MINUTE_US
        for k in range(length // MINUTE_US):
            start = top - k * MINUTE_US
            if start > t - length and start >= first_ts:
                starts.add(start)
    rows = []
    for start in sorted(starts):
        if next_start is not None and start < next_start:
            continue
        if start + length > watermark:
            break
        lo = bisect_left(times, start)
        hi = bisect_left(times, start + length)
        gain_sum = (gains[hi] - gains[lo]) / UNITS
        loss_sum = (losses[hi] - losses[lo]) / UNITS
        if avg is None:
            avg = (gain_sum / periods, loss_sum / periods)
        else:
            avg = ((avg[0] * (periods - 1) + gain_sum / periods) / periods,
                   (avg[1] * (periods - 1) + loss_sum / periods) / periods)
        rows.append((start, start + length, avg[0], avg[1]))
        next_start = start + MINUTE_US
    return rows, next_start, avg


class SmoothedWindows(StatefulProcessor):
    """Folds each symbol's windows as the watermark closes them."""

    def __init__(self, length: int, periods: int):
        self.length, self.periods = length, periods

    def init(self, handle) -> None:
        self.handle = handle
        self.bars = handle.getMapState("bars", "hour long", "bars binary")
        self.averages = handle.getValueState("averages", AVERAGES_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        earliest = None
        for pdf in rows:
            bars = pdf[["t", "change_units"]].to_numpy(np.int64)
            for hour, part in pd.DataFrame(bars).groupby(bars[:, 0] // HOUR_US):
                held = self.bars.getValue((hour,)) if self.bars.containsKey((hour,)) else (b"",)
                self.bars.updateValue((hour,), (bytes(held[0]) + part.to_numpy().tobytes(),))
            earliest = min(int(bars[:, 0].min()), earliest or bars[0, 0])
        first_ts, *rest = self.averages.get() if self.averages.exists() else (
            earliest, NOT_STARTED, 0.0, 0.0, 0.0, 0.0)
        # Later batches may bring earlier bars that are still on time.
        first_ts = min(first_ts, int(earliest))
        self.averages.update((first_ts, *rest))
        self._wake(int(earliest), first_ts, rest[0])
        return iter(())

    def _wake(self, bar: int, first_ts: int, next_start: int) -> None:
        """Set a timer for the end of the next window that holds a bar of this time."""
        start = max(bar - bar % MINUTE_US - self.length + MINUTE_US, first_ts + -first_ts % MINUTE_US, next_start)
        self.handle.registerTimer((start + self.length) // 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        first_ts, next_start, *values = self.averages.get()
        avg, last = (None if next_start == NOT_STARTED else tuple(values[:2])), tuple(values[2:])
        hours = sorted(hour for hour, in self.bars.keys())
        loaded: dict[int, int] = {}
        waiting = None
        for hour, after in zip(hours, [*hours[1:], None]):
            if hour * HOUR_US >= watermark:
                waiting = hour * HOUR_US
                break
            for t, change in np.frombuffer(self.bars.getValue((hour,))[0], np.int64).reshape(-1, 2).tolist():
                if t >= next_start:
                    loaded.setdefault(t, change)
            # Windows that end before the next stored hour have all their bars.
            upto = watermark if after is None else min(watermark, after * HOUR_US)
            folded, start, avg = fold_ready_windows(loaded, first_ts, None if next_start == NOT_STARTED else next_start,
                                                    upto, self.length, self.periods, avg)
            if not folded:
                continue
            next_start, before = start, []
            for row in folded:
                before.append(last)
                if row[2] or row[3]:  # without both there is no RSI
                    last = row[2:]
            left = {t: change for t, change in loaded.items() if t >= next_start}
            for done in {t // HOUR_US for t in loaded} - {t // HOUR_US for t in left}:
                self.bars.removeKey((done,))
            loaded = left
            yield pd.DataFrame([(key[0], *row, *seen) for row, seen in zip(folded, before)],
                               columns=["symbol", "window_start", "window_end", "avg_gain", "avg_loss",
                                        "last_gain", "last_loss"])
        self.averages.update((first_ts, next_start, *(avg or (0.0, 0.0)), *last))
        if loaded or waiting is not None:
            self._wake(min(loaded, default=waiting), first_ts, next_start)

    def close(self) -> None:
        pass


def _closed_windows(bars: DataFrame, periods: int, length_minutes: int) -> DataFrame:
    change = ((F.col("close") - F.col("open")) * F.lit(UNITS)).cast("long")
    keyed = bars.select("symbol", F.unix_micros("ts").alias("t"), change.alias("change_units"),
                        "ts")
    folded = keyed.groupBy("symbol").transformWithStateInPandas(
        SmoothedWindows(length_minutes * MINUTE_US, periods), OUTPUT_SCHEMA, "append", "EventTime")
    return folded.select(F.timestamp_micros("window_start").alias("window_start"),
                         F.timestamp_micros("window_end").alias("window_end"), "symbol",
                         "avg_gain", "avg_loss",
                         rsi_value(F.col("avg_gain"), F.col("avg_loss")).alias("rsi"),
                         rsi_value(F.col("last_gain"), F.col("last_loss")).alias("last_rsi"))


def live_rsi(bars: DataFrame, periods: int = 10, length_minutes: int = 10) -> DataFrame:
    """Smoothed RSI rows for windows the watermark has closed.

    ``bars`` must be watermarked on ``ts`` and hold one row per (symbol, ts).
    """
    return _closed_windows(bars, periods, length_minutes).drop("last_rsi")


def live_watchlist_alerts(bars: DataFrame, watchlists: DataFrame, periods: int = 10,
                          length_minutes: int = 10) -> DataFrame:
    """Tell every watchlist when one of its symbols turns overbought or oversold.

    One row per list and closed window whose zone is not neutral and differs from
    the symbol's zone in its last window with an RSI; the first such window counts.
    ``watchlists`` is a stored table of entries as users typed them.
    """
    zone = rsi_zone(F.col("rsi"))
    turns = (_closed_windows(bars, periods, length_minutes)
             .where((zone != "neutral") & ~zone.eqNullSafe(rsi_zone(F.col("last_rsi")))))
    return (turns.join(watchlist_entries(watchlists), "symbol")
            .select("watchlist_id", "window_start", "window_end", "symbol", zone.alias("zone"), "rsi"))


ship_with_tasks(__name__)
