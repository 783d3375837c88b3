"""Relative Strength Index over bars.

Three flavours, all with a period count ``periods`` (10 by default):

* ``rsi_window``: each sliding window on its own, gain and loss sums / periods.
* ``rsi_smoothed``: windows sliding every minute, each window's sums folded
  into the previous averages: avg = (prev * (periods - 1) + sum / periods) / periods.
* ``rsi_wilder``: Wilder's smoothing over single bars, seeded by the mean of
  the first ``periods`` changes: avg = (prev * (periods - 1) + change) / periods.
  The change is close - open within a bar, or close - previous close.

A symbol's history is cut into chunks of time that hold a bounded number of steps, one
row each. Window sums are running sums over a chunk, so a bar isn't copied into every
window that holds it; only bars just before a border also join the next chunk.

Smoothing is a linear map of the average before it, so a chunk is smoothed as if
nothing came before, and the whole chunk is one map too: it scales what came before
and adds its own last average. Putting the maps of a symbol's earlier chunks together
gives the average each chunk starts from (``operators.smoothing``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick._shipping import ship_with_tasks
from candlewick.functions.rsi import rsi_value, rsi_zone
from candlewick.operators.smoothing import SCANNED, decayed_sums, lists, once, smoothed

RSI_WINDOW = ("10 minutes", "1 minute")
PERIODS = 10
UNITS = 10_000  # prices carry four decimals: changes travel as exact integers
#: Slides of a window, or minutes of bars, that a chunk spans.
CHUNK_STEPS = 43_200


def bar_change(bars: DataFrame) -> DataFrame:
    """close - open of each bar, exact (decimal)."""
    return bars.select("symbol", "ts", (F.col("close") - F.col("open")).alias("change"))


def _micros(duration: str) -> int:
    return pd.Timedelta(duration).value // 1000


def steps_since_1970(micros: Column, step: int) -> Column:
    """Whole steps since 1970, rounded down; exact for negative times too."""
    return ((micros - F.pmod(micros, F.lit(step))) / step).cast("long")


def _window_sums(length: int, slide: int, chunk_steps: int, from_first: bool):
    """Sums of all windows whose last slide lies in the chunk, by running sums over its slides."""
    reach = -(-length // slide) - 1  # slides from a window's first to its last

    def sums(chunk: int, first: int, t: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, ...]:
        low, high = (t - length) // slide + 1, t // slide + 1
        base = low.min()
        totals = np.zeros((3, high.max() - base + 1), np.int64)
        for total, value in zip(totals, (np.ones_like(t), np.maximum(change, 0), np.maximum(-change, 0)), strict=True):
            np.add.at(total, low - base, value)
            np.subtract.at(total, high - base, value)
        n_bars, gain, loss = np.cumsum(totals, axis=1)
        window = base + np.arange(len(n_bars))
        owned = (n_bars > 0) & ((window + reach) // chunk_steps == chunk)
        if from_first:
            owned &= window * slide >= first
        return window[owned] * slide, n_bars[owned], gain[owned], loss[owned]
    return sums


def _chunked_bars(bars: DataFrame, length: int, slide: int, chunk_steps: int) -> DataFrame:
    """One row per symbol and chunk with the bars of the chunk's windows, and the symbol's first bar time."""
    t, reach = F.unix_micros("ts"), -(-length // slide) - 1
    first = steps_since_1970(steps_since_1970(t - length, slide) + 1 + reach, chunk_steps)
    last = steps_since_1970(steps_since_1970(t, slide) + reach, chunk_steps)
    change = ((F.col("close") - F.col("open")) * UNITS).cast("long")
    grouped = (bars.select("symbol", F.explode(F.sequence(first, last)).alias("chunk"), t.alias("t"),
                           F.coalesce(change, F.lit(0)).alias("change"))
               .groupBy("symbol", "chunk")
               .agg(F.collect_list(F.struct("t", "change")).alias("bars"), F.min("t").alias("_first")))
    so_far = Window.partitionBy("symbol").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    return grouped.withColumn("first", F.min("_first").over(so_far)).drop("_first")


def _per_chunk(sums, finish, returns: str) -> Column:
    """``finish`` applied to the window sums of every chunk."""
    def run(chunk: pa.Array, first: pa.Array, bars: pa.Array) -> pa.Array:
        t, change, cuts = lists(bars)
        return finish([sums(c, f, t[i:j], change[i:j]) for c, f, i, j in zip(
            chunk.to_pylist(), first.to_pylist(), cuts[:-1], cuts[1:], strict=True)])
    return once(run, returns)("chunk", "first", "bars")


SUMS = "array<struct<start:long,n_bars:long,gain:long,loss:long>>"


def _as_rows(found: list[tuple[np.ndarray, ...]]) -> pa.Array:
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    cuts = np.concatenate([[0], np.cumsum([len(f[0]) for f in found])])
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(
        columns, ["start", "n_bars", "gain", "loss"]))


def gain_loss(bars: DataFrame, length: str = RSI_WINDOW[0], slide: str = RSI_WINDOW[1],
              require_both: bool = False, warmed_up: bool = False, chunk_steps: int = CHUNK_STEPS) -> DataFrame:
    """Sum of gains and of loss magnitudes per symbol and sliding window.

    Flat bars add to neither. With ``require_both`` only windows in which the
    symbol both gained and lost are kept; with ``warmed_up`` only those that
    start at or after the symbol's first bar.
    """
    span, step = _micros(length), _micros(slide)
    sums = _per_chunk(_window_sums(span, step, chunk_steps, warmed_up), _as_rows, SUMS)
    rows = _chunked_bars(bars, span, step, chunk_steps).select("symbol", F.explode(sums).alias("w"))
    out = rows.select(F.timestamp_micros("w.start").alias("window_start"),
                      F.timestamp_micros(F.col("w.start") + span).alias("window_end"), "symbol",
                      (F.col("w.gain") / UNITS).alias("gain_sum"), (F.col("w.loss") / UNITS).alias("loss_sum"), "w.n_bars")
    if require_both:
        out = out.where((F.col("gain_sum") > 0) & (F.col("loss_sum") > 0))
    return out


def rsi_window(bars: DataFrame, periods: int = PERIODS, length: str = RSI_WINDOW[0],
               slide: str = RSI_WINDOW[1]) -> DataFrame:
    """RSI of each window on its own: averages are the window sums / periods."""
    return (gain_loss(bars, length, slide, warmed_up=True)
            .withColumn("avg_gain", F.col("gain_sum") / periods)
            .withColumn("avg_loss", F.col("loss_sum") / periods)
            .withColumn("rsi", rsi_value(F.col("avg_gain"), F.col("avg_loss")))
            .select("window_start", "window_end", "symbol", "avg_gain", "avg_loss", "rsi"))


def smooth_windows(gain_sum: list, loss_sum: list, periods: int):
    """Averages over consecutive windows: first sum / n, then (prev * (n-1) + sum / n) / n."""
    ag = gain_sum[0] / periods
    al = loss_sum[0] / periods
    out_g, out_l = [ag], [al]
    for g, l in zip(gain_sum[1:], loss_sum[1:]):
        ag = (ag * (periods - 1) + g / periods) / periods
        al = (al * (periods - 1) + l / periods) / periods
        out_g.append(ag)
        out_l.append(al)
    return out_g, out_l


def rsi_smoothed(bars: DataFrame, periods: int = PERIODS, length: str = RSI_WINDOW[0],
                 slide: str = RSI_WINDOW[1], chunk_steps: int = CHUNK_STEPS) -> DataFrame:
    """Smoothed RSI per symbol over sliding windows, after warm-up."""
    span, step = _micros(length), _micros(slide)

    def smooth(found: list[tuple[np.ndarray, ...]]) -> pa.Array:
        return decayed_sums([(start, gain / UNITS / periods, loss / UNITS / periods) for start, _, gain, loss in found],
                            periods)

    scanned = _per_chunk(_window_sums(span, step, chunk_steps, True), smooth, SCANNED)
    chunks = (_chunked_bars(bars, span, step, chunk_steps).select("symbol", "chunk", scanned.alias("scanned"))
              .where(F.size("scanned.t") > 0))
    # The first window's average is its sum / n, as if the average before it had been the same.
    start = F.struct(*[(F.get(f"scanned.{c}", F.lit(0)) * periods).alias(c) for c in ("gain", "loss")])
    so_far = Window.partitionBy("symbol").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    rows = smoothed(chunks.withColumn("start", F.first(start).over(so_far)), periods)
    return rows.select(F.timestamp_micros("t").alias("window_start"),
                       F.timestamp_micros(F.col("t") + span).alias("window_end"), "symbol", "avg_gain", "avg_loss",
                       rsi_value(F.col("avg_gain"), F.col("avg_loss")).alias("rsi"))


def _wilder_scan(periods: int, close_to_close: bool):
    """Smooth the changes of each chunk in time order; the first changes of the chunk come along."""
    def run(bars: pa.Array, before: pa.Array) -> pa.Array:
        t, value, cuts = lists(bars)
        changes = []
        for i, j, last in zip(cuts[:-1], cuts[1:], before.to_pylist(), strict=True):
            order = np.argsort(t[i:j], kind="stable")
            at, own = t[i:j][order], value[i:j][order]
            if close_to_close:  # a symbol's first bar has no change
                own = np.diff(own, prepend=own[:1] if last is None else last)
                at, own = (at[1:], own[1:]) if last is None else (at, own)
            changes.append((at, own))
        scanned = decayed_sums([(at, np.maximum(c, 0) / UNITS, np.maximum(-c, 0) / UNITS) for at, c in changes], periods)
        heads = pa.array([c[:periods] for _, c in changes], pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([scanned, heads], ["scanned", "head"])
    return once(run, f"struct<scanned:{SCANNED},head:array<long>>")


def rsi_wilder(bars: DataFrame, periods: int = PERIODS, basis: str = "intrabar",
               chunk_steps: int = CHUNK_STEPS) -> DataFrame:
    """Wilder's RSI per symbol and bar, from the ``periods``-th change on.

    ``basis`` is 'intrabar' (close - open of each bar) or 'close_to_close'
    (close - previous close; the first bar has no change). Chunks span
    ``chunk_steps`` minutes.
    """
    if basis not in ("intrabar", "close_to_close"):
        raise ValueError(f"unknown basis {basis!r}")
    across = basis == "close_to_close"
    value = F.col("close") if across else F.col("close") - F.col("open")
    t = F.unix_micros("ts")
    grouped = (bars.select("symbol", steps_since_1970(t, chunk_steps * _micros("1 minute")).alias("chunk"), t.alias("t"),
                           (value * UNITS).cast("long").alias("value"))
               .groupBy("symbol", "chunk")
               .agg(F.collect_list(F.struct("t", "value")).alias("bars"), F.max_by("value", "t").alias("last")))
    in_order = Window.partitionBy("symbol").orderBy("chunk")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    found = (grouped.withColumn("before", F.lag("last").over(in_order))
             .withColumn("found", _wilder_scan(periods, across)("bars", "before"))
             .select("symbol", "chunk", "found.scanned", "found.head"))
    # Only chunks up to the one with the n-th change tell the seed; later ones repeat it.
    found = found.withColumn("n_so_far", F.sum(F.size("scanned.t")).over(so_far))
    early = F.when(F.col("n_so_far") - F.size("scanned.t") < periods, F.col("head"))
    found = found.withColumn("first", F.slice(F.flatten(F.collect_list(early).over(so_far)), 1, periods))
    # The seed is the mean of the first n changes, whereas plain smoothing weighs them down with age: make up
    # for the difference as an average held before the first change.
    keep = 1 - 1 / periods

    def missing(sign: int) -> Column:
        short = F.transform("first", lambda c, i: F.greatest(c * sign, F.lit(0)) / UNITS / periods * (
            1 - F.pow(F.lit(keep), periods - 1 - i)))
        return F.aggregate(short, F.lit(0.0), lambda a, b: a + b) / (keep ** periods or 1.0)

    start = F.struct(missing(1).alias("gain"), missing(-1).alias("loss"))
    rows = smoothed(found.select("symbol", "chunk", "scanned", start.alias("start")), periods)
    return rows.where(F.col("position") >= periods - 1).select(
        "symbol", F.timestamp_micros("t").alias("ts"), "avg_gain", "avg_loss",
        rsi_value(F.col("avg_gain"), F.col("avg_loss")).alias("rsi"))


def with_zone(rsi_rows: DataFrame) -> DataFrame:
    """Add the overbought / oversold / neutral mark of each RSI value."""
    return rsi_rows.withColumn("zone", rsi_zone(F.col("rsi")))


def zone_counts(zoned: DataFrame) -> DataFrame:
    """Rows per (symbol, zone), null zone included, and their share of the symbol."""
    per_zone = zoned.groupBy("symbol", "zone").agg(F.count(F.lit(1)).alias("n_windows"))
    total = F.sum("n_windows").over(Window.partitionBy("symbol"))  # of one row per zone
    return per_zone.withColumn("share", F.col("n_windows") / total)


ship_with_tasks(__name__)
