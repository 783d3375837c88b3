"""Exponential smoothing of long histories, as a parallel scan over chunks.

avg = prev * (n - 1) / n + value / n is a linear map of ``prev``. Within a chunk the
averages that start from zero are sums of values that fade with age, found in a few
array passes. A chunk as a whole scales what came before and adds its last average;
those maps, one small row per chunk, are put together in order to tell the average
that each chunk starts from. Nothing is looked at twice and no rows are copied.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick._shipping import ship_with_tasks

#: A chunk's times and its averages as if nothing came before.
SCANNED = "struct<t:array<long>,gain:array<double>,loss:array<double>>"


def lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both fields of lists of pairs, one after another, and where each list begins."""
    cuts = np.asarray(column.offsets, np.int64)
    first, second = (column.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    return first, second, cuts


def fading_sums(values: np.ndarray, keep: float) -> np.ndarray:
    """sum[i] = values[i] + keep * sum[i - 1], each pass joining spans twice as long."""
    sums, span = values.astype(np.float64), 1
    while span < len(sums) and keep > 0:
        sums[span:] = sums[span:] + keep * sums[:-span]
        span, keep = 2 * span, keep * keep
    return sums


def decayed_sums(chunks: list[tuple[np.ndarray, np.ndarray, np.ndarray]], periods: int) -> pa.Array:
    """Smooth each chunk's gains and losses on their own."""
    keep = 1 - 1 / periods
    cuts = pa.array(np.concatenate([[0], np.cumsum([len(c[0]) for c in chunks])]), pa.int32())
    columns = [np.concatenate([np.empty(0, np.int64), *(c[0] for c in chunks)]).astype(np.int64)]
    columns += [np.concatenate([np.empty(0), *(fading_sums(c[k] / periods, keep) for c in chunks)]) for k in (1, 2)]
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(cuts, pa.array(c)) for c in columns],
                                      ["t", "gain", "loss"])


def _put_together(periods: int):
    """Add to each chunk's own averages what the average before the chunk has left."""
    keep = 1 - 1 / periods

    def run(scanned: pa.Array, start: pa.Array, earlier: pa.Array, offset: pa.Array) -> pa.Array:
        cuts = np.asarray(scanned.field("t").offsets, np.int64)
        sizes = np.diff(cuts)
        before = {"gain": [], "loss": []}
        for held, maps in zip(start.to_pylist(), earlier.to_pylist(), strict=True):
            for name, values in before.items():
                value = held[name]
                for chunk in maps:
                    value = value * chunk["keep"] + chunk[name]
                values.append(value)
        at = np.arange(cuts[-1] - cuts[0]) - np.repeat(cuts[:-1] - cuts[0], sizes)
        fade = keep ** (at + 1.0)
        averages = [scanned.field(name).flatten().to_numpy() + np.repeat(values, sizes) * fade
                    for name, values in before.items()]
        position = at + np.repeat(offset.to_numpy(), sizes)
        rows = pa.StructArray.from_arrays([scanned.field("t").flatten(), *map(pa.array, (position, *averages))],
                                          ["t", "position", "avg_gain", "avg_loss"])
        return pa.ListArray.from_arrays(pa.array(cuts - cuts[0], pa.int32()), rows)
    return once(run, "array<struct<t:long,position:long,avg_gain:double,avg_loss:double>>")


def once(run: Callable[..., pa.Array], returns: str) -> Callable[..., Column]:
    """``run`` as an Arrow function that the optimiser may not repeat for a filter or a second use."""
    return F.arrow_udf(run, returns).asNondeterministic()


def smoothed(chunks: DataFrame, periods: int) -> DataFrame:
    """Rows (symbol, t, position, avg_gain, avg_loss) from chunks (symbol, chunk, scanned, start).

    ``start`` is a struct (gain, loss), the averages held before the symbol's first value.
    Rows come in no order; ``position`` counts from 0.
    """
    size = F.size("scanned.t")
    earlier = Window.partitionBy("symbol").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    last = F.struct(F.pow(F.lit(1 - 1 / periods), size).alias("keep"), F.element_at("scanned.gain", -1).alias("gain"),
                    F.element_at("scanned.loss", -1).alias("loss"))
    known = (chunks.where(size > 0).withColumn("last", last)
             .withColumn("earlier", F.collect_list("last").over(earlier))
             .withColumn("offset", F.coalesce(F.sum(size).over(earlier), F.lit(0))))
    rows = _put_together(periods)("scanned", "start", "earlier", "offset")
    return known.select("symbol", F.explode(rows).alias("row")).select("symbol", "row.*")


ship_with_tasks(__name__)
