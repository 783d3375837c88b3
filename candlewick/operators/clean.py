"""Cleaning: one row per bar and one row per trade.

Feeds deliver the same bar or trade more than once. Each duplicate group is
reduced to its minimum by an explicit ordering, so no group is ever
materialised whole. Repeated bars collapse map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAR_FIELDS = ["symbol", "ts", "open", "high", "low", "close", "volume",
              "arrival_ts", "source"]
TICK_FIELDS = ["trade_id", "symbol", "ts", "seq", "price", "size", "venue",
               "cond", "received_at"]


def first_by(df: DataFrame, keys: list[str], order: list[str],
             keep: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple.

    The minimum of one struct that starts with the ordering fields and
    carries the other kept fields after them picks the whole row, so each
    field travels once. Struct comparison orders nulls first, field by
    field, which is the tie rule the feeds call for; rows equal on every
    ordering field are then told apart by the remaining fields.
    """
    extra = [c for c in keep if c not in keys and c not in order]
    chosen = F.min(F.struct(*order, *extra)).alias("_row")
    return (df.groupBy(*keys).agg(chosen)
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in keep if c not in keys]))


def dedupe_bars(bars: DataFrame) -> DataFrame:
    """Count a re-fetched or corrected bar once.

    Drops bars without open or close, then keeps one row per (symbol, ts):
    the first that arrived, ties to the smallest source, open, close, high,
    low and volume. A later correction never replaces it. Idempotent.
    """
    usable = bars.where(F.col("open").isNotNull() & F.col("close").isNotNull())
    return first_by(usable, ["symbol", "ts"],
                    ["arrival_ts", "source", "open", "close", "high", "low",
                     "volume"],
                    BAR_FIELDS)


def clean_bars(minute_bars: DataFrame) -> DataFrame:
    """Deduplicated bars with only the OHLCV columns."""
    return dedupe_bars(minute_bars).select(
        "symbol", "ts", "open", "high", "low", "close", "volume")


BAR_INPUT_FIELDS = ["trade_id", "symbol", "ts", "seq", "price", "size", "received_at"]


def dedupe_ticks(ticks: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per trade_id: the earliest delivery.

    Drops trades without price or size; ties between deliveries go to the
    smallest seq, ts, symbol, price and size. ``fields`` limits the columns
    kept (and so read and shuffled); by default all trade columns are kept.

    Few trades repeat, so they are dealt out before they are sorted, over all
    shuffle partitions: sorting takes some twenty times the memory that trades
    take in a file, and partitions merged by file size would hold millions.
    """
    partitions = int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    usable = (ticks.where(F.col("price").isNotNull() & F.col("size").isNotNull())
              .repartition(partitions, "trade_id"))
    fields = fields or [c for c in TICK_FIELDS if c in ticks.columns]
    return first_by(usable, ["trade_id"],
                    ["received_at", "seq", "ts", "symbol", "price", "size"],
                    fields)
