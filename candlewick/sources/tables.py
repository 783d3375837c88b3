"""Stored tables, read by name from a folder of parquet files.

Reading through ``spark.read.parquet`` keeps Catalyst's column pruning and
filter pushdown: each operator selects only the columns it needs and the
scan reads nothing more.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PRICE = "decimal(18,4)"

TICK_COLUMNS = ["trade_id", "symbol", "ts", "seq", "price", "size", "venue",
                "cond", "received_at"]
BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Stored one-minute bars as the vendor feed delivered them (with repeats)."""
    return read_table(spark, folder, "minute_bars")


def ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Trade prints in delivery order (with re-deliveries)."""
    return read_table(spark, folder, "ticks")


def snapshot_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The poller's output folder as a table: file_name, modified_at, line."""
    return read_table(spark, folder, "snapshot_lines")


def quote_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Raw vendor responses, one per fetch."""
    return read_table(spark, folder, "quote_payloads")


def watchlists(spark: SparkSession, folder: str) -> DataFrame:
    """User lists of symbols, one row per entry, symbols as typed."""
    return read_table(spark, folder, "watchlists")


def whole_number(text: Column) -> Column:
    """Text of an optionally signed integer as BIGINT, else null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]{1,18}$"),
                  trimmed.cast("bigint"))


def events_as_ticks(events: DataFrame) -> DataFrame:
    """Read an event log as a stand-in trade feed.

    symbol = event_type, ts = the event time read as UTC, price = value as a
    four-decimal price, size = integer field ``k`` of the JSON ``props``
    (null when absent or not an integer), seq = event_id as the tie-breaker.
    Rows without a symbol, time or value are dropped; repeats are kept.
    """
    return (events
            .where(F.col("event_type").isNotNull() & F.col("ts").isNotNull()
                   & F.col("value").isNotNull())
            .select(F.col("event_type").alias("symbol"),
                    F.col("ts").cast("timestamp").alias("ts"),
                    F.col("event_id").alias("seq"),
                    F.col("value").cast(PRICE).alias("price"),
                    F.col("value").alias("raw_value"),
                    whole_number(F.get_json_object("props", "$.k")).alias("size")))


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` read as a file stream (new files become new rows).

    The table may be one file or a folder of part files. A stream can't start at
    a single file, so the path is a pattern that only this table matches.
    """
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(folder, f"{name}.parque[t]"))
