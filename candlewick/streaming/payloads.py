"""Live load of vendor responses into a bars table.

Each micro-batch of responses is flattened into bars (``sources.payloads``);
bodies without a series (rate-limit notes, errors, null or truncated
bodies) are counted per batch. Within the batch the earliest fetch wins per
(symbol, interval, ts), ties to the smallest payload_id, and keys already
stored are never replaced, so a later fetch never changes a stored bar.
Writes are idempotent per batch id and the query is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DecimalType, LongType, StringType, StructField, StructType,
                               TimestampType)

from candlewick.sources.payloads import ingest_payload_bars, payload_series, series_entries
from candlewick.streaming.tables import (ensure_table, merge_first_wins, table_path,
                                         with_batch_column, write_batch)

PRICE = DecimalType(18, 4)
PAYLOAD_BARS_SCHEMA = StructType([
    StructField("symbol", StringType()), StructField("interval", StringType()),
    StructField("ts", TimestampType()), StructField("open", PRICE),
    StructField("high", PRICE), StructField("low", PRICE), StructField("close", PRICE),
    StructField("volume", LongType()), StructField("payload_id", LongType()),
    StructField("fetched_at", TimestampType())])
COUNTS_SCHEMA = StructType([
    StructField("n_payloads", LongType()), StructField("n_no_series", LongType()),
    StructField("n_notes", LongType()), StructField("n_bad_entries", LongType()),
    StructField("n_new_bars", LongType())])


def process_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Load one micro-batch of responses.

    Bodies are parsed once: the parsed series are kept for the batch and
    both the counts and the entries are derived from them.
    """
    series = payload_series(batch).persist()
    entries = series_entries(series).persist()
    try:
        counts = series.agg(
            F.count(F.lit(1)).alias("n_payloads"),
            F.sum(F.when(F.col("series").isNull(), 1).otherwise(0)).alias("n_no_series"),
            F.sum(F.when(F.col("note").isNotNull(), 1).otherwise(0)).alias("n_notes")).first()
        n_bad = entries.where(~F.col("valid")).count()
        bars = ingest_payload_bars(entries.where("valid").select(
            "payload_id", "interval", "symbol", "ts", "open", "high", "low", "close", "volume",
            "fetched_at"))
        stored = merge_first_wins(bars, ["symbol", "interval", "ts"],
                                  table_path(root, "bars"), PAYLOAD_BARS_SCHEMA, batch_id,
                                  prune_col="ts")
        row = batch.sparkSession.range(1).select(
            F.lit(counts["n_payloads"]).cast("long").alias("n_payloads"),
            F.lit(counts["n_no_series"] or 0).cast("long").alias("n_no_series"),
            F.lit(counts["n_notes"] or 0).cast("long").alias("n_notes"),
            F.lit(n_bad).cast("long").alias("n_bad_entries"),
            F.lit(stored.count()).cast("long").alias("n_new_bars"))
        write_batch(row, table_path(root, "counts"), batch_id)
    finally:
        entries.unpersist()
        series.unpersist()


def start_payload_ingest(payloads: DataFrame, root: str, checkpoint: str,
                         available_now: bool = False,
                         processing_time: str = "60 seconds") -> StreamingQuery:
    """Start loading a stream of quote_payloads rows into ``root``."""
    spark = payloads.sparkSession
    ensure_table(spark, table_path(root, "bars"), PAYLOAD_BARS_SCHEMA)
    ensure_table(spark, table_path(root, "counts"), COUNTS_SCHEMA)
    writer = (payloads.writeStream
              .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, root))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()


def read_payload_bars(spark: SparkSession, root: str) -> DataFrame:
    """The loaded bars table: one row per (symbol, interval, ts), first fetch."""
    return (spark.read.schema(with_batch_column(PAYLOAD_BARS_SCHEMA))
            .parquet(table_path(root, "bars")).drop("batch_id"))


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch: responses, bodies without a series, notes, bad entries, new bars."""
    return (spark.read.schema(with_batch_column(COUNTS_SCHEMA))
            .parquet(table_path(root, "counts")))
