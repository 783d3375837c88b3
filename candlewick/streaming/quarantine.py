"""A monitoring table for the live feed: rejected snapshot records by what they lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from candlewick.functions.clock import NEW_YORK
from candlewick.sources.snapshots import lacking, snapshot_elements
from candlewick.streaming.tables import ensure_table, with_batch_column, write_batch

COUNTS_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("modified_at", TimestampType()),
    StructField("reason", StringType()), StructField("n_rejected", LongType())])


def reject_counts(lines: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Rejected records per file and reason; a file without rejects gives no row."""
    return (snapshot_elements(lines, tz).where(F.col("reason").isNotNull())
            .groupBy("file_name", "modified_at", lacking(F.col("reason")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("n_rejected")))


def start_quarantine_counts(lines: DataFrame, table: str, checkpoint: str, tz: str = NEW_YORK,
                            available_now: bool = False,
                            processing_time: str = "60 seconds") -> StreamingQuery:
    """Append each micro-batch's reject counts to ``table``.

    ``lines`` is a file stream of (file_name, modified_at, line). A batch that runs
    again after a failure replaces its own rows, so no file counts twice.
    """
    ensure_table(lines.sparkSession, table, COUNTS_SCHEMA)
    writer = (lines.writeStream
              .foreachBatch(lambda df, batch_id: write_batch(reject_counts(df, tz), table, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()


def read_quarantine_counts(spark: SparkSession, table: str) -> DataFrame:
    """All counts so far: file_name, modified_at, reason, n_rejected."""
    return spark.read.schema(with_batch_column(COUNTS_SCHEMA)).parquet(table).drop("batch_id")
