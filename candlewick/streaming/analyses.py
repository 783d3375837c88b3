"""The four live analyses over the ingested bars table.

Each analysis is a streaming query over the bars the ingest stores (only
bars that were on time for their file's watermark). Event time is the bar
time; a 2-minute watermark closes windows, append mode emits every window
exactly once after the watermark passes its end, and the state lives in the
query's checkpoint, so a restart resumes where it stopped.

* SMA, profit and volume are Spark window aggregations (the leader of a
  window is a second aggregation over the first one's output).
* RSI keeps each symbol's smoothed averages as state across micro-batches
  with ``transformWithStateInPandas`` (see ``streaming.rsi``).
* State lives in RocksDB, on the executors' disks, so it may outgrow their heap.

Results are appended per micro-batch to a folder partitioned by window date;
profit and volume also write one report file per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candlewick.operators import leaders as L
from candlewick.operators import windows as W
from candlewick.sinks.reports import report_line, write_reports
from candlewick.streaming.ingest import BARS_SCHEMA
from candlewick.streaming.tables import table_path, with_batch_column

WATERMARK_DELAY = "2 minutes"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def bars_stream(spark: SparkSession, root: str) -> DataFrame:
    """The on-time ingested bars as a stream, watermarked on bar time.

    Duplicates can only come from a retried ingest batch; dropping them on
    (symbol, ts) within the watermark keeps the analyses exactly-once. Every
    trigger takes all files there are: a part of an ingest batch would move the
    watermark past bars of the same batch that are still unread.
    """
    return (spark.readStream.schema(with_batch_column(BARS_SCHEMA)).parquet(table_path(root, "bars"))
            .where(~F.col("late"))
            .select("symbol", "ts", "open", "high", "low", "close", "volume")
            .withWatermark("ts", WATERMARK_DELAY)
            .dropDuplicates(["symbol", "ts"]))


def live_sma(bars: DataFrame) -> DataFrame:
    """Analysis 1 on a stream: SMA per symbol, 10-minute windows every 5 minutes."""
    return W.sma(bars)


def live_top_profit(bars: DataFrame) -> DataFrame:
    """Analysis 2 on a stream: the most profitable symbol per window."""
    return W.flatten_window(L.top_profit(W.window_profit_grouped(bars)))


def live_top_volume(bars: DataFrame) -> DataFrame:
    """Analysis 4 on a stream: the most traded symbol per tumbling window."""
    return W.flatten_window(L.top_volume(W.window_volume_grouped(bars)))


def _results_writer(results_path: str, reports_path: str | None, kind: str | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        if reports_path is None:
            write_results(batch, batch_id)
            return
        batch = batch.persist()  # results and reports come from one run of the batch
        try:
            write_results(batch, batch_id)
            value = "profit" if kind == "profit" else "volume"
            reports = batch.select(F.lit(kind).alias("kind"), "window_end",
                                   report_line(F.lit(kind), F.col("symbol"),
                                               F.col(value).cast("double"),
                                               F.col("window_end")).alias("line"))
            write_reports(reports, reports_path)
        finally:
            batch.unpersist()

    def write_results(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("window_date", F.to_date("window_start"))
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("window_date", "batch_id").parquet(results_path))
    return write


def start_analysis(results: DataFrame, results_path: str, checkpoint: str,
                   reports_path: str | None = None, kind: str | None = None,
                   available_now: bool = False,
                   processing_time: str = "60 seconds") -> StreamingQuery:
    """Run one analysis, appending finished windows to ``results_path``.

    Writes are per micro-batch and idempotent (the batch id is a partition),
    and the query is checkpointed: a restart resumes with the same result.
    """
    writer = (results.writeStream.outputMode("append")
              .foreachBatch(_results_writer(results_path, reports_path, kind))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return start_with_rocksdb(writer, results.sparkSession)


def start_with_rocksdb(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query with its state in RocksDB; others in the session keep their store."""
    usual = spark.conf.get(STATE_STORE_KEY)
    spark.conf.set(STATE_STORE_KEY, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE_KEY, usual)


def read_results(spark: SparkSession, results_path: str) -> DataFrame:
    """Finished windows of an analysis, without the bookkeeping columns."""
    return spark.read.parquet(results_path).drop("window_date", "batch_id")
