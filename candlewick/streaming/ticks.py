"""Keep a one-minute bars table current from the trade feed.

Trades arrive as a stream in delivery order. Each micro-batch:

1. drops prints without price or size and prints delivered more than
   ``max_delay`` after they were made;
2. keeps one delivery per trade_id: the earliest in the batch (ties to the
   smallest seq, ts, symbol, price, size), and only if no earlier batch
   had that trade_id, whatever time it had then;
3. recomputes every (symbol, minute) bar that gained a trade from the
   batch's trades and those stored earlier for that minute, and writes it
   as a new revision.

Which trade_ids are known is the state of a streaming aggregation, hashed by
trade_id and kept in RocksDB: a batch looks up its own ids and reads no stored
trades for it. Trades are stored by UTC day, and earlier ones are looked up only in
the days that the batch has trades of.

The current table is the latest revision per (symbol, ts). A late or
repeated trade therefore revises its bar instead of being lost or counted
twice, and a restart (checkpoint + idempotent batch writes) neither loses
nor double counts trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from candlewick.operators.bars import ticks_to_bars
from candlewick.streaming.analyses import start_with_rocksdb
from candlewick.streaming.tables import (ensure_table, latest_version, table_path,
                                         with_batch_column, write_batch)

PRICE = DecimalType(18, 4)
TRADES_SCHEMA = StructType([
    StructField("trade_id", LongType()), StructField("symbol", StringType()),
    StructField("ts", TimestampType()), StructField("seq", LongType()),
    StructField("price", PRICE), StructField("size", LongType()),
    StructField("received_at", TimestampType()), StructField("minute", TimestampType()),
    StructField("day", IntegerType())])
BAR_SCHEMA = StructType([
    StructField("symbol", StringType()), StructField("ts", TimestampType()),
    StructField("open", PRICE), StructField("high", PRICE), StructField("low", PRICE),
    StructField("close", PRICE), StructField("volume", LongType()),
    StructField("n_trades", LongType())])
MAX_DELAY = "1 day"


def stored_trades(spark: SparkSession, root: str, days: list[int] | None = None) -> DataFrame:
    """Trades stored for these days (counted from 1970 in UTC), no other day is even listed; or all trades."""
    path, conf = table_path(root, "trades"), spark._jsc.hadoopConfiguration()
    names = [path] if days is None else [f"{path}/day={day}" for day in days]
    folders = [spark._jvm.org.apache.hadoop.fs.Path(name) for name in names]
    held = [f.toString() for f in folders if f.getFileSystem(conf).exists(f)]
    schema = with_batch_column(TRADES_SCHEMA)
    if not held:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*held)


def first_deliveries(ticks: DataFrame, max_delay: str = MAX_DELAY) -> DataFrame:
    """Usable trades of a stream, each once: in the batch that first had its trade_id.

    For update mode, where a trade_id comes out of the aggregation whenever it is delivered
    again; only at its first delivery does all it has seen stem from one batch. Trades without
    an id count as one trade.
    """
    usable = ticks.where(F.col("price").isNotNull() & F.col("size").isNotNull()
                         & (F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {max_delay}")))
    # In a stream this is the batch's own time, the same when the batch is run again.
    usable = usable.withColumn("_batch_time", F.current_timestamp())
    return (usable.groupBy("trade_id")
            .agg(F.min(F.struct("received_at", "seq", "ts", "symbol", "price", "size")).alias("_row"),
                 F.min("_batch_time").alias("_first"), F.max("_batch_time").alias("_last"))
            .where(F.col("_first") == F.col("_last")).select("trade_id", "_row.*"))


def process_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store one micro-batch of ``first_deliveries`` and revise the bars that gained a trade."""
    spark = batch.sparkSession
    day = F.floor(F.unix_seconds("ts") / 86400).cast("int")
    trades = batch.withColumn("minute", F.window("ts", "1 minute").start).withColumn("day", day).persist()
    try:
        write_batch(trades.select(*TRADES_SCHEMA.names), table_path(root, "trades"), batch_id, "day")
        days = sorted(r["day"] for r in trades.select("day").distinct().collect())
        earlier = stored_trades(spark, root, days).where(F.col("batch_id") < batch_id)
        bars = ticks_to_bars(trades_of_minutes(trades, earlier))
        write_batch(bars.select(*[f.name for f in BAR_SCHEMA.fields]), table_path(root, "bars"),
                    batch_id)
    finally:
        trades.unpersist()


def trades_of_minutes(trades: DataFrame, earlier: DataFrame) -> DataFrame:
    """New trades with the earlier ones of the same symbols and minutes; none without a symbol.

    Only earlier trades need looking up, so a first load or a new day joins nothing.
    """
    columns = ["symbol", "ts", "seq", "trade_id", "price", "size"]
    new = trades.where(F.col("symbol").isNotNull())
    if earlier.isEmpty():
        return new.select(*columns)
    touched = new.select("symbol", "minute").distinct()
    same_minutes = earlier.join(touched, ["symbol", "minute"], "left_semi")
    return new.select(*columns).unionByName(same_minutes.select(*columns))


def start_tick_bars(ticks: DataFrame, root: str, checkpoint: str,
                    available_now: bool = False,
                    processing_time: str = "60 seconds") -> StreamingQuery:
    """Start keeping ``root``'s bars table current from a stream of ticks rows."""
    spark = ticks.sparkSession
    ensure_table(spark, table_path(root, "bars"), BAR_SCHEMA)
    writer = (first_deliveries(ticks).writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, root))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return start_with_rocksdb(writer, spark)


def current_bars(spark: SparkSession, root: str) -> DataFrame:
    """The bars table as it stands: the latest revision of every (symbol, minute)."""
    return latest_version(spark, table_path(root, "bars"), BAR_SCHEMA, ["symbol", "ts"])
