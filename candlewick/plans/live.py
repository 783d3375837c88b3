"""Jobs that run a stream over stored tables until everything is processed.

The stored table is read as a file stream, processed with the same
micro-batch logic a live feed uses, and the resulting table is returned.
Checkpoints and outputs go to a fresh folder under the session's
checkpoint root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from candlewick.session import run_folder, use_utc
from candlewick.sources.tables import table_stream
from candlewick.streaming.payloads import read_counts, read_payload_bars, start_payload_ingest
from candlewick.streaming.ticks import current_bars, start_tick_bars


def ingest_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Load stored responses into a bars table keyed (symbol, interval, ts), first fetch wins."""
    use_utc(spark)
    run = run_folder(spark, "ingest_payloads")
    query = start_payload_ingest(table_stream(spark, folder, "quote_payloads"),
                                 os.path.join(run, "tables"), os.path.join(run, "checkpoint"),
                                 available_now=True)
    query.awaitTermination()
    return read_payload_bars(spark, os.path.join(run, "tables"))


def payload_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch of the payload load: responses, bodies without a series, rate-limit
    or error notes, dropped entries and newly stored bars."""
    use_utc(spark)
    run = run_folder(spark, "payload_counts")
    query = start_payload_ingest(table_stream(spark, folder, "quote_payloads"),
                                 os.path.join(run, "tables"), os.path.join(run, "checkpoint"),
                                 available_now=True)
    query.awaitTermination()
    return read_counts(spark, os.path.join(run, "tables")).select(
        "batch_id", "n_payloads", "n_no_series", "n_notes", "n_bad_entries", "n_new_bars")


def stream_ticks_to_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a one-minute bars table current from the trade feed; returns the final table."""
    use_utc(spark)
    run = run_folder(spark, "stream_ticks_to_bars")
    query = start_tick_bars(table_stream(spark, folder, "ticks"), os.path.join(run, "tables"),
                            os.path.join(run, "checkpoint"), available_now=True)
    query.awaitTermination()
    return current_bars(spark, os.path.join(run, "tables"))
