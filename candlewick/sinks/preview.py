"""A quick look at results: the first rows of a table, or of every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def preview(df: DataFrame, rows: int = 10,
            processing_time: str = "60 seconds") -> StreamingQuery | None:
    """Print the first ``rows`` rows.

    A batch DataFrame is shown once. A streaming DataFrame starts a console
    query that prints the first rows of each micro-batch's output (append
    mode, so each finished window is printed once); the query is returned.
    """
    if not df.isStreaming:
        df.show(rows, truncate=False)
        return None
    return (df.writeStream.format("console").outputMode("append")
            .option("numRows", rows).option("truncate", False)
            .trigger(processingTime=processing_time).start())
