"""Small helpers around running streams: previews and per-batch progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

PROGRESS = "batch_id long, input_rows long, rows_per_second double, duration_ms long"


def preview_stream(stream: DataFrame, rows: int = 20, sink=print, *, checkpoint: str,
                   available_now: bool = False) -> StreamingQuery:
    """Show at most ``rows`` rows of every micro-batch, for looking at a live topic.

    Only the bounded sample of each batch reaches the driver.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        for row in batch.limit(rows).collect():
            sink(batch_id, row)

    writer = stream.writeStream.foreachBatch(show).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def query_progress(spark: SparkSession, query: StreamingQuery) -> DataFrame:
    """Per-batch progress Spark reports for a query: rows read, rate and trigger duration."""
    rows = []
    for p in query.recentProgress:
        rows.append((int(p["batchId"]), int(p.get("numInputRows", 0)),
                     float(p.get("processedRowsPerSecond", 0.0) or 0.0),
                     int((p.get("durationMs") or {}).get("triggerExecution", 0))))
    return spark.createDataFrame(rows, PROGRESS)
