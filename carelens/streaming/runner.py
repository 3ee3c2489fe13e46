"""Starting and draining streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def append_to_parquet(df: DataFrame, path: str, checkpoint: str, query_name: str | None = None,
                      available_now: bool = True, partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder (exactly-once through the sink's log)."""
    w = (df.writeStream.format("parquet").outputMode("append")
         .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def drain(*queries: StreamingQuery) -> None:
    """Wait for availableNow queries to finish and surface their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")
