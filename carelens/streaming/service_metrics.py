"""Request count, failures, availability and latency per service and hour, kept
current while request lines stream in.

The query runs in update mode: each micro-batch writes the windows it changed,
tagged with the batch id, to its own folder. The current figures are the latest
row per (service, window). Windows fall out of the state once the 10-minute
event-time watermark passes them, so state stays bounded; lines later than the
watermark are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelens.functions.common import pct

WATERMARK = "10 minutes"
WINDOW = "1 hour"


def windowed_metrics(requests: DataFrame, watermark: str = WATERMARK, window: str = WINDOW) -> DataFrame:
    reqs = (requests.withWatermark("event_time", watermark)
            .dropDuplicatesWithinWatermark(["request_id"]))
    agg = reqs.groupBy("service", F.window("event_time", window).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.percentile_approx("latency_ms", 0.95, 10_000).cast("double").alias("p95_latency_ms"))
    return agg.select(
        "service", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "requests", "failed",
        pct(F.col("requests") - F.col("failed"), F.col("requests"), 100.0).alias("availability_pct"),
        "avg_latency_ms", "p95_latency_ms")


def start_metrics(requests: DataFrame, output_path: str, checkpoint: str, available_now: bool = True,
                  watermark: str = WATERMARK, window: str = WINDOW) -> StreamingQuery:
    """Append every micro-batch's updated windows to ``output_path/batch_id=<n>``.

    A batch replayed after a failure recomputes the same rows from the same offsets
    and state; its copy is appended, and :func:`current_metrics` keeps one row per
    window, so nothing already written is deleted.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(f"{output_path}/batch_id={batch_id}"))

    w = (windowed_metrics(requests, watermark, window).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_metrics(updates: DataFrame) -> DataFrame:
    """The latest version of every (service, window) from the written updates."""
    latest = updates.groupBy("service", "window_start").agg(
        F.max_by(F.struct(*[c for c in updates.columns if c not in ("service", "window_start", "batch_id")]),
                 F.col("batch_id")).alias("_r"))
    return latest.select("service", "window_start", "_r.*").select(
        "service", "window_start", "window_end", "requests", "failed", "availability_pct",
        "avg_latency_ms", "p95_latency_ms")
