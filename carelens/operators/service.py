"""Service-level figures from the request log: latency, availability, throughput.

Repeated log lines (same request_id) are one request. Per-service aggregates are
combined map-side, so a dominant service costs one partial row per task; exact
percentiles use ``percentiles.rank_percentiles`` and ordered figures use the
bucketed helpers of ``series``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.common import epoch_micros, pct, ratio, seconds_between, utc_date
from carelens.operators.percentiles import rank_percentiles
from carelens.operators.series import bucket_of, position
from carelens.session import checkpoint_base

TAIL_PROBS = {"p95_latency_ms": 0.95, "p99_latency_ms": 0.99}
# Width of the time buckets that split a service's ordered requests.
ORDER_BUCKET_US = 60 * 1_000_000
# Parts of a service whose newest requests are found side by side.
LATEST_SLICES = 64


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (repeated log lines are identical copies)."""
    return requests.dropDuplicates(["request_id"])


def latency_stats(requests: DataFrame, keys: list[str] | None = None, latest: int | None = None) -> DataFrame:
    """Measured count, mean and maximum latency per group (0 without a latency).

    ``latest`` limits each service to its ``latest`` most recent requests first, the
    window a live scorer reports on.
    """
    keys = keys or ["service"]
    reqs = latest_requests(requests, latest) if latest else distinct_requests(requests)
    return reqs.groupBy(*keys).agg(
        F.count("latency_ms").alias("measured"),
        F.coalesce(F.avg("latency_ms"), F.lit(0.0)).alias("avg_latency_ms"),
        F.coalesce(F.max("latency_ms"), F.lit(0.0)).alias("max_latency_ms"))


def latency_percentiles(requests: DataFrame, keys: list[str] | None = None,
                        probs: dict[str, float] | None = None, latest: int | None = None) -> DataFrame:
    """Exact rank-rule percentiles per group; 0 (and measured 0) for a group with no
    latency. ``latest`` works as in :func:`latency_stats`."""
    keys = keys or ["service"]
    probs = probs or TAIL_PROBS
    reqs = latest_requests(requests, latest) if latest else distinct_requests(requests)
    groups = reqs.select(*keys).distinct()
    p = rank_percentiles(reqs, keys, "latency_ms", probs)
    out = groups.join(p, on=keys, how="left")
    return out.select(*keys, F.coalesce(F.col("measured"), F.lit(0)).cast("bigint").alias("measured"),
                      *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in probs])


def availability(requests: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["service"]
    return distinct_requests(requests).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("ok")).alias("failed"),
    ).withColumn("availability_pct", pct(F.col("requests") - F.col("failed"), F.col("requests"), 100.0))


def service_levels(requests: DataFrame) -> DataFrame:
    """Availability and mean, tail and maximum latency per service (0 without a latency).

    The distinct requests are written once, as the means and the percentiles both read them.
    """
    checkpoint_base(requests.sparkSession)
    reqs = distinct_requests(requests.select("request_id", "service", "latency_ms", "ok")).drop("request_id").checkpoint()
    figures = reqs.groupBy("service").agg(
        F.count("*").alias("requests"), F.count_if(~F.col("ok")).alias("failed"),
        pct(F.count_if("ok"), F.count("*"), 100.0).alias("availability_pct"),
        F.avg("latency_ms").alias("avg_latency_ms"), F.max("latency_ms").alias("max_latency_ms"))
    tails = rank_percentiles(reqs, ["service"], "latency_ms", TAIL_PROBS).drop("measured")
    return figures.join(tails, "service", "left").select(
        "service", "requests", "failed", "availability_pct",
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("avg_latency_ms", *TAIL_PROBS, "max_latency_ms")])


def levels_of(requests: DataFrame, service: str) -> DataFrame:
    """One row with the levels of one service; without requests it is fully available at 0 ms."""
    levels = service_levels(requests.where(F.col("service") == service))
    return levels.agg(F.coalesce(F.max("availability_pct"), F.lit(100.0)).alias("availability_pct"),
                      *[F.coalesce(F.max(c), F.lit(0.0)).alias(c) for c in ("avg_latency_ms", *TAIL_PROBS)])


def throughput(requests: DataFrame) -> DataFrame:
    """Requests per second over the span of each service's event times."""
    return distinct_requests(requests).groupBy("service").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    ).withColumn("throughput_rps", ratio(F.col("requests"), seconds_between("last_time", "first_time")))


def latest_requests(requests: DataFrame, n: int = 1000) -> DataFrame:
    """Each service's ``n`` most recent requests (event_time, then request_id, descending).

    ``dense_rank`` gives copies of a request the same rank, so the limit is applied
    before removing copies; Spark pushes the rank limit below the shuffle. Slices of each
    service are limited first, so no task gathers what all others forward for one service.
    """
    def newest(rows: DataFrame, *keys: str | Column) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(F.col("event_time").desc(), F.col("request_id").desc())
        return rows.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= n).drop("_rank")

    sliced = newest(requests, "service", F.pmod(F.xxhash64("request_id"), F.lit(LATEST_SLICES)))
    return newest(sliced, "service").dropDuplicates(["request_id"])


def running_throughput(requests: DataFrame, step: int = 200, bucket_us: int = ORDER_BUCKET_US) -> DataFrame:
    """Requests-per-second checkpoints at every ``step``-th request of each service."""
    reqs = distinct_requests(requests).select("service", "request_id", "event_time")
    reqs = reqs.withColumn("_b", bucket_of(epoch_micros("event_time"), bucket_us))
    ranked = position(reqs, ["service"], ["event_time", "request_id"], "_b", "position")
    marks = ranked.where((F.col("position") > 0) & (F.col("position") % step == 0))
    first = reqs.groupBy("service").agg(F.min("event_time").alias("_t0"))
    out = marks.join(first, "service")
    return out.select(
        "service", "position", F.col("event_time").alias("at_time"),
        seconds_between("event_time", "_t0").alias("elapsed_s"),
    ).withColumn("running_rps", ratio(F.col("position"), F.col("elapsed_s")))


def service_daily_report(requests: DataFrame) -> DataFrame:
    """Traffic, failures, availability, latency and transactions per service and UTC day."""
    reqs = distinct_requests(requests).withColumn("day", utc_date("event_time"))
    base = reqs.groupBy("service", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.coalesce(F.avg("latency_ms"), F.lit(0.0)).alias("avg_latency_ms"),
        F.coalesce(F.max("latency_ms"), F.lit(0.0)).alias("max_latency_ms"),
        F.sum("n_transactions").cast("bigint").alias("transactions"))
    p = rank_percentiles(reqs, ["service", "day"], "latency_ms", TAIL_PROBS)
    out = base.join(p, on=["service", "day"], how="left")
    return out.select(
        "service", "day", "requests", "failed",
        pct(F.col("requests") - F.col("failed"), F.col("requests"), 100.0).alias("availability_pct"),
        "avg_latency_ms",
        F.coalesce(F.col("p95_latency_ms"), F.lit(0.0)).alias("p95_latency_ms"),
        F.coalesce(F.col("p99_latency_ms"), F.lit(0.0)).alias("p99_latency_ms"),
        "max_latency_ms", "transactions")


def approx_latency_percentiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p95 and p99 per service and UTC day from a mergeable quantile sketch
    (rank error about n / accuracy); one pass, no sort."""
    reqs = distinct_requests(requests).withColumn("day", utc_date("event_time"))
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (reqs.where(F.col("latency_ms").isNotNull()).groupBy("service", "day")
            .agg(F.count(F.lit(1)).alias("measured"), q.alias("_q"))
            .select("service", "day", "measured",
                    F.col("_q")[0].alias("p50_latency_ms"), F.col("_q")[1].alias("p95_latency_ms"),
                    F.col("_q")[2].alias("p99_latency_ms")))


def resource_utilization(samples: DataFrame) -> DataFrame:
    """Mean and peak CPU and memory use per service and UTC day, over all its instances."""
    used = samples.where(F.col("metric").isin("cpu_percent", "memory_percent")
                         & F.col("reading").isNotNull() & ~F.isnan("reading"))
    figures = []
    for kind in ("cpu", "memory"):
        own = F.when(F.col("metric") == f"{kind}_percent", F.col("reading"))
        figures += [F.avg(own).alias(f"avg_{kind}_percent"), F.max(own).alias(f"peak_{kind}_percent")]
    return used.groupBy("service", utc_date("event_time").alias("day")).agg(*figures)
