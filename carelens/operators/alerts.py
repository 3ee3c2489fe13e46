"""Alerts over monitoring samples and scaling signals per service window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.common import MICROS_PER_SECOND, epoch_micros, utc_date
from carelens.operators.percentiles import rank_percentiles
from carelens.operators.series import bucket_of, previous, running_sum

# Alert rules: (alert, severity, metric, reading above, sustained for seconds).
ALERT_RULES = [
    ("HighShuffleSpill", "warning", "spark_shuffle_spill_memory", 1e9, 600),
    ("HighDataDrift", "critical", "data_drift_score", 0.2, 300),
]
MAX_GAP_S = 60
SERIES_BUCKET_US = 3600 * MICROS_PER_SECOND

# Scaling rule: scale out above 80 % CPU or 45 ms p95; scale in below 30 % CPU and 30 ms p95.
SCALE_OUT_CPU, SCALE_OUT_P95 = 80.0, 45.0
SCALE_IN_CPU, SCALE_IN_P95 = 30.0, 30.0


def sustained_alerts(samples: DataFrame, rules=None, max_gap_s: int = MAX_GAP_S,
                     bucket_us: int = SERIES_BUCKET_US) -> DataFrame:
    """One alert per unbroken run of a series above its rule's limit that lasts long enough.

    A series is one instance and metric in (event_time, sample_id) order. A run is
    a maximal stretch of consecutive samples all above the limit, each within
    ``max_gap_s`` of the previous sample. Runs are numbered by counting run starts
    (gaps-and-islands) with the bucketed helpers, so no series is sorted in one task.
    """
    rules = rules or ALERT_RULES
    spark = samples.sparkSession
    rule_df = spark.createDataFrame(rules, "alert string, severity string, metric string, "
                                           "limit double, min_duration_s long")
    s = samples.join(F.broadcast(rule_df), "metric")
    s = s.withColumns({
        "_t": epoch_micros("event_time"),
        "_above": F.coalesce((F.col("reading") > F.col("limit")) & ~F.isnan("reading"), F.lit(False)),
    }).withColumn("_b", bucket_of(F.col("_t"), bucket_us))
    keys = ["instance", "metric"]
    s = previous(s, keys, ["_t", "sample_id"], "_b", ["_t", "_above"])
    starts = F.col("_above") & (F.col("prev__t").isNull() | ~F.col("prev__above")
                                | ((F.col("_t") - F.col("prev__t")) > F.lit(max_gap_s * MICROS_PER_SECOND)))
    s = s.withColumn("_start", F.when(starts, F.lit(1)).otherwise(F.lit(0)))
    numbered = running_sum(s, keys, ["_t", "sample_id"], "_b", "_start", "_run")
    runs = numbered.where(F.col("_above")).groupBy(
        "alert", "severity", "min_duration_s", "service", "instance", "metric", "_run").agg(
        F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"),
        F.count(F.lit(1)).alias("samples"), F.max("reading").alias("peak_reading"))
    long_enough = ((epoch_micros("ended_at") - epoch_micros("started_at"))
                   >= F.col("min_duration_s") * F.lit(MICROS_PER_SECOND))
    return runs.where(long_enough).select("alert", "severity", "service", "instance", "started_at", "ended_at",
                                          "samples", "peak_reading")


def capacity_signal(samples: DataFrame, requests: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Scale out / scale in / hold per service and tumbling window from CPU and p95 latency."""
    cpu = (samples.where((F.col("metric") == "cpu_percent") & F.col("reading").isNotNull() & ~F.isnan("reading"))
           .groupBy("service", F.window("event_time", window).start.alias("window_start"))
           .agg(F.avg("reading").alias("cpu_percent")))
    reqs = requests.dropDuplicates(["request_id"]).withColumn(
        "window_start", F.window("event_time", window).start)
    p95 = rank_percentiles(reqs, ["service", "window_start"], "latency_ms", {"p95_latency_ms": 0.95})
    m = cpu.join(p95, ["service", "window_start"], "inner")
    action = (F.when((F.col("cpu_percent") > SCALE_OUT_CPU) | (F.col("p95_latency_ms") > SCALE_OUT_P95), "scale_out")
              .when((F.col("cpu_percent") < SCALE_IN_CPU) & (F.col("p95_latency_ms") < SCALE_IN_P95), "scale_in")
              .otherwise("hold"))
    return m.select("service", "window_start", "cpu_percent", "p95_latency_ms", action.alias("action"))


def replay_scaling(signal: DataFrame, fewest: int = 1, most: int = 3) -> DataFrame:
    """How many instances each service would have run, following the actions of
    :func:`capacity_signal` from ``fewest`` instances on.

    A day of windows is walked from every possible start at once; the days are then chained
    through where each ends, so no task holds all windows of a service.
    """
    step = F.when(F.col("action") == "scale_out", 1).when(F.col("action") == "scale_in", -1).otherwise(0)

    def after(count: Column, change: Column) -> Column:
        return F.greatest(F.lit(fewest), F.least(F.lit(most), count + change))

    def last(start: Column | int) -> Column:
        return F.aggregate("_windows.step", F.lit(start), lambda count, change: after(count, change))

    days = (signal.groupBy("service", utc_date("window_start").alias("_day"))
            .agg(F.sort_array(F.collect_list(F.struct("window_start", "action", step.alias("step")))).alias("_windows"))
            .withColumn("_ends", F.array(*[last(start) for start in range(fewest, most + 1)])))
    earlier = Window.partitionBy("service").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    start = F.aggregate(F.collect_list("_ends").over(earlier), F.lit(fewest),
                        lambda count, ends: F.element_at(ends, count - fewest + 1))
    counts = F.aggregate("_windows.step", F.array("_start"),
                         lambda path, change: F.concat(path, F.array(after(F.element_at(path, -1), change))))
    return (days.withColumn("_start", start).withColumn("_counts", F.slice(counts, 2, F.size("_windows")))
            .select("service", F.inline(F.arrays_zip("_windows", "_counts")))
            .select("service", "_windows.window_start", "_windows.action", F.col("_counts").alias("instances")))
