"""Summaries that are stored once and add up: latency quantiles and distinct patients.

A sketch has a bounded size whatever it was made from, and sketches of parts merge into one of
the whole. So figures of any period or grouping come from stored parts, not from the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.common import epoch_micros, utc_date
from carelens.operators.activity import HOUR_US
from carelens.operators.series import bucket_of

#: Size of quantile sketches: ranks are off by about 0.2 % of the rows.
QUANTILE_VALUES = 2000
#: 2 to this power registers of distinct-count sketches: counts are off by about 0.8 %.
DISTINCT_BITS = 14

PERCENTILES = {"p50_latency_ms": 0.5, "p95_latency_ms": 0.95, "p99_latency_ms": 0.99}


def hourly_latencies(requests: DataFrame) -> DataFrame:
    """One summary of latencies per service and hour: ``measured``, ``max_latency_ms`` and a ``sketch``.

    Repeated log lines are one request, and requests without a latency are left out. Summaries of
    requests that arrive later can be appended as further rows of the same hour.
    """
    measured = (requests.dropDuplicates(["request_id"]).where(F.col("latency_ms").isNotNull() & ~F.isnan("latency_ms")))
    return measured.groupBy("service", F.timestamp_micros(bucket_of(epoch_micros("event_time"), HOUR_US) * HOUR_US).alias("hour")).agg(
        F.count("*").alias("measured"), F.max("latency_ms").alias("max_latency_ms"),
        F.kll_sketch_agg_double("latency_ms", QUANTILE_VALUES).alias("sketch"))


def period_latencies(summaries: DataFrame) -> DataFrame:
    """Latency percentiles per service and whole week (from Monday) or month, from hourly summaries."""
    day = utc_date("hour")
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc(day, p).alias("period_start")) for p in ("week", "month")])
    rows = summaries.select("service", "measured", "max_latency_ms", "sketch", F.explode(periods).alias("p"))
    merged = rows.groupBy("service", "p.period", "p.period_start").agg(
        F.sum("measured").alias("measured"), F.max("max_latency_ms").alias("max_latency_ms"),
        F.kll_merge_agg_double("sketch", QUANTILE_VALUES).alias("sketch"))
    return merged.select("service", "period", "period_start", "measured",
                         *[F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in PERCENTILES.items()],
                         "max_latency_ms")


def monthly_patients(admissions: DataFrame) -> DataFrame:
    """Stays per hospital and month of admission, with sketches of their patients.

    Lines of one admission are one stay. NULL hospitals and dates are groups of their own.
    """
    stays = admissions.dropDuplicates(["admission_id"])
    returned = F.when(F.col("readmitted_30_days") == "Yes", F.col("patient_id"))
    return stays.groupBy("hospital_code", F.trunc("admission_date", "month").alias("admission_month")).agg(
        F.count("*").alias("stays"), F.hll_sketch_agg("patient_id", DISTINCT_BITS).alias("patients"),
        F.hll_sketch_agg(returned, DISTINCT_BITS).alias("readmitted_patients"))


def patient_counts(summaries: DataFrame) -> DataFrame:
    """Stays and distinct patients per hospital and month, hospital, month and in total.

    A patient with stays in several groups counts once in what they add up to. The counts of patients are
    nearly exact up to a thousand and off by about 0.8 % beyond. Columns that a level
    doesn't group by are NULL.
    """
    by_month, by_hospital = F.grouping("hospital_code") == 1, F.grouping("admission_month") == 1
    level = (F.when(by_month & by_hospital, "total").when(by_month, "month").when(by_hospital, "hospital").otherwise("hospital_month"))
    return summaries.cube("hospital_code", "admission_month").agg(
        level.alias("level"), F.sum("stays").alias("stays"),
        *[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("patients", "readmitted_patients")]).select(
        "level", "hospital_code", "admission_month", "stays", "patients", "readmitted_patients")
