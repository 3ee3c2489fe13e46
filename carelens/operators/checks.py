"""Requirement verdicts: latency rule sets, headroom, service-level checks and roll-ups.

Verdict tables have one row per (scope, requirement) with the unrounded value, the
limit and whether it passed, so that any number of scopes can be checked and
rolled up in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.session import checkpoint_base

# Latency target (ms) for p99 headroom and spare capacity advice.
LATENCY_TARGET_MS = 50.0
# Rule set 'percentiles': mean < 50, p95 < 55, p99 < 60. Rule set 'max': mean < 50, max < 60.
PERCENTILE_RULES = {"avg_latency_ms": 50.0, "p95_latency_ms": 55.0, "p99_latency_ms": 60.0}
MAX_RULES = {"avg_latency_ms": 50.0, "max_latency_ms": 60.0}

# What a release must meet: (requirement, metric, limit, whether the value must reach it or stay below).
RELEASE_RULES = [
    ("cost_optimization", "saving_pct", 35.0, True),
    ("sla_compliance", "availability_pct", 99.9, True),
    ("latency_requirements", "avg_latency_ms", 50.0, False),
    ("latency_requirements", "p95_latency_ms", 55.0, False),
    ("latency_requirements", "p99_latency_ms", 60.0, False),
    ("data_quality", "data_drift", 0.2, False),
    ("data_quality", "schema_compliance_pct", 99.5, True),
    ("data_quality", "completeness_pct", 99.0, True),
]


def release_gate(values: DataFrame) -> DataFrame:
    """Verdicts on (metric, value) rows; a requirement passes when all its metrics do, and a
    missing value fails."""
    requirement, passed = F.lit(None).cast("string"), F.lit(False)
    value = F.col("value")
    for name, metric, limit, at_least in RELEASE_RULES:
        requirement = F.when(F.col("metric") == metric, name).otherwise(requirement)
        passed = F.when(F.col("metric") == metric, value >= limit if at_least else value < limit).otherwise(passed)
    judged = values.select(requirement.alias("requirement"), "metric", "value",
                           (F.coalesce(passed, F.lit(False)) & ~F.isnan("value")).alias("passed"))
    all_passed = F.bool_and("passed").over(Window.partitionBy("requirement"))
    return judged.withColumn("status", F.when(all_passed, "PASSED").otherwise("FAILED"))


def latency_checks(stats: DataFrame, percentiles: DataFrame) -> DataFrame:
    """Two rule sets per service over mean, max, p95 and p99."""
    m = stats.join(percentiles.drop("measured"), on="service", how="inner")

    def all_below(rules):
        cond = None
        for c, limit in rules.items():
            term = F.col(c) < F.lit(limit)
            cond = term if cond is None else cond & term
        return cond

    sets = F.array(F.struct(F.lit("percentiles").alias("rule_set"), all_below(PERCENTILE_RULES).alias("passed")),
                   F.struct(F.lit("max").alias("rule_set"), all_below(MAX_RULES).alias("passed")))
    return m.select("service", F.inline(sets), "avg_latency_ms", "p95_latency_ms", "p99_latency_ms",
                    "max_latency_ms").select("service", "rule_set", "avg_latency_ms", "p95_latency_ms",
                                             "p99_latency_ms", "max_latency_ms", "passed")


def latency_headroom(percentiles: DataFrame, target_ms: float = LATENCY_TARGET_MS) -> DataFrame:
    """Margin of p99 below the target, a risk level and advised spare instances."""
    low = F.col("p99_latency_ms") < F.lit(target_ms)
    return percentiles.select(
        "service", "p99_latency_ms",
        (F.lit(target_ms) - F.col("p99_latency_ms")).alias("margin_ms"),
        F.when(low, "low").otherwise("high").alias("risk"),
        F.when(low, F.lit(0)).otherwise(F.lit(1)).alias("spare_instances"))


def verdict(scope, requirement: str, value, limit: float, at_least: bool) -> list:
    """Columns of one verdict row: passed is value >= limit or value < limit."""
    v = F.col(value) if isinstance(value, str) else value
    passed = (v >= F.lit(limit)) if at_least else (v < F.lit(limit))
    return [(F.col(scope) if scope == "service" else F.lit(scope)).alias("scope"),
            F.lit(requirement).alias("requirement"), v.cast("double").alias("value"),
            F.lit(float(limit)).alias("limit"), passed.alias("passed")]


def requirements_rollup(verdicts: DataFrame) -> DataFrame:
    """Per scope and over all verdicts ('all'): all passed, counts, and failed names.

    ``failed`` sorts the names of failed requirements of the scope; a scope has a
    handful of requirements, so the list is bounded by the rule set, not the data. The
    verdicts are written once, as both summaries read them and each takes a pass over the data.
    """
    checkpoint_base(verdicts.sparkSession)
    verdicts = verdicts.checkpoint()

    def summary(df):
        return df.agg(
            F.bool_and("passed").alias("all_passed"),
            F.count_if(F.col("passed")).alias("passed_count"),
            F.count_if(~F.col("passed")).alias("failed_count"),
            F.array_join(F.sort_array(F.collect_list(F.when(~F.col("passed"), F.col("requirement")))), ", ")
            .alias("failed"))
    per_scope = summary(verdicts.groupBy("scope"))
    overall = summary(verdicts).select(F.lit("all").alias("scope"), "*")
    return per_scope.unionByName(overall)
