"""Requirement verdicts across latency, availability, fraud detection and cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import checks, cost, fraud, service
from carelens.plans.cost_reports import CONFIG_COST_SCENARIO_SQL
from carelens.plans.quality_reports import DATA_QUALITY_CHECKS_SQL, data_quality_checks
from carelens.plans.service_reports import AVAILABILITY_SQL, LATENCY_PERCENTILES_SQL, LATENCY_STATS_SQL
from carelens.plans.transaction_reports import DETECTION_QUALITY_SQL, scored_transactions
from carelens.session import work_dir
from carelens.sources import sinks
from carelens.sources.tables import read_table

# Stated requirements: p95 latency below 50 ms, availability of at least 99.9 %,
# false-positive share below 1 %, and a cost saving of at least 35 %.
P95_LIMIT_MS = 50.0
AVAILABILITY_MIN_PCT = 99.9
FALSE_POSITIVE_MAX_PCT = 1.0
COST_SAVING_MIN_PCT = 35.0
OPTIMISED_CONFIG = "highly_optimized"
SCORER = "fraud-scorer"


def slo_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the stated requirements, one row per (scope, requirement): p95 latency
    and availability per service, the false-positive share of fraud flags, and the cost
    saving of the optimised configuration."""
    levels = service.service_levels(read_table(spark, tables_dir, "requests"))
    latency = levels.select(*checks.verdict("service", "p95_latency_ms", "p95_latency_ms", P95_LIMIT_MS, at_least=False))
    avail = levels.select(*checks.verdict("service", "availability_pct", "availability_pct", AVAILABILITY_MIN_PCT, at_least=True))
    fp = fraud.detection_quality(scored_transactions(spark, tables_dir)).select(
        *checks.verdict("fraud", "false_positive_pct", "fp_share_pct", FALSE_POSITIVE_MAX_PCT, at_least=False))
    scenario = cost.config_scenario(read_table(spark, tables_dir, "cluster_configs"),
                                    read_table(spark, tables_dir, "instance_prices"))
    saving = scenario.where(F.col("config_name") == OPTIMISED_CONFIG).select(
        *checks.verdict("cost", "cost_saving_pct", "saving_pct", COST_SAVING_MIN_PCT, at_least=True))
    return latency.unionByName(avail).unionByName(fp).unionByName(saving)


def requirements_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scope and overall: all passed, passed and failed counts, failed names."""
    return checks.requirements_rollup(slo_checks(spark, tables_dir))


def run_release_gate(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Check cost saving, availability, latency and data quality; write the verdicts, and the
    status of each requirement with the run's time as JSON."""
    levels = service.levels_of(read_table(spark, tables_dir, "requests"), SCORER)
    scenario = cost.config_scenario(read_table(spark, tables_dir, "cluster_configs"),
                                    read_table(spark, tables_dir, "instance_prices"))
    saving = scenario.where(F.col("config_name") == OPTIMISED_CONFIG).agg(F.max("saving_pct").alias("saving_pct"))
    quality = data_quality_checks(spark, tables_dir).select(F.col("check").alias("metric"), "value")
    values = (saving.unpivot([], ["saving_pct"], "metric", "value")
              .unionByName(levels.unpivot([], levels.columns, "metric", "value")).unionByName(quality))
    sinks.write_parquet(checks.release_gate(values).coalesce(1), f"{out_dir}/verdicts")
    verdicts = spark.read.parquet(f"{out_dir}/verdicts")
    status = verdicts.select("requirement", "status").distinct().agg(
        F.current_timestamp().alias("checked_at"), F.map_from_entries(F.collect_list(F.struct("requirement", "status"))).alias("status"))
    sinks.write_json(status, f"{out_dir}/status")
    return verdicts


def production_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The production acceptance checks, with the status of each requirement."""
    return run_release_gate(spark, tables_dir, work_dir(spark, "release-gate"))


_LAT, _AV, _DQ, _CC = LATENCY_PERCENTILES_SQL, AVAILABILITY_SQL, DETECTION_QUALITY_SQL, CONFIG_COST_SCENARIO_SQL

SLO_CHECKS_SQL = f"""
SELECT service AS scope, 'p95_latency_ms' AS requirement, p95_latency_ms AS value, 50.0::DOUBLE AS "limit",
       p95_latency_ms < 50 AS passed FROM ({_LAT})
UNION ALL SELECT service, 'availability_pct', availability_pct, 99.9::DOUBLE, availability_pct >= 99.9 FROM ({_AV})
UNION ALL SELECT 'fraud', 'false_positive_pct', fp_share_pct, 1.0::DOUBLE, fp_share_pct < 1 FROM ({_DQ})
UNION ALL SELECT 'cost', 'cost_saving_pct', saving_pct, 35.0::DOUBLE, saving_pct >= 35 FROM ({_CC})
  WHERE config_name = 'highly_optimized'
"""

REQUIREMENTS_ROLLUP_SQL = f"""
WITH v AS ({SLO_CHECKS_SQL})
SELECT scope, bool_and(passed) AS all_passed, (count(*) FILTER (WHERE passed))::BIGINT AS passed_count,
       (count(*) FILTER (WHERE NOT passed))::BIGINT AS failed_count,
       coalesce(string_agg(CASE WHEN NOT passed THEN requirement END, ', ' ORDER BY requirement), '') AS failed
FROM v GROUP BY scope
UNION ALL
SELECT 'all', bool_and(passed), (count(*) FILTER (WHERE passed))::BIGINT, (count(*) FILTER (WHERE NOT passed))::BIGINT,
       coalesce(string_agg(CASE WHEN NOT passed THEN requirement END, ', ' ORDER BY requirement), '')
FROM v
"""

PRODUCTION_GATE_JOB_SQL = f"""
WITH v AS (
  SELECT 'cost_optimization' AS requirement, 'saving_pct' AS metric,
         (SELECT saving_pct FROM ({_CC}) WHERE config_name = 'highly_optimized') AS value, 35.0 AS lim, true AS at_least
  UNION ALL SELECT 'sla_compliance', 'availability_pct',
         coalesce((SELECT availability_pct FROM ({_AV}) WHERE service = 'fraud-scorer'), 100), 99.9, true
  UNION ALL SELECT 'latency_requirements', 'avg_latency_ms',
         coalesce((SELECT avg_latency_ms FROM ({LATENCY_STATS_SQL}) WHERE service = 'fraud-scorer'), 0), 50, false
  UNION ALL SELECT 'latency_requirements', 'p95_latency_ms',
         coalesce((SELECT p95_latency_ms FROM ({_LAT}) WHERE service = 'fraud-scorer'), 0), 55, false
  UNION ALL SELECT 'latency_requirements', 'p99_latency_ms',
         coalesce((SELECT p99_latency_ms FROM ({_LAT}) WHERE service = 'fraud-scorer'), 0), 60, false
  UNION ALL SELECT 'data_quality', "check", value, "limit", "check" <> 'data_drift' FROM ({DATA_QUALITY_CHECKS_SQL})),
p AS (SELECT *, coalesce(CASE WHEN at_least THEN value >= lim ELSE value < lim END, false) AS passed FROM v)
SELECT requirement, metric, value::DOUBLE AS value, passed,
  CASE WHEN bool_and(passed) OVER (PARTITION BY requirement) THEN 'PASSED' ELSE 'FAILED' END AS status
FROM p
"""
