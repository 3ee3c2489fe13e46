"""Whole jobs: the readmission analysis job and the fraud and cost report job."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.common import ratio
from carelens.operators import admissions as adm_ops
from carelens.operators import cost, fraud, service
from carelens.plans.cost_reports import CONFIG_COST_SCENARIO_SQL
from carelens.plans.fraud_reports import FRAUD_SUMMARY_SQL
from carelens.plans.model_reports import train_and_record
from carelens.plans.requirement_reports import (AVAILABILITY_MIN_PCT, COST_SAVING_MIN_PCT, FALSE_POSITIVE_MAX_PCT,
                                                OPTIMISED_CONFIG, P95_LIMIT_MS, SCORER)
from carelens.plans.service_reports import AVAILABILITY_SQL, LATENCY_PERCENTILES_SQL, LATENCY_STATS_SQL
from carelens.plans.transaction_reports import DETECTION_QUALITY_SQL, scored_transactions
from carelens.session import work_dir
from carelens.sources import sinks
from carelens.sources.tables import read_admissions_csv, read_table


def readmission_analysis_job(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Load the admissions export, enrich it, analyse cohorts and costs, train the
    readmission model and save everything under ``out_dir``.

    ``csv_path`` is a folder of files of bounded size, as ``sinks.write_csv`` makes them: each
    file is parsed by one task.

    Each run writes into a folder of its own, and its last step enters that folder in
    ``out_dir/runs``, so readers of :func:`latest_output` see a finished run replace the one
    before. Earlier output is never deleted.

    The enriched table is written once as Parquet (``enriched``) and every
    later step reads that columnar copy, so the CSV is parsed once and the lineage
    is cut at a shared, durable folder. Returns the enriched table.
    """
    run_id = uuid.uuid4().hex
    root, out_dir = out_dir, f"{out_dir}/{run_id}"
    started = time.perf_counter()
    raw = read_admissions_csv(spark, csv_path, multi_line=True)
    sinks.write_parquet(adm_ops.enrich(raw), f"{out_dir}/enriched")
    enriched = spark.read.parquet(f"{out_dir}/enriched")
    loaded = time.perf_counter()

    sinks.write_csv(adm_ops.head_sample(enriched.select(*raw.columns), 1000), f"{out_dir}/sample")
    sinks.write_csv(adm_ops.numeric_profile(enriched), f"{out_dir}/numeric_profile")
    stats = adm_ops.readmission_stats(enriched)
    sinks.write_csv(stats, f"{out_dir}/readmission_stats")
    sinks.write_csv(adm_ops.age_readmission_counts(enriched), f"{out_dir}/age_readmission_counts")
    sinks.write_csv(adm_ops.chronic_condition_stats(enriched), f"{out_dir}/chronic_condition_stats")

    rate = adm_ops.readmission_rate(enriched).first()
    costs = adm_ops.hospital_costs(enriched).first()
    analysed = time.perf_counter()
    sinks.append_run_metrics(spark, f"{out_dir}/run_metrics", run_id, "load", {
        "rows": enriched.count(), "columns": len(raw.columns), "seconds": round(loaded - started, 3)})
    sinks.append_run_metrics(spark, f"{out_dir}/run_metrics", run_id, "analyse", {
        "readmission_rate": rate["readmission_rate"], "total_patients": rate["total_patients"],
        "total_cost": costs["total_cost"], "readmission_cost": costs["readmission_cost"],
        "cost_savings_potential": costs["cost_savings_potential"], "seconds": round(analysed - loaded, 3)})
    train_and_record(enriched, f"{out_dir}/model", f"{out_dir}/run_metrics", run_id)
    sinks.append_run_metrics(spark, f"{out_dir}/run_metrics", run_id, "train", {
        "seconds": round(time.perf_counter() - analysed, 3)})
    sinks.append_run_metrics(spark, f"{root}/runs", run_id, "finished", {"folder": run_id})
    return enriched


def latest_output(spark: SparkSession, out_dir: str) -> str:
    """The folder of the newest finished run of :func:`readmission_analysis_job`."""
    newest = spark.read.parquet(f"{out_dir}/runs").agg(F.max_by("value", "recorded_at").alias("folder")).first()["folder"]
    return f"{out_dir}/{newest}"


def fraud_cost_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested row: requirements, costs, performance, detections and return on investment.

    Every part is a one-row aggregate that enters the summary as a scalar subquery. The
    totals of the detections are added up from their risk categories.
    """
    by_category = fraud.fraud_by_category(fraud.score_admissions(read_table(spark, tables_dir, "admissions")))
    detections = by_category.agg(
        F.sum("transactions").alias("total_transactions"), F.sum("fraud_detected").alias("fraud_detected"),
        ratio(F.sum(F.col("avg_risk_score") * F.col("transactions")), F.sum("transactions"), 0.0).alias("avg_risk_score"),
        F.map_from_entries(F.collect_list(F.struct("risk_category", F.struct(
            "transactions", "fraud_detected", "avg_risk_score")))).alias("by_category"))
    labelled = fraud.detection_quality(scored_transactions(spark, tables_dir)).select(
        F.col("fp_share_pct").alias("false_positive_pct"), "precision_pct")
    levels = service.levels_of(read_table(spark, tables_dir, "requests"), SCORER)

    scenario = cost.config_scenario(read_table(spark, tables_dir, "cluster_configs"), read_table(spark, tables_dir, "instance_prices"))

    def of(config: str, column: str):
        return F.max(F.when(F.col("config_name") == config, F.col(column)))

    priced = scenario.agg(
        of(cost.BASELINE_CONFIG, "monthly_cost").alias("original_monthly_cost"),
        of(OPTIMISED_CONFIG, "monthly_cost").alias("optimized_monthly_cost"),
        *[of(OPTIMISED_CONFIG, c).alias(c) for c in ("saving_pct", "payback_months", "roi_pct")])

    parts = {"performance": levels, "detections": detections, "labelled": labelled, "costs": priced}
    summary = spark.range(1).select(*[part.select(F.struct("*")).scalar().alias(name) for name, part in parts.items()])
    met = {"latency": F.col("performance.p95_latency_ms") < P95_LIMIT_MS,
           "false_positives": F.col("labelled.false_positive_pct") < FALSE_POSITIVE_MAX_PCT,
           "availability": F.col("performance.availability_pct") >= AVAILABILITY_MIN_PCT,
           "cost_saving": F.col("costs.saving_pct") >= COST_SAVING_MIN_PCT}
    return summary.select(
        F.struct(*[F.coalesce(passed, F.lit(False)).alias(name) for name, passed in met.items()]).alias("requirements"),
        F.col("costs").dropFields("payback_months", "roi_pct").alias("costs"), "performance",
        F.struct("detections.*", "labelled.*").alias("detections"),
        F.struct("costs.payback_months", "costs.roi_pct").alias("return_on_investment"),
    ).withColumn("all_passed", F.array_min(F.array(*[F.col(f"requirements.{name}") for name in met])))


def run_fraud_cost_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the nested summary as JSON and return it."""
    summary = fraud_cost_summary(spark, tables_dir)
    sinks.write_json(summary, f"{out_dir}/summary")
    return spark.read.schema(summary.schema).json(f"{out_dir}/summary")


def fraud_cost_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main figures of the fraud and cost summary and whether all requirements are met
    (the summary itself is written as JSON under the session's checkpoint folder)."""
    summary = run_fraud_cost_report(spark, tables_dir, work_dir(spark, "fraud-cost-report"))
    return summary.select(
        "all_passed", "performance.p95_latency_ms", "performance.avg_latency_ms", "performance.availability_pct",
        "detections.false_positive_pct", "detections.precision_pct", "costs.original_monthly_cost",
        "costs.optimized_monthly_cost", "costs.saving_pct", "return_on_investment.payback_months",
        "return_on_investment.roi_pct", "detections.total_transactions", "detections.fraud_detected", "detections.avg_risk_score")


FRAUD_COST_REPORT_JOB_SQL = f"""
WITH c AS ({CONFIG_COST_SCENARIO_SQL}), o AS (SELECT * FROM c WHERE config_name = 'highly_optimized'),
f AS (SELECT
  coalesce((SELECT p95_latency_ms FROM ({LATENCY_PERCENTILES_SQL}) WHERE service = 'fraud-scorer'), 0) AS p95_latency_ms,
  coalesce((SELECT avg_latency_ms FROM ({LATENCY_STATS_SQL}) WHERE service = 'fraud-scorer'), 0) AS avg_latency_ms,
  coalesce((SELECT availability_pct FROM ({AVAILABILITY_SQL}) WHERE service = 'fraud-scorer'), 100) AS availability_pct,
  q.fp_share_pct AS false_positive_pct, q.precision_pct,
  (SELECT monthly_cost FROM c WHERE config_name = 'original') AS original_monthly_cost,
  (SELECT monthly_cost FROM o) AS optimized_monthly_cost, (SELECT saving_pct FROM o) AS saving_pct,
  (SELECT payback_months FROM o) AS payback_months, (SELECT roi_pct FROM o) AS roi_pct,
  s.total_transactions, s.fraud_detected, s.avg_risk_score
  FROM ({DETECTION_QUALITY_SQL}) q, ({FRAUD_SUMMARY_SQL}) s)
SELECT coalesce(p95_latency_ms < 50 AND false_positive_pct < 1 AND availability_pct >= 99.9 AND saving_pct >= 35, false)
  AS all_passed, * FROM f
"""
