"""Infrastructure cost reports: workloads from the request log priced per configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import cost
from carelens.sources.tables import read_table

_WORKLOAD = ["service", "month"]


def _priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    workloads = cost.monthly_workloads(read_table(spark, tables_dir, "requests"))
    return cost.priced_workloads(workloads, read_table(spark, tables_dir, "cluster_configs"),
                                 read_table(spark, tables_dir, "instance_prices"))


def _costed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost.costs(cost.sizing(_priced(spark, tables_dir)))


def _saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost.savings(_costed(spark, tables_dir), _WORKLOAD)


def config_cost_scenario(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configuration priced for 500 tx/s over 720 hours, against 'original'."""
    return cost.config_scenario(read_table(spark, tables_dir, "cluster_configs"),
                                read_table(spark, tables_dir, "instance_prices"))


def priced_workloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly workloads per service paired with every priced configuration."""
    return _priced(spark, tables_dir)


def instance_sizing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instances each configuration needs for each workload, capped by its size."""
    return cost.sizing(_priced(spark, tables_dir)).select(
        "service", "month", "config_name", "instances_needed", "total_instances", "under_provisioned")


def infrastructure_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly and monthly cost and cost per 1,000 transactions."""
    return _costed(spark, tables_dir).select(
        "service", "month", "config_name", "hourly_cost", "monthly_cost", "cost_per_1000_tx")


def cost_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saving of each configuration against 'original' for the same workload."""
    return _saved(spark, tables_dir).select(
        "service", "month", "config_name", "baseline_monthly_cost", "monthly_cost", "monthly_saving",
        "yearly_saving", "saving_pct")


def optimization_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payback, first-year net and ROI of a 2,000 investment."""
    return cost.roi(_saved(spark, tables_dir)).select(
        "service", "month", "config_name", "monthly_saving", "payback_months", "pays_back",
        "net_first_year", "roi_pct")


def cost_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per second per 1,000 of spend and its change against 'original'."""
    return cost.efficiency(_costed(spark, tables_dir), _WORKLOAD).select(
        "service", "month", "config_name", "tx_per_1000_usd", "efficiency_gain_pct")


def savings_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly saving projected to 2, 5 and 10 times the workload."""
    return cost.projection(_saved(spark, tables_dir)).select(
        "service", "month", "config_name", F.col("factor").cast("int").alias("factor"),
        "projected_monthly_saving")


CONFIG_COST_SCENARIO_SQL = """
WITH c AS (
  SELECT k.config_name, p.usd_per_hour, least(k.executor_instances + 1, ceil(500.0 / 1000.0) + 1)::INT AS total_instances
  FROM cluster_configs k JOIN instance_prices p ON k.instance_type = p.instance_type),
m AS (SELECT *, usd_per_hour * total_instances * 720 AS monthly_cost FROM c),
b AS (SELECT monthly_cost AS base FROM m WHERE config_name = 'original'),
s AS (SELECT m.*, b.base - m.monthly_cost AS monthly_saving, b.base FROM m, b)
SELECT config_name, total_instances, monthly_cost, monthly_cost / (500.0 * 3600 * 720) * 1000 AS cost_per_1000_tx,
       monthly_saving, 100.0 * monthly_saving / base AS saving_pct, monthly_saving * 12 AS yearly_saving,
       CASE WHEN monthly_saving > 0 THEN 2000.0 / monthly_saving ELSE 0.0 END AS payback_months,
       100.0 * (monthly_saving * 12 - 2000.0) / 2000.0 AS roi_pct
FROM s
"""

_PRICED = """w AS (
  SELECT service, CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS month,
         sum(n_transactions) / (720.0 * 3600) AS tx_per_second, 720 AS hours
  FROM (SELECT DISTINCT * FROM requests) GROUP BY 1, 2),
pw AS (
  SELECT w.service, w.month, k.config_name, w.tx_per_second, w.hours, k.executor_instances, k.instance_type, p.usd_per_hour
  FROM w, cluster_configs k JOIN instance_prices p ON k.instance_type = p.instance_type),
sz AS (SELECT *, ceil(tx_per_second / 1000.0)::BIGINT AS instances_needed FROM pw),
sz2 AS (SELECT *, least(executor_instances + 1, instances_needed + 1)::BIGINT AS total_instances,
               instances_needed > executor_instances AS under_provisioned FROM sz),
ic AS (SELECT *, usd_per_hour * total_instances AS hourly_cost, usd_per_hour * total_instances * hours AS monthly_cost,
         CASE WHEN tx_per_second = 0 THEN 0.0
              ELSE usd_per_hour * total_instances * hours / (tx_per_second * 3600.0 * hours) * 1000.0 END AS cost_per_1000_tx
       FROM sz2),
cs AS (SELECT *, max(CASE WHEN config_name = 'original' THEN monthly_cost END) OVER (PARTITION BY service, month) AS baseline_monthly_cost
       FROM ic),
cs2 AS (SELECT *, baseline_monthly_cost - monthly_cost AS monthly_saving,
          (baseline_monthly_cost - monthly_cost) * 12 AS yearly_saving,
          CASE WHEN baseline_monthly_cost = 0 THEN NULL ELSE 100.0 * (baseline_monthly_cost - monthly_cost) / baseline_monthly_cost END AS saving_pct
        FROM cs)"""

PRICED_WORKLOADS_SQL = f"""WITH {_PRICED}
SELECT service, month, config_name, tx_per_second, hours, executor_instances, instance_type, usd_per_hour FROM pw"""

INSTANCE_SIZING_SQL = f"""WITH {_PRICED}
SELECT service, month, config_name, instances_needed, total_instances, under_provisioned FROM sz2"""

INFRASTRUCTURE_COST_SQL = f"""WITH {_PRICED}
SELECT service, month, config_name, hourly_cost, monthly_cost, cost_per_1000_tx FROM ic"""

COST_SAVINGS_SQL = f"""WITH {_PRICED}
SELECT service, month, config_name, baseline_monthly_cost, monthly_cost, monthly_saving, yearly_saving, saving_pct FROM cs2"""

OPTIMIZATION_ROI_SQL = f"""WITH {_PRICED}
SELECT service, month, config_name, monthly_saving,
       CASE WHEN monthly_saving > 0 THEN 2000.0 / monthly_saving ELSE 0.0 END AS payback_months,
       coalesce(monthly_saving > 0, false) AS pays_back, yearly_saving - 2000.0 AS net_first_year,
       100.0 * (yearly_saving - 2000.0) / 2000.0 AS roi_pct
FROM cs2"""

COST_EFFICIENCY_SQL = f"""WITH {_PRICED},
e AS (SELECT *, CASE WHEN monthly_cost = 0 THEN NULL ELSE 1000.0 * tx_per_second / monthly_cost END AS v FROM ic),
e2 AS (SELECT *, max(CASE WHEN config_name = 'original' THEN v END) OVER (PARTITION BY service, month) AS base FROM e)
SELECT service, month, config_name, v AS tx_per_1000_usd,
       CASE WHEN base IS NULL OR base = 0 THEN NULL WHEN config_name = 'original' THEN 0.0
            ELSE 100.0 * (v / base - 1.0) END AS efficiency_gain_pct
FROM e2"""

SAVINGS_PROJECTION_SQL = f"""WITH {_PRICED}
SELECT service, month, config_name, f.factor::INT AS factor, monthly_saving * f.factor AS projected_monthly_saving
FROM cs2, (VALUES (2), (5), (10)) f(factor)"""
