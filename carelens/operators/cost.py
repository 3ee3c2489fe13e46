"""Infrastructure cost of cluster configurations for workloads from the usage log.

A workload is a service and calendar month with its transaction rate. Every
workload is priced under every candidate configuration, and compared with the
baseline configuration of the same workload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.common import pct, ratio, utc_month

HOURS_PER_MONTH = 720
TX_PER_INSTANCE = 1000.0       # transactions per second one instance serves
BASELINE_CONFIG = "original"
INVESTMENT = 2000.0            # one-off cost of the optimisation
PROJECTION_FACTORS = [2, 5, 10]


def priced_configs(configs: DataFrame, prices: DataFrame) -> DataFrame:
    """Configurations with their instance type's hourly price; an unpriced type stops the job.

    The check is part of ``config_name`` too, which every report reads, so it also stops
    reports that don't need the price.
    """
    p = prices.select("instance_type", "usd_per_hour")
    joined = configs.join(p, "instance_type", "left")
    def if_priced(name: str) -> Column:
        missing = F.concat(F.lit("no price for instance type "), F.coalesce(F.col("instance_type"), F.lit("NULL")))
        return F.when(F.col("usd_per_hour").isNull(), F.raise_error(missing)).otherwise(F.col(name)).alias(name)

    return joined.select(if_priced("config_name"), "executor_instances", "instance_type",
                         if_priced("usd_per_hour").cast("double").alias("usd_per_hour"))


def monthly_workloads(requests: DataFrame, hours: int = HOURS_PER_MONTH) -> DataFrame:
    """Transactions per second of each service and UTC month (distinct requests)."""
    return (requests.dropDuplicates(["request_id"])
            .groupBy("service", utc_month("event_time").alias("month"))
            .agg(F.sum("n_transactions").alias("_tx"))
            .select("service", "month",
                    (F.col("_tx").cast("double") / F.lit(float(hours * 3600))).alias("tx_per_second"),
                    F.lit(hours).alias("hours")))


def priced_workloads(workloads: DataFrame, configs: DataFrame, prices: DataFrame) -> DataFrame:
    """Every workload paired with every priced configuration (rows = workloads x configs).

    The pairing is the product the report asks for; Spark sends the smaller side to all tasks
    when its size allows.
    """
    return workloads.crossJoin(priced_configs(configs, prices)).select(
        "service", "month", "config_name", "tx_per_second", "hours", "executor_instances",
        "instance_type", "usd_per_hour")


def sizing(df: DataFrame) -> DataFrame:
    """instances_needed, total_instances (capped by the configuration) and under_provisioned."""
    needed = F.ceil(F.col("tx_per_second") / F.lit(TX_PER_INSTANCE)).cast("long")
    return df.withColumn("instances_needed", needed).withColumns({
        "total_instances": F.least(F.col("executor_instances") + 1, F.col("instances_needed") + 1).cast("long"),
        "under_provisioned": F.col("instances_needed") > F.col("executor_instances"),
    })


def costs(sized: DataFrame) -> DataFrame:
    """hourly_cost, monthly_cost and cost_per_1000_tx (0 without traffic)."""
    hourly = F.col("usd_per_hour") * F.col("total_instances")
    return sized.withColumn("hourly_cost", hourly).withColumn(
        "monthly_cost", F.col("hourly_cost") * F.col("hours")).withColumn(
        "cost_per_1000_tx",
        F.when(F.col("tx_per_second") == 0, F.lit(0.0)).otherwise(
            F.col("monthly_cost") / (F.col("tx_per_second") * F.lit(3600.0) * F.col("hours")) * F.lit(1000.0)))


def savings(costed: DataFrame, workload_keys: list[str], baseline: str = BASELINE_CONFIG) -> DataFrame:
    """Saving of each configuration against the baseline configuration of the same workload.

    The baseline cost is taken with a window over the workload's handful of
    configuration rows, so no self-join is needed.
    """
    w = Window.partitionBy(*workload_keys)
    base = F.max(F.when(F.col("config_name") == baseline, F.col("monthly_cost"))).over(w)
    out = costed.withColumn("baseline_monthly_cost", base)
    out = out.withColumn("monthly_saving", F.col("baseline_monthly_cost") - F.col("monthly_cost"))
    return out.withColumns({
        "yearly_saving": F.col("monthly_saving") * F.lit(12.0),
        "saving_pct": pct(F.col("monthly_saving"), F.col("baseline_monthly_cost"), None),
    })


def roi(saved: DataFrame, investment: float = INVESTMENT) -> DataFrame:
    """Payback months (0 without a saving), first-year net and ROI of an investment."""
    pays = F.col("monthly_saving") > 0
    return saved.withColumns({
        "payback_months": F.when(pays, F.lit(investment) / F.col("monthly_saving")).otherwise(F.lit(0.0)),
        "pays_back": F.coalesce(pays, F.lit(False)),
        "net_first_year": F.col("yearly_saving") - F.lit(investment),
    }).withColumn("roi_pct", F.lit(100.0) * F.col("net_first_year") / F.lit(investment))


def efficiency(costed: DataFrame, workload_keys: list[str], baseline: str = BASELINE_CONFIG) -> DataFrame:
    """Transactions per second bought per 1,000 of monthly spend, and the change
    against the baseline configuration of the same workload."""
    v = ratio(F.lit(1000.0) * F.col("tx_per_second"), F.when(F.col("monthly_cost") != 0, F.col("monthly_cost")))
    out = costed.withColumn("tx_per_1000_usd", v)
    base = F.max(F.when(F.col("config_name") == baseline, F.col("tx_per_1000_usd"))).over(
        Window.partitionBy(*workload_keys))
    out = out.withColumn("_base", base)
    gain = (F.when(F.col("_base").isNull() | (F.col("_base") == 0), F.lit(None).cast("double"))
            .when(F.col("config_name") == baseline, F.lit(0.0))
            .otherwise(F.lit(100.0) * (F.col("tx_per_1000_usd") / F.col("_base") - F.lit(1.0))))
    return out.withColumn("efficiency_gain_pct", gain).drop("_base")


def projection(saved: DataFrame, factors: list[int] | None = None) -> DataFrame:
    """Monthly saving scaled linearly to larger workloads; no resizing is modelled."""
    factors = factors or PROJECTION_FACTORS
    return saved.withColumn("factor", F.explode(F.array(*[F.lit(int(f)) for f in factors]))) \
        .withColumn("projected_monthly_saving", F.col("monthly_saving") * F.col("factor"))


def config_scenario(configs: DataFrame, prices: DataFrame, tps: float = 500.0,
                    hours: int = HOURS_PER_MONTH, investment: float = INVESTMENT,
                    baseline: str = BASELINE_CONFIG) -> DataFrame:
    """Every configuration priced for one fixed workload, with savings and payback."""
    scenario = priced_configs(configs, prices).withColumns({
        "tx_per_second": F.lit(float(tps)), "hours": F.lit(int(hours)), "_scenario": F.lit(1)})
    rows = roi(savings(costs(sizing(scenario)), ["_scenario"], baseline), investment)
    return rows.select("config_name", F.col("total_instances").cast("int").alias("total_instances"),
                       "monthly_cost", "cost_per_1000_tx", "monthly_saving", "saving_pct", "yearly_saving",
                       "payback_months", "roi_pct")
