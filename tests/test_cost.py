"""Cost model: the published figures and the per-workload reports."""

# Configurations, prices and requests built in these tests are made up for the test.

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelens.operators import cost


def _dims(spark):
    configs = spark.createDataFrame(
        [("original", 4, 4, 16, 8, "m5.xlarge"), ("optimized", 2, 2, 8, 4, "m5.large"),
         ("highly_optimized", 1, 2, 4, 2, "m5.large")],
        "config_name string, executor_instances int, executor_cores int, executor_memory_gb int, "
        "driver_memory_gb int, instance_type string")
    prices = spark.createDataFrame([("m5.xlarge", 0.192), ("m5.large", 0.096), ("c5.xlarge", 0.170)],
                                   "instance_type string, usd_per_hour double")
    return configs, prices


def test_published_scenario(spark):
    configs, prices = _dims(spark)
    rows = {r.config_name: r for r in cost.config_scenario(configs, prices).collect()}
    o, h = rows["original"], rows["highly_optimized"]
    assert (o.total_instances, h.total_instances) == (2, 2)
    assert o.monthly_cost == pytest.approx(276.48) and h.monthly_cost == pytest.approx(138.24)
    assert o.cost_per_1000_tx == pytest.approx(0.000213333, rel=1e-5)
    assert h.cost_per_1000_tx == pytest.approx(0.000106667, rel=1e-5)
    assert (h.monthly_saving, h.saving_pct, h.yearly_saving) == pytest.approx((138.24, 50.0, 1658.88))
    assert (h.payback_months, h.roi_pct) == pytest.approx((14.4676, -17.056), rel=1e-4)
    assert o.payback_months == 0.0


def test_unpriced_instance_type_stops(spark):
    configs, prices = _dims(spark)
    bad = configs.unionByName(configs.limit(1).withColumn("config_name", F.lit("x"))
                              .withColumn("instance_type", F.lit("z9.huge")))
    with pytest.raises(Exception, match="no price"):
        cost.config_scenario(bad, prices).collect()


def test_savings_boundary_and_projection(spark):
    df = spark.createDataFrame([("w", "original", 10000.0), ("w", "cand", 6500.0)],
                               "wl string, config_name string, monthly_cost double")
    s = {r.config_name: r for r in cost.roi(cost.savings(df, ["wl"])).collect()}
    assert s["cand"].saving_pct == pytest.approx(35.0) and s["cand"].saving_pct >= 35
    assert s["original"].monthly_saving == 0.0 and s["original"].pays_back is False
    p = sorted((r.factor, r.projected_monthly_saving)
               for r in cost.projection(spark.createDataFrame([(138.24,)], "monthly_saving double")).collect())
    assert p == [(2, pytest.approx(276.48)), (5, pytest.approx(691.2)), (10, pytest.approx(1382.4))]


def test_efficiency(spark):
    df = spark.createDataFrame([("w", "original", 1200.0, 276.48), ("w", "half", 1200.0, 138.24)],
                               "wl string, config_name string, tx_per_second double, monthly_cost double")
    e = {r.config_name: r for r in cost.efficiency(df, ["wl"]).collect()}
    assert e["original"].tx_per_1000_usd == pytest.approx(4340.28, rel=1e-5)
    assert e["original"].efficiency_gain_pct == 0.0 and e["half"].efficiency_gain_pct == pytest.approx(100.0)


def test_workloads_and_sizing(spark):
    configs, prices = _dims(spark)
    t = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    reqs = spark.createDataFrame([(1, t, "a", 500 * 720 * 3600), (1, t, "a", 500 * 720 * 3600),
                                  (2, t, "b", 0)],
                                 "request_id long, event_time timestamp, service string, n_transactions long")
    priced = cost.priced_workloads(cost.monthly_workloads(reqs), configs, prices)
    assert priced.count() == 2 * 3
    sized = {(r.service, r.config_name): r for r in cost.sizing(priced).collect()}
    assert (sized[("a", "original")].instances_needed, sized[("a", "original")].total_instances) == (1, 2)
    assert sized[("b", "original")].instances_needed == 0
    c = {(r.service, r.config_name): r for r in cost.costs(cost.sizing(priced)).collect()}
    assert c[("a", "original")].monthly_cost == pytest.approx(276.48)
    assert c[("b", "original")].cost_per_1000_tx == 0.0


def test_unpriced_instance_type_stops_reports_that_need_no_price(spark):
    configs, prices = _dims(spark)
    workloads = spark.createDataFrame([("a", 1.0)], "service string, tx_per_second double").withColumns(
        {"month": F.lit("2026-01-01").cast("date"), "hours": F.lit(720)})
    unpriced = prices.where("instance_type is null")
    with pytest.raises(Exception, match="no price"):
        cost.sizing(cost.priced_workloads(workloads, configs, unpriced)).select("config_name", "total_instances").collect()


def test_any_number_of_configurations(spark):
    configs, prices = _dims(spark)
    many = configs.limit(1).crossJoin(spark.range(10_001)).drop("id")
    workloads = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "service string, tx_per_second double").withColumns(
        {"month": F.lit("2026-01-01").cast("date"), "hours": F.lit(720)})
    assert cost.priced_workloads(workloads, many, prices).count() == 2 * 10_001
