"""Every query that has a SQL statement beside it returns the same rows as DuckDB
running that statement over the same tables."""

import os

import pytest

from carelens.plans import (admissions_reports, alert_reports, cost_reports, feed_reports, fraud_reports, jobs,
                            quality_reports, record_jobs, requirement_reports, service_reports, transaction_reports)
from tests.helpers import assert_same_rows, duck, rows

CASES = [
    (m, name) for m, names in [
        (admissions_reports, ["blood_pressure_split", "destination_index", "readmission_risk", "table_shape",
                              "numeric_profile",
                              "readmission_stats", "age_readmission_counts", "chronic_condition_stats",
                              "readmission_rate", "hospital_costs", "readmission_by_hospital_month",
                              "means_with_defaults", "head_sample", "patient_readmission_intervals",
                              "readmission_label_agreement", "destination_outcomes", "bed_occupancy"]),
        (fraud_reports, ["transaction_features", "admission_fraud_scoring", "fraud_summary", "fraud_by_category"]),
        (service_reports, ["latency_stats", "latency_percentiles", "availability", "throughput", "latest_requests",
                           "running_throughput", "service_daily_report", "latency_checks", "latency_headroom"]),
        (transaction_reports, ["transactions_last_hour", "time_since_last_transaction", "transaction_risk_scoring",
                               "detection_quality", "account_fraud_profile", "merchant_category_fraud",
                               "region_mismatch_by_risk", "scoring_latency_by_risk", "stay_payment_totals"]),
        (cost_reports, ["config_cost_scenario", "priced_workloads", "instance_sizing", "infrastructure_cost",
                        "cost_savings", "optimization_roi", "cost_efficiency", "savings_projection"]),
        (requirement_reports, ["slo_checks", "requirements_rollup", "production_gate_job"]),
        (record_jobs, ["admissions_cleaning_job", "patient_event_assembly", "account_baseline_refresh", "patient_history"]),
        (jobs, ["fraud_cost_report_job"]),
        (quality_reports, ["completeness", "data_drift", "drift_by_month", "schema_compliance",
                           "data_quality_checks"]),
        (feed_reports, ["feed_quarantine", "feed_lateness"]),
        (alert_reports, ["sustained_alerts", "capacity_signal", "autoscaling_replay"]),
    ] for name in names
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_sql(spark, sf01, module, name):
    df = getattr(module, name)(spark, sf01)
    cols, expected = duck(getattr(module, name.upper() + "_SQL"), sf01)
    assert df.columns == cols
    assert_same_rows(rows(df), expected)


def test_alerts_match_sql_where_runs_exist(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    df = alert_reports.sustained_alerts(spark, tables)
    _, expected = duck(alert_reports.SUSTAINED_ALERTS_SQL, tables)
    assert expected, "the larger tables hold sustained runs"
    assert_same_rows(rows(df), expected)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_sql_on_dirty_tables(spark, data_dir, module, name):
    """The same comparison on a small copy of the tables with NULLs, repeated rows and
    repeated keys, where one is available next to the scale folders."""
    tables = f"{data_dir}/odd"
    if not os.path.isdir(tables):
        pytest.skip("no dirty copy of the tables")
    df = getattr(module, name)(spark, tables)
    cols, expected = duck(getattr(module, name.upper() + "_SQL"), tables)
    assert df.columns == cols
    assert_same_rows(rows(df), expected)
