"""Properties of the physical plans that matter at scale."""

import re

import pytest

from carelens.operators.percentiles import rank_percentiles
from carelens.plans import (admissions_reports, cost_reports, feed_reports, fraud_reports, publish_reports, quality_reports,
                            requirement_reports, service_reports, transaction_reports)
from carelens.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    fraud_reports.fraud_by_category, transaction_reports.transaction_risk_scoring,
    service_reports.latency_percentiles, quality_reports.schema_compliance, feed_reports.feed_quarantine,
])
def test_no_python_in_plan(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(fraud_reports.fraud_by_category(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("gender" not in s and "hospital_code" not in s for s in schemas)


def test_top_k_limit_runs_before_the_shuffle(spark, sf001):
    plan = _plan(service_reports.latest_requests(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_configuration_dimension_is_broadcast(spark, sf001):
    plan = _plan(cost_reports.priced_workloads(spark, sf001))
    assert "BroadcastExchange" in plan or "BroadcastNestedLoopJoin" in plan


def test_destination_labels_are_broadcast(spark, sf001):
    plan = _plan(admissions_reports.destination_index(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_feed_messages_are_parsed_once(spark, sf001):
    plan = _plan(feed_reports.feed_quarantine(spark, sf001))
    # The second call is for texts with a closing bracket only.
    assert plan.count("parseJson(") == 2


def test_payments_of_stays_are_not_broadcast(spark, sf001):
    assert "Broadcast" not in _plan(transaction_reports.stay_payment_totals(spark, sf001))


def test_generated_transactions_are_not_broadcast(spark, sf001):
    plan = _plan(publish_reports.synthetic_transactions(spark, sf001))
    # Only the positions of the accounts, which are a few rows, may be.
    joins = re.findall(r"(\w+Join) \[([a-z_]+)#", plan)
    assert {kind for kind, key in joins if key != "_b"} == {"SortMergeJoin"}


def test_last_hour_takes_two_shuffles(spark, sf001):
    plan = _plan(transaction_reports.transactions_last_hour(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


def test_velocity_profile_counts_once_and_reads_three_columns(spark, sf001):
    profile = transaction_reports.account_velocity_profile(spark, sf001)
    profile.collect()
    plan = _plan(profile).split("Initial Plan")[0]
    assert re.findall(r"ReadSchema: struct<([^>]*)>", plan) == ["transaction_id:string,event_time:timestamp,account_id:bigint"]
    # Transactions are dealt once by id and once by account and hour; whoever else needs them reuses that.
    assert len(re.findall(r"\+- Exchange hashpartitioning\((?:transaction_id#\d+|account_id#\d+L, _b#\d+L, _spread#\d+L),", plan)) == 2


def test_requirements_rollup_works_out_the_verdicts_once(spark, sf001):
    # Both summaries read the written verdicts, not the tables again.
    assert "FileScan" not in _plan(requirement_reports.requirements_rollup(spark, sf001))


def test_percentiles_count_their_values_once(spark, sf001):
    percentiles = rank_percentiles(read_table(spark, sf001, "requests"), ["service"], "latency_ms", {"p95": 0.95})
    percentiles.collect()
    assert len(re.findall(r"\+- Exchange hashpartitioning\(service#\d+, latency_ms#\d+,", _plan(percentiles).split("Initial Plan")[0])) == 1
