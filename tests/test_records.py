"""Clean, de-identified and assembled records, payments and calls, on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelens import schemas
from carelens.operators import alerts, checks, feed, fraud, payments, records, service
from carelens.sources import sinks
from carelens.sources.tables import read_csv_inferred

DAY = dt.date(2026, 1, 1)


def admissions(spark, *lines):
    rows = [tuple(line.get(name) for name in schemas.ADMISSIONS.names) for line in lines]
    return spark.createDataFrame(rows, schemas.ADMISSIONS)


def test_cleaning_reads_every_spelling_and_lists_the_rest(spark):
    dirty = admissions(
        spark,
        {"admission_id": 1, "patient_id": 7, "gender": " M ", "diabetes": " YES", "blood_pressure": "150 / 90",
         "discharge_destination": "nursing facility"},
        {"admission_id": 2, "patient_id": 7, "gender": "?", "hypertension": "n", "blood_pressure": "99999999999/80"},
        {"admission_id": 2, "patient_id": 7, "gender": "?", "hypertension": "n", "blood_pressure": "99999999999/80"})
    clean = records.clean_admissions(dirty)
    one, two = clean.orderBy("admission_id").collect()
    assert (one.gender, one.diabetes, one.discharge_destination, one.systolic_bp, one.diastolic_bp) == (
        "Male", "Yes", "Nursing_Facility", 150, 90)
    assert (two.gender, two.hypertension, two.systolic_bp, two.diastolic_bp) == (None, "No", None, None)
    assert sorted(records.unreadable_values(dirty).collect()) == [(2, "blood_pressure", "99999999999/80"), (2, "gender", "?")]
    assert sorted(records.clean_admissions(clean).collect(), key=lambda r: r.admission_id) == [one, two]


def test_deidentified_keys_are_stable_and_need_the_secret(spark):
    stays = admissions(spark, {"admission_id": 1, "patient_id": 1, "age": 93, "admission_date": DAY},
                       {"admission_id": 2, "patient_id": 1, "age": 89})
    first, second = records.deidentify(stays, "made-up").orderBy("age").collect()
    assert first.patient_key == second.patient_key and len({first.stay_key, second.stay_key, first.patient_key}) == 3
    assert (first.age, second.age, second.admission_year, first.admission_year) == (89, 90, 2026, None)
    assert records.deidentify(stays, "made-up").where(F.col("patient_key") == first.patient_key).count() == 2
    assert records.deidentify(stays, "another").where(F.col("patient_key") == first.patient_key).count() == 0
    with pytest.raises(ValueError):
        records.deidentify(stays, "")


def test_schema_fit_finds_changed_columns(spark, scratch_dir):
    stays = admissions(spark, {"admission_id": 2**40, "patient_id": 1, "age": 4, "bmi": 20.0, "gender": "a\nb"},
                       {"admission_id": 2, "patient_id": 2, "age": 5, "bmi": 21.0, "gender": ""})
    sinks.write_csv(stays.withColumn("age", F.when(F.col("age") == 4, "four").otherwise("5")), f"{scratch_dir}/export")
    got = {r.column_name: r for r in records.schema_fit(read_csv_inferred(spark, f"{scratch_dir}/export", multi_line=True)).collect()}
    assert (got["admission_id"].inferred_type, got["patient_id"].inferred_type) == ("BIGINT", "INT")
    assert (got["age"].inferred_type, got["age"].fits) == ("STRING", False)
    assert (got["cholesterol"].inferred_type, got["cholesterol"].fits) == ("STRING", True)
    assert [n for n, r in got.items() if not r.fits] == ["age"]


def test_patient_event_takes_the_newest_message_of_each_topic(spark):
    def message(topic, offset, body):
        return topic, 0, offset, dt.datetime(2026, 1, 1, 0, 0, offset), '{"patient_id": 1, "timestamp": "2026-01-01T00:00:00"' + body + "}"
    messages = spark.createDataFrame([
        message("patient_vitals", 1, ', "heart_rate": 60, "spo2": 97'), message("patient_vitals", 2, ', "heart_rate": 70'),
        message("lab_results", 3, ""), ("lab_results", 0, 4, dt.datetime(2026, 1, 1), "not json"),
    ], "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")
    event, = feed.patient_events(messages).collect()
    assert (event.has_admission, event.has_vitals, event.has_labs) == (False, True, True)
    assert (event.heart_rate, event.spo2, event.wbc) == (70, None, None)


def test_replay_of_scaling_actions(spark):
    actions = ["scale_out"] * 3 + ["scale_in", "hold", "scale_in", "scale_in"]
    for minutes in (5, 600):  # within one day and across days
        start = dt.datetime(2026, 1, 1)
        signal = spark.createDataFrame([("api", start + i * dt.timedelta(minutes=minutes), a) for i, a in enumerate(actions)],
                                       "service string, window_start timestamp, action string")
        assert [r.instances for r in alerts.replay_scaling(signal).orderBy("window_start").collect()] == [2, 3, 3, 2, 2, 1, 1]


def transactions(spark, amounts, fraud_amount=900.0):
    rows = [(f"T{i}", dt.datetime(2026, 1, 2, 23), 1, 7, a, a == fraud_amount) for i, a in enumerate(amounts)]
    return spark.createDataFrame(rows + rows[:1], "transaction_id string, event_time timestamp, account_id long, "
                                                  "patient_id long, amount double, is_fraud_actual boolean")


def test_refreshed_baseline_leaves_out_fraud_and_reversals(spark):
    accounts = spark.createDataFrame([(1, "LOW", 5.0, "north", ["web"], None), (2, "LOW", None, "north", [], None)],
                                     "account_id long, risk_level string, avg_transaction_amount double, home_region string, "
                                     "device_types array<string>, opened_at timestamp")
    one, two = fraud.refresh_baselines(accounts, transactions(spark, [10.0, 20.0, -20.0, None, 900.0, float("nan")])).orderBy("account_id").collect()
    assert (one.avg_transaction_amount, one.previous_amount, one.transactions_used) == (15.0, 5.0, 2)
    assert (two.avg_transaction_amount, two.transactions_used) == (None, 0)


def test_payments_count_in_every_stay_that_covers_them(spark):
    def stay(n, first, last, patient=7):
        return {"admission_id": n, "patient_id": patient, "admission_date": first, "discharge_date": last, "length_of_stay": 2}
    second = dt.date(2026, 1, 2)
    stays = admissions(spark, stay(1, DAY, second), stay(2, second, dt.date(9999, 1, 1)), stay(3, second, DAY),
                       stay(4, None, second), stay(5, DAY, second, patient=8))
    got = {r.admission_id: (r.payments, r.paid_amount) for r in
           payments.stay_payments(stays, transactions(spark, [10.0, -4.0, None])).collect()}
    assert got == {1: (3, 6.0), 2: (3, 6.0), 3: (0, 0.0), 4: (None, None), 5: (0, 0.0)}


def test_scoring_calls_of_unknown_transactions_form_a_group(spark):
    calls = spark.createDataFrame([(1, "a", 50.0, True), (1, "a", 50.0, True), (2, "a", None, False), (3, "x", None, False)],
                                  "call_id long, transaction_id string, latency_ms double, ok boolean")
    scored = spark.createDataFrame([("a", "LOW", False)], "transaction_id string, risk_category string, is_fraud boolean")
    assert set(payments.scoring_latency(calls, scored).collect()) == {
        ("LOW", False, 2, 1, 1, 50.0, 50.0, 50.0, 50.0, 1), (None, None, 1, 1, 0, 0.0, 0.0, 0.0, 0.0, 0)}


def test_release_gate_fails_values_on_the_limit_and_missing_ones(spark):
    values = spark.createDataFrame([("saving_pct", 35.0), ("avg_latency_ms", 50.0), ("p95_latency_ms", 1.0), ("data_drift", None)],
                                   "metric string, value double")
    got = {r.metric: (r.passed, r.status) for r in checks.release_gate(values).collect()}
    assert got == {"saving_pct": (True, "PASSED"), "avg_latency_ms": (False, "FAILED"), "p95_latency_ms": (True, "FAILED"),
                   "data_drift": (False, "FAILED")}


def test_a_service_without_requests_is_available(spark):
    requests = spark.createDataFrame([], "request_id long, service string, latency_ms double, ok boolean")
    assert service.levels_of(requests, "fraud-scorer").first() == (100.0, 0.0, 0.0, 0.0)
