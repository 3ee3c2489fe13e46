"""Whole jobs and generators run over the tables."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from carelens.operators import fraud_model, synthetic
from carelens.plans import jobs, publish_reports, requirement_reports, transaction_reports
from carelens.sources import sinks
from carelens.sources.tables import read_table


def test_readmission_analysis_job(spark, sf001, scratch_dir):
    adm = read_table(spark, sf001, "admissions")
    sinks.write_csv(adm, f"{scratch_dir}/export")
    enriched = jobs.readmission_analysis_job(spark, f"{scratch_dir}/export", f"{scratch_dir}/job")
    assert enriched.count() == adm.count()
    assert len(enriched.columns) == len(adm.columns) + 8
    out = jobs.latest_output(spark, f"{scratch_dir}/job")
    for part in ["sample", "numeric_profile", "readmission_stats", "age_readmission_counts"]:
        assert spark.read.option("header", True).csv(f"{out}/{part}").count() > 0
    metrics = {r.name for r in spark.read.parquet(f"{out}/run_metrics").collect()}
    assert {"rows", "columns", "readmission_rate", "auc_roc"} <= metrics


def test_readmission_analysis_job_runs_again_into_the_same_folder(spark, sf001, scratch_dir):
    adm = read_table(spark, sf001, "admissions")
    broken = F.when(F.col("admission_id") % 50 == 0, F.lit("two\nlines")).otherwise(F.col("gender"))  # made-up text
    sinks.write_csv(adm, f"{scratch_dir}/first")
    sinks.write_csv(adm.where("admission_id % 2 = 0").withColumn("gender", broken), f"{scratch_dir}/second")
    for export in ("first", "second"):
        jobs.readmission_analysis_job(spark, f"{scratch_dir}/{export}", f"{scratch_dir}/job")
    got = spark.read.parquet(f"{jobs.latest_output(spark, f'{scratch_dir}/job')}/enriched")
    assert got.count() == adm.where("admission_id % 2 = 0").count() > got.where("gender = 'two\nlines'").count() > 0


def test_fraud_cost_report(spark, sf001, scratch_dir):
    s = jobs.run_fraud_cost_report(spark, sf001, scratch_dir).first()
    assert s.all_passed == all(s.requirements)
    assert s.costs.saving_pct == pytest.approx(50.0)
    assert set(s.detections.by_category) == {"HIGH", "MEDIUM", "LOW"}
    assert s.detections.total_transactions == read_table(spark, sf001, "admissions").count()


def test_fraud_model_beats_the_rule_and_loads_back(spark, sf01, scratch_dir):
    scored = transaction_reports.scored_transactions(spark, sf01)
    predictions = transaction_reports.train_fraud_model(scored, scratch_dir)
    figures = fraud_model.compare(predictions)
    assert figures["model_auc"] >= 0.95 and figures["model_auc"] > figures["rule_auc"]
    latest = spark.read.parquet(f"{scratch_dir}/features").where("month = date'2026-03-01'")
    again = fraud_model.predict(PipelineModel.load(f"{scratch_dir}/model"), latest)
    assert sorted(again.collect()) == sorted(predictions.collect())


def test_fraud_model_needs_both_labels(spark, sf001):
    rows = fraud_model.features(transaction_reports.scored_transactions(spark, sf001))
    with pytest.raises(ValueError):
        fraud_model.fit(rows.where("not label"))


def test_fraud_model_training_deals_many_rows_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(fraud_model, "TASK_ROWS", 100)
    rows = spark.range(0, 1000, 1, 2)
    sizes = fraud_model.dealt(rows).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 10 and max(r["count"] for r in sizes) <= 110
    assert fraud_model.dealt(rows.limit(50)).count() == 50


def test_release_gate_writes_a_status_for_each_requirement(spark, sf001, scratch_dir):
    verdicts = requirement_reports.run_release_gate(spark, sf001, scratch_dir).collect()
    status = spark.read.json(f"{scratch_dir}/status").first()
    assert len(verdicts) == 8 and status.checked_at
    assert status.status.asDict() == {v.requirement: v.status for v in verdicts}


def test_generated_feed_is_deterministic_and_valid(spark, sf001):
    a = publish_reports.synthetic_patient_feed(spark, sf001)
    b = publish_reports.synthetic_patient_feed(spark, sf001)
    assert sorted(a.collect()) == sorted(b.collect())
    from carelens.operators import feed
    msgs = a.select("topic", F.lit(0).alias("kafka_partition"), F.lit(0).cast("long").alias("kafka_offset"),
                    F.current_timestamp().alias("kafka_ts"), "value")
    assert feed.quarantine(msgs).count() == 0
    n = read_table(spark, sf001, "admissions").select("patient_id").distinct().count()
    assert a.count() == 3 * n


def test_generated_transactions(spark, sf001):
    acc = read_table(spark, sf001, "accounts")
    tx = synthetic.transactions(acc, 5, 1_767_225_600_000_000, 86_400)
    assert tx.count() == 5 * acc.count() == tx.select("transaction_id").distinct().count()
    assert tx.where(F.col("amount") < 1).where(~F.col("is_fraud_actual")).count() == 0


def test_command_line(spark, sf001, scratch_dir):
    from carelens.__main__ import main
    assert main(["query", "fraud_reports.fraud_by_category", "--tables", sf001, "--out", f"{scratch_dir}/q"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/q").count() == 3
    code = main(["fraud-cost-report", "--tables", sf001, "--out", f"{scratch_dir}/r"])
    assert code == (0 if spark.read.json(f"{scratch_dir}/r/summary").first().all_passed else 1)
    failed = main(["release-gate", "--tables", sf001, "--out", f"{scratch_dir}/g"])
    assert failed == int(spark.read.parquet(f"{scratch_dir}/g/verdicts").where("not passed").count() > 0)


def test_send_slots_follow_the_rate(spark):
    ids = spark.range(0, 250).select((F.col("id") * 7 + 100_000).alias("patient_id"))
    slotted = synthetic.send_slots(ids, "patient_id", 1_000_000, 10.0, bucket=50)
    got = sorted((r.patient_id, r.send_time) for r in slotted.collect())
    start = got[0][1]
    assert [round((t - start).total_seconds(), 6) for _, t in got] == [k / 10.0 for k in range(250)]
