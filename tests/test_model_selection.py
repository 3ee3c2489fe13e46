"""Choosing settings by patient folds, feature importance, and odd amounts in the fraud model."""

from collections import Counter

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from carelens.operators import fraud_model, model, model_selection
from carelens.plans import model_reports
from carelens.sources.tables import read_table


def test_settings_are_chosen_by_folds_of_patients(spark, sf01, monkeypatch, scratch_dir):
    monkeypatch.setattr(model_reports, "work_dir", lambda spark, name: scratch_dir)
    found = model_reports.readmission_model_selection(spark, sf01).collect()
    assert len(found) == 30 and sum(r.chosen for r in found) == 5
    rows = spark.read.parquet(f"{scratch_dir}/rows")
    assert rows.count() == sum(r.test_rows for r in found[:5])
    patients = read_table(spark, sf01, "admissions").select("admission_id", "patient_id").distinct()
    assert rows.join(patients, "admission_id").groupBy("patient_id").agg(F.count_distinct("fold").alias("n")).where("n > 1").count() == 0
    means = Counter()
    for r in found:
        means[r.regularisation, r.mix] += r.auc / 5
    chosen = next((r.regularisation, r.mix) for r in found if r.chosen)
    assert chosen == max(means, key=lambda s: (means[s], *s)) and means[chosen] > 0.55
    assert model.predict(PipelineModel.load(f"{scratch_dir}/model"), rows).count() == rows.count()


def test_exchanging_a_feature_uses_every_value_once(spark, sf01):
    rows = model.model_rows(read_table(spark, sf01, "admissions"), "test")
    once, again = (model_selection.exchanged(r, "age").orderBy("admission_id").collect() for r in (rows, rows.repartition(5, "age")))
    before = rows.orderBy("admission_id").collect()
    assert once == again
    assert Counter(r.age for r in once) == Counter(r.age for r in before)
    assert [(r.admission_id, r.bmi) for r in once] == [(r.admission_id, r.bmi) for r in before]
    assert sum(a.age == b.age for a, b in zip(once, before)) < len(before) / 5


def test_importance_is_what_the_model_loses(spark, sf01):
    found = {r.feature: r for r in model_reports.readmission_feature_importance(spark, sf01).collect()}
    assert set(found) == set(model.FEATURES) and len({r.base_auc for r in found.values()}) == 1
    assert all(abs(r.base_auc - r.shuffled_auc - r.importance) < 1e-12 for r in found.values())
    assert found["diabetes_encoded"].importance > found["medication_count"].importance


def test_fraud_features_of_amounts_that_are_no_numbers(spark):
    # Made-up scored payments.
    amounts = [(float("nan"), 100.0), (float("inf"), 100.0), (float("-inf"), 100.0), (None, 100.0), (50.0, float("nan")), (50.0, 0.0), (50.0, 100.0)]
    scored = spark.createDataFrame([(str(k), False, None, 0.1, a, b, 1, False, False, "LOW") for k, (a, b) in enumerate(amounts)],
                                   "transaction_id string, is_fraud_actual boolean, event_time timestamp, risk_score double, amount double, "
                                   "avg_transaction double, transactions_last_hour long, location_mismatch boolean, unusual_time boolean, risk_category string")
    found = [(r.amount, r.amount_ratio) for r in fraud_model.features(scored).orderBy("transaction_id").collect()]
    assert found == [(0.0, 0.0)] * 4 + [(50.0, 0.0), (50.0, 0.0), (50.0, 0.5)]
