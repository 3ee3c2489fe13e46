"""Readmission model: split properties, weight signs, held-out AUC, save and load."""

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from carelens.operators import model
from carelens.plans.model_reports import train_and_record
from carelens.sources.tables import read_table


def test_split_is_stable_and_partition_independent(spark, sf01):
    adm = read_table(spark, sf01, "admissions")
    a = {r.admission_id: r.split for r in model.train_test_split(adm.repartition(1)).collect()}
    b = {r.admission_id: r.split for r in model.train_test_split(adm.repartition(7, "age").orderBy("bmi")).collect()}
    assert a == b


def test_split_share(spark):
    ids = spark.range(1, 200_001).withColumnRenamed("id", "admission_id")
    share = model.train_test_split(ids).agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert abs(share - 0.2) < 0.01


def test_training_quality_and_round_trip(spark, data_dir, scratch_dir):
    adm = read_table(spark, f"{data_dir}/sf0.1", "admissions")
    fitted, weights, evaluation = train_and_record(adm, scratch_dir)
    w = {r.feature: r.weight for r in weights.collect()}
    assert list(w) == model.FEATURES + ["intercept"]
    assert w["diabetes_encoded"] > 0 and w["hypertension_encoded"] > 0
    ev = evaluation.first()
    assert ev.auc_roc >= 0.60 and ev.test_rows > 0 and 0 < ev.positives < ev.test_rows
    test_rows = model.model_rows(adm, "test")
    again = PipelineModel.load(f"{scratch_dir}/model")
    a = {r.admission_id: r.probability for r in model.predict(fitted, test_rows).collect()}
    b = {r.admission_id: r.probability for r in model.predict(again, test_rows).collect()}
    assert a == b and all(0 < p < 1 for p in a.values())
    assert spark.read.json(f"{scratch_dir}/feature_weights").count() == len(model.FEATURES) + 1
    names = {r.name for r in spark.read.parquet(f"{scratch_dir}/run_metrics").collect()}
    assert {"auc_roc", "param_maxIter", "param_regParam"} <= names


def test_auc_null_with_one_class(spark):
    preds = spark.createDataFrame([(1, 0, 0.3, 0.0), (2, 0, 0.6, 1.0)],
                                  "admission_id long, label int, probability double, prediction double")
    assert model.evaluate(preds).first().auc_roc is None
