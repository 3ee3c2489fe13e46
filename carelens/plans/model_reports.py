"""Readmission model reports: split, training, held-out scoring and evaluation."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from carelens.operators import model, model_selection
from carelens.session import work_dir
from carelens.sources import sinks
from carelens.sources.tables import read_table


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct admission_id on the 'train' or 'test' side (seed 42, 80/20)."""
    return model.train_test_split(read_table(spark, tables_dir, "admissions"))


def train_and_record(admissions: DataFrame, out_dir: str, metrics_path: str | None = None,
                     run_id: str | None = None) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit on the train side, save the model and load it back, score the test side with
    the loaded copy, record run metrics and write the weights as JSON.
    Returns (model, weights, evaluation)."""
    spark = admissions.sparkSession
    fitted = model.fit(model.model_rows(admissions, "train"))
    fitted.write().save(f"{out_dir}/model")
    fitted = PipelineModel.load(f"{out_dir}/model")
    weights = model.feature_weights(fitted)
    sinks.write_json(weights.coalesce(1), f"{out_dir}/feature_weights")
    evaluation = model.evaluate(model.predict(fitted, model.model_rows(admissions, "test")))
    row = evaluation.first()
    params = {f"param_{k}": v for k, v in model.LR_PARAMS.items()}
    sinks.append_run_metrics(spark, metrics_path or f"{out_dir}/run_metrics", run_id or uuid.uuid4().hex, "train",
                             {"auc_roc": row["auc_roc"], "test_rows": row["test_rows"], **params})
    return fitted, weights, evaluation


def readmission_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed weight of each of the seven features and the intercept."""
    _, weights, _ = train_and_record(read_table(spark, tables_dir, "admissions"), work_dir(spark, "model"))
    return weights


def readmission_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out admissions scored with the trained model."""
    adm = read_table(spark, tables_dir, "admissions")
    fitted = model.fit(model.model_rows(adm, "train"))
    return model.predict(fitted, model.model_rows(adm, "test"))


def readmission_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve on the held-out admissions."""
    adm = read_table(spark, tables_dir, "admissions")
    fitted = model.fit(model.model_rows(adm, "train"))
    return model.evaluate(model.predict(fitted, model.model_rows(adm, "test")))


def readmission_model_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the curve per setting and fold; the chosen setting's model is saved and recorded."""
    out = work_dir(spark, "model-selection")
    sinks.write_parquet(model_selection.selection_rows(read_table(spark, tables_dir, "admissions")), f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    found = model_selection.cross_validate(rows)
    regularisation, mix = next(f[:2] for f in found if f[-1])
    labels = rows.select(model.LABEL).distinct().count()
    if labels == 2:
        params = model.LR_PARAMS | {"regParam": float(regularisation), "elasticNetParam": float(mix)}
        model.fit(rows, params).write().save(f"{out}/model")
        sinks.append_run_metrics(spark, f"{out}/run_metrics", uuid.uuid4().hex, "selection", {"model": f"{out}/model", **params})
    return spark.createDataFrame(found, "regularisation decimal(4,3), mix decimal(2,1), fold int, test_rows long, auc double, chosen boolean")


def readmission_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the readmission model's area under the curve loses when a feature's values are dealt out anew."""
    admissions, out = read_table(spark, tables_dir, "admissions"), work_dir(spark, "feature-importance")
    fitted = model.fit(model.model_rows(admissions, "train"))
    sinks.write_parquet(model.model_rows(admissions, "test"), f"{out}/rows")
    return spark.createDataFrame(model_selection.feature_importance(fitted, spark.read.parquet(f"{out}/rows")),
                                 "feature string, base_auc double, shuffled_auc double, importance double")
