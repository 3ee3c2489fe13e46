"""A fraud model learnt from investigated transactions, next to the rule score.

Its features are those the rule score has when a payment arrives: nothing later than the
payment, and no label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.common import utc_month
from carelens.functions.scoring import FRAUD_THRESHOLD
from carelens.operators.fraud import detection_quality

FEATURES = ["amount", "amount_ratio", "velocity", "other_region", "at_night", "risk"]
RISK_LEVELS = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]
#: Training keeps its rows in memory, nearly 300 bytes each, and goes through them again for every tree.
TASK_ROWS = 500_000


def features(scored: DataFrame) -> DataFrame:
    """Model inputs of scored transactions, with the label and the first day of their month."""
    risk = F.coalesce(F.array_position(F.array(*[F.lit(r) for r in RISK_LEVELS]), F.upper("risk_category")), F.lit(0))
    finite = F.when(F.abs("amount") < float("inf"), F.col("amount"))  # NaN counts as more than infinity
    scored = scored.withColumn("amount", F.coalesce(finite, F.lit(0.0)))
    return scored.select(
        "transaction_id", F.col("is_fraud_actual").alias("label"), utc_month("event_time").alias("month"),
        F.col("risk_score").alias("rule_score"), "amount",
        F.coalesce(F.try_divide("amount", F.nanvl("avg_transaction", F.lit(0.0))), F.lit(0.0)).alias("amount_ratio"),
        F.col("transactions_last_hour").cast("double").alias("velocity"),
        F.col("location_mismatch").cast("double").alias("other_region"),
        F.col("unusual_time").cast("double").alias("at_night"), risk.cast("double").alias("risk"))


def dealt(rows: DataFrame) -> DataFrame:
    """``rows`` over so many tasks that none has much more than ``TASK_ROWS``.

    Files are split by their size, and a small compressed file can hold very many rows.
    """
    tasks = -(-rows.count() // TASK_ROWS)
    return rows.repartition(tasks) if tasks > rows.rdd.getNumPartitions() else rows


def fit(train: DataFrame, seed: int = 42) -> PipelineModel:
    """Boosted trees over the features; stops unless ``train`` holds fraud and regular payments."""
    if train.select("label").distinct().count() < 2:
        raise ValueError("training needs both fraudulent and regular transactions")
    trees = GBTClassifier(featuresCol="features", labelCol="target", maxIter=20, maxDepth=4, seed=seed)
    rows = dealt(train.select(*FEATURES, F.col("label").cast("double").alias("target")))
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(rows)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    probability = vector_to_array(F.col("probability"))[1]
    return (model.transform(rows).withColumn("fraud_probability", probability)
            .select("transaction_id", "label", "fraud_probability",
                    (F.col("fraud_probability") > FRAUD_THRESHOLD).alias("is_fraud"), "rule_score"))


def compare(predictions: DataFrame) -> dict[str, float]:
    """Area under the curve, precision and false-positive share of the model and the rule score."""
    figures = {}
    target = predictions.withColumn("target", F.col("label").cast("double"))
    for name, score in (("model", "fraud_probability"), ("rule", "rule_score")):
        curve = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="target", numBins=0)
        quality = detection_quality(predictions.withColumn("flagged", F.col(score) > FRAUD_THRESHOLD), "flagged", "label").first()
        figures |= {f"{name}_auc": float(curve.evaluate(target)), f"{name}_precision_pct": quality["precision_pct"],
                    f"{name}_fp_share_pct": quality["fp_share_pct"]}
    return figures
