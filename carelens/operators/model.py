"""The 30-day readmission model: split, features, logistic regression, scoring, AUC.

The split is a hash of (seed, admission_id), so a line's side never depends on
partitioning, input order or reruns, and repeated lines share their side. Fitting
runs on MLlib: each iteration aggregates gradients across executors; only the
fitted coefficients reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.admissions import yes_flag

FEATURES = ["age", "cholesterol", "bmi", "medication_count", "length_of_stay",
            "diabetes_encoded", "hypertension_encoded"]
LABEL = "readmitted_encoded"
SEED = 42
TEST_FRACTION = 0.2
HASH_BUCKETS = 1_000_000
LR_PARAMS = {"maxIter": 100, "regParam": 0.01, "elasticNetParam": 0.8, "standardization": True}


def split_side(key: str = "admission_id", seed: int = SEED, test_fraction: float = TEST_FRACTION):
    """'test' for a hashed share ``test_fraction`` of keys, else 'train'."""
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(HASH_BUCKETS))
    return F.when(h < F.lit(int(test_fraction * HASH_BUCKETS)), "test").otherwise("train")


def train_test_split(admissions: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """(admission_id, split) for every distinct admission_id."""
    return admissions.select("admission_id").distinct().withColumn("split", split_side("admission_id", seed, test_fraction))


def model_rows(admissions: DataFrame, side: str, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Distinct admissions of one side with the seven features all non-NULL, and the label."""
    rows = (admissions.dropDuplicates(["admission_id"])
            .withColumns({"diabetes_encoded": yes_flag("diabetes"),
                          "hypertension_encoded": yes_flag("hypertension"),
                          LABEL: yes_flag("readmitted_30_days")})
            .where(split_side("admission_id", seed, test_fraction) == side))
    for c in FEATURES:
        rows = rows.where(F.col(c).isNotNull())
    return rows.select("admission_id", *FEATURES, F.col(LABEL).cast("int").alias(LABEL))


def estimator(params: dict | None = None) -> Pipeline:
    """Feature assembly and logistic regression as one MLlib Pipeline."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error")
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, **(params or LR_PARAMS))
    return Pipeline(stages=[assembler, lr])


def fit(train: DataFrame, params: dict | None = None) -> PipelineModel:
    return estimator(params).fit(train.withColumn(LABEL, F.col(LABEL).cast("double")))


def feature_weights(model: PipelineModel) -> DataFrame:
    """Signed coefficient of each feature (original scale) and the intercept."""
    lr = model.stages[-1]
    rows = [(f, float(w)) for f, w in zip(FEATURES, lr.coefficients.toArray())] + [("intercept", float(lr.intercept))]
    return SparkSession.getActiveSession().createDataFrame(rows, "feature string, weight double")


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(admission_id, label, probability, prediction) with probability of readmission."""
    scored = model.transform(rows)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("admission_id", F.col(LABEL).cast("int").alias("label"), p.alias("probability"),
                         F.when(p > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the probability of readmission and the prediction; both are NULL where one
    of the five measures is missing. Flags are 1 only for exactly 'Yes'."""
    measures = FEATURES[:5]
    known = F.array_min(F.array(*[F.col(f"row.{c}").isNotNull() for c in measures]))
    scored = model.transform(rows.select(
        F.struct("*").alias("row"), *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in measures],
        yes_flag("diabetes").alias("diabetes_encoded"), yes_flag("hypertension").alias("hypertension_encoded")))
    return scored.select("row.*", F.when(known, vector_to_array("probability")[1]).alias("probability")).withColumn(
        "prediction", F.when(F.col("probability").isNotNull(), (F.col("probability") > 0.5).cast("double")))


def evaluate(predictions: DataFrame) -> DataFrame:
    """test_rows, positives and the exact area under the ROC curve (NULL with one class).

    ``numBins=0`` makes the evaluator use every distinct score as a threshold; tied
    scores form one step, which counts a tie as one half.
    """
    counts = predictions.agg(F.count(F.lit(1)).alias("test_rows"),
                             F.count_if(F.col("label") == 1).alias("positives")).first()
    auc = None
    if counts["test_rows"] and 0 < counts["positives"] < counts["test_rows"]:
        ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                           metricName="areaUnderROC", numBins=0)
        auc = float(ev.evaluate(predictions.withColumn("label", F.col("label").cast("double"))))
    spark = predictions.sparkSession
    return spark.createDataFrame([(int(counts["test_rows"]), int(counts["positives"]), auc)],
                                 "test_rows bigint, positives bigint, auc_roc double")
