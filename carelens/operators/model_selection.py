"""Choosing the readmission model's settings, and telling what its features contribute."""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators import model
from carelens.operators.series import position

REGULARISATION = ("0.001", "0.010", "0.100")
MIXES = ("0.0", "0.8")
FOLDS = 5


def _auc(predictions: DataFrame) -> float | None:
    return model.evaluate(predictions).first()["auc_roc"]


def patient_fold(folds: int = FOLDS, seed: int = model.SEED):
    """The fold of a row, the same for all rows of a patient and in every run."""
    return F.pmod(F.xxhash64(F.lit(seed), "patient_id"), F.lit(folds)).cast("int")


def selection_rows(admissions: DataFrame) -> DataFrame:
    """Distinct admissions whose features are all finite numbers, with label and fold."""
    flags = {"diabetes_encoded": "diabetes", "hypertension_encoded": "hypertension", model.LABEL: "readmitted_30_days"}
    rows = admissions.dropDuplicates(["admission_id"]).withColumns({name: model.yes_flag(c).cast("int") for name, c in flags.items()})
    for feature in model.FEATURES:
        rows = rows.where(F.abs(feature).cast("double") < float("inf"))
    return rows.select("admission_id", *model.FEATURES, model.LABEL, patient_fold().alias("fold"))


def cross_validate(rows: DataFrame, folds: int = FOLDS) -> list[tuple]:
    """(regularisation, mix, fold, test_rows, auc, chosen) for each setting and fold.

    Each fold is tested with a model of the other ones; ``auc`` is None if either part lacks a class.
    Chosen is the setting with the highest mean, of equal ones that with more regularisation,
    then with the larger mix. ``rows`` should be a written table, as every fit reads it.
    """
    sizes = {(r["fold"], r[model.LABEL]): r["count"] for r in rows.groupBy("fold", model.LABEL).count().collect()}
    found = []
    for setting in [(Decimal(r), Decimal(m)) for r in REGULARISATION for m in MIXES]:
        params = model.LR_PARAMS | {"regParam": float(setting[0]), "elasticNetParam": float(setting[1])}
        for fold in range(folds):
            tested = [sizes.get((fold, label), 0) for label in (0, 1)]
            learnt = [sum(sizes.get((f, label), 0) for f in range(folds) if f != fold) for label in (0, 1)]
            auc = None
            if all(tested) and all(learnt):
                auc = _auc(model.predict(model.fit(rows.where(F.col("fold") != fold), params), rows.where(F.col("fold") == fold)))
            found.append((*setting, fold, sum(tested), auc))

    def mean(setting: tuple) -> float:
        values = [f[4] for f in found if f[:2] == setting and f[4] is not None]
        return sum(values) / len(values) if values else 0.0

    best = max({f[:2] for f in found}, key=lambda setting: (mean(setting), *setting))
    return [(*f, f[:2] == best) for f in found]


def _in_random_order(rows: DataFrame, name: str, seed: int) -> DataFrame:
    """``rows`` with their place in a random order that ``name`` and ``seed`` decide."""
    draw = F.xxhash64(F.lit(seed), F.lit(name), "admission_id")
    # The first 12 bits of the draw split the order into 4,096 parts.
    drawn = rows.withColumns({"_all": F.lit(0), "_draw": draw, "_part": F.shiftrightunsigned(draw, 52).cast("long")})
    return position(drawn, ["_all"], ["_draw", "admission_id"], "_part", "_place").drop("_all", "_draw", "_part")


def exchanged(rows: DataFrame, feature: str, seed: int = model.SEED) -> DataFrame:
    """``rows`` with the values of ``feature`` dealt out anew, each used once.

    Row and value at the same place of two random orders meet, whatever the partitioning.
    """
    values = _in_random_order(rows.select("admission_id", F.col(feature).alias("_value")), feature, seed).select("_place", "_value")
    return (_in_random_order(rows, "rows", seed).join(values, "_place")
            .withColumn(feature, F.col("_value")).drop("_place", "_value"))


def feature_importance(fitted: PipelineModel, rows: DataFrame, seed: int = model.SEED) -> list[tuple]:
    """(feature, base_auc, shuffled_auc, importance): what the model loses without each feature's values."""
    base = _auc(model.predict(fitted, rows))
    if base is None:
        return [(feature, None, None, None) for feature in model.FEATURES]
    shuffled = [_auc(model.predict(fitted, exchanged(rows, feature, seed))) for feature in model.FEATURES]
    return [(feature, base, auc, base - auc) for feature, auc in zip(model.FEATURES, shuffled)]
