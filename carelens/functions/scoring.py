"""Column builders for the weighted fraud rules and payment features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.functions.common import col

# Rule weights, in the order the score adds them.
WEIGHT_HIGH_AMOUNT = 0.35
WEIGHT_FREQUENT = 0.25
WEIGHT_LOCATION = 0.20
WEIGHT_UNUSUAL_TIME = 0.10
WEIGHT_AMOUNT_RATIO = 0.10
# An amount above this multiple of the usual amount is "high"; more than this
# many transactions in the last hour is "frequent"; the amount ratio is capped.
HIGH_AMOUNT_FACTOR = 2.5
FREQUENT_ABOVE = 8
RATIO_CAP = 2.0
# Multiplier per risk category; any other category gets 1.0.
RISK_MULTIPLIERS = {"HIGH": 1.5, "MEDIUM": 1.0, "LOW": 0.5}
FRAUD_THRESHOLD = 0.7
# Scorer defaults for absent inputs.
DEFAULT_AVG_TRANSACTION = 10000.0
DEFAULT_RISK_CATEGORY = "LOW"

# Payment features of an admissions line: amount weights and the velocity proxy.
AMOUNT_PER_DAY = 1000
AMOUNT_PER_BMI = 50
AMOUNT_PER_CHOLESTEROL = 5
AMOUNT_PER_ID_UNIT = 3
# Fallback means used when a mean is NULL or zero.
DEFAULT_MEANS = {"length_of_stay": 7.0, "bmi": 25.0, "cholesterol": 200.0, "systolic_bp": 120.0}


def is_high_amount(amount: Column, avg_transaction: Column) -> Column:
    return amount > avg_transaction * F.lit(HIGH_AMOUNT_FACTOR)


def is_frequent(transactions_last_hour: Column) -> Column:
    return transactions_last_hour > FREQUENT_ABOVE


def risk_multiplier(risk_category: Column) -> Column:
    m = F.lit(1.0)
    expr = None
    for name, value in RISK_MULTIPLIERS.items():
        expr = (F.when(risk_category == name, F.lit(value)) if expr is None
                else expr.when(risk_category == name, F.lit(value)))
    return expr.otherwise(m)


def _flag(c: Column) -> Column:
    return F.when(c, F.lit(1.0)).otherwise(F.lit(0.0))


def risk_score(amount: Column, avg_transaction: Column, transactions_last_hour: Column,
               location_mismatch: Column, unusual_time: Column, risk_category: Column) -> Column:
    """Weighted rule score in [0, 1]; inputs must already be filled (no NULLs).

    Terms are added left to right in double precision, so a boundary such as
    exactly 0.7 comes out the same on every engine that adds in this order.
    """
    ratio = F.least(amount / (avg_transaction + F.lit(1.0)), F.lit(RATIO_CAP)) / F.lit(RATIO_CAP)
    raw = (_flag(is_high_amount(amount, avg_transaction)) * F.lit(WEIGHT_HIGH_AMOUNT)
           + _flag(is_frequent(transactions_last_hour)) * F.lit(WEIGHT_FREQUENT)
           + _flag(location_mismatch) * F.lit(WEIGHT_LOCATION)
           + _flag(unusual_time) * F.lit(WEIGHT_UNUSUAL_TIME)
           + ratio * F.lit(WEIGHT_AMOUNT_RATIO)) * risk_multiplier(risk_category)
    return F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))


def is_fraud(score: Column, threshold: float = FRAUD_THRESHOLD) -> Column:
    """Strictly above the threshold: a score of exactly 0.7 is not fraud."""
    return score > F.lit(threshold)


def admission_amount(stay="length_of_stay", bmi="bmi", cholesterol="cholesterol",
                     patient_id="patient_id") -> Column:
    """Payment amount of an admissions line; NULL if any input is NULL."""
    return (col(stay) * AMOUNT_PER_DAY + col(bmi) * AMOUNT_PER_BMI
            + col(cholesterol) * AMOUNT_PER_CHOLESTEROL
            + (col(patient_id) % 1000) * AMOUNT_PER_ID_UNIT).cast("double")


def velocity_proxy(key: str | Column) -> Column:
    """Stand-in for the one-hour count: key % 100 < 5 gives 15, < 20 gives 8, else 3."""
    k = col(key) % 100
    return F.when(k < 5, F.lit(15)).when(k < 20, F.lit(8)).otherwise(F.lit(3))


def stay_risk_category(stay: str | Column = "length_of_stay") -> Column:
    """stay > 15 HIGH, > 8 MEDIUM, otherwise LOW (NULL included)."""
    s = col(stay)
    return F.when(s > 15, "HIGH").when(s > 8, "MEDIUM").otherwise("LOW")


def unusual_stay_time(stay: str | Column = "length_of_stay") -> Column:
    """stay % 24 outside [6, 22]; NULL when the stay is NULL."""
    h = col(stay) % 24
    return (h > 22) | (h < 6)
