"""Column builders over admissions lines: pressure parsing, flags, bands, risk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.functions.common import col, parse_int

# Readmission risk rule: base risk, then (condition, added risk), and the cap.
RISK_BASE = 0.10
RISK_AGE_OVER_65 = 0.15
RISK_BMI_OVER_30 = 0.10
RISK_CHOLESTEROL_OVER_240 = 0.05
RISK_DIABETES = 0.20
RISK_HYPERTENSION = 0.15
RISK_CAP = 0.80

# Bed cost per day of stay, and the share of readmission cost that is avoidable.
BED_COST_PER_DAY = 1500.0
AVOIDABLE_READMISSION_SHARE = 0.3


def systolic_bp(bp: str | Column = "blood_pressure") -> Column:
    """Integer before the first '/', trimmed; NULL when absent or not an integer."""
    bp = col(bp)
    return F.when(F.instr(bp, "/") > 0, parse_int(F.substring_index(bp, "/", 1)))


def diastolic_bp(bp: str | Column = "blood_pressure") -> Column:
    """Integer after the first '/', trimmed; NULL when absent or not an integer."""
    bp = col(bp)
    pos = F.instr(bp, "/")
    return F.when(pos > 0, parse_int(bp.substr(pos + 1, F.length(bp))))


def fixed_offset_bp(bp: str | Column = "blood_pressure") -> tuple[Column, Column]:
    """The legacy reading of the export: characters 1-3 and 5-6 as integers."""
    bp = col(bp)
    return bp.substr(1, 3).try_cast("int"), bp.substr(5, 2).try_cast("int")


def yes_flag(c: str | Column) -> Column:
    """1 for exactly 'Yes' (case and white space matter); anything else, NULL included, 0."""
    return col(c).eqNullSafe("Yes").cast("int")


def age_group(age: str | Column = "age") -> Column:
    """< 30 young, < 60 middle, otherwise senior (NULL included)."""
    a = col(age)
    return F.when(a < 30, "young").when(a < 60, "middle").otherwise("senior")


def bmi_category(bmi: str | Column = "bmi") -> Column:
    """< 18.5 underweight, < 25 normal, < 30 overweight, otherwise obese (NULL included)."""
    b = col(bmi)
    return (F.when(b < 18.5, "underweight").when(b < 25, "normal")
            .when(b < 30, "overweight").otherwise("obese"))


def _term(cond: Column, weight: float) -> Column:
    return F.when(cond, F.lit(weight)).otherwise(F.lit(0.0))


def readmission_risk(age="age", bmi="bmi", cholesterol="cholesterol",
                     diabetes="diabetes", hypertension="hypertension") -> Column:
    """Rule-based 30-day readmission risk; a NULL input adds nothing."""
    score = (F.lit(RISK_BASE)
             + _term(col(age) > 65, RISK_AGE_OVER_65)
             + _term(col(bmi) > 30, RISK_BMI_OVER_30)
             + _term(col(cholesterol) > 240, RISK_CHOLESTEROL_OVER_240)
             + _term(col(diabetes) == "Yes", RISK_DIABETES)
             + _term(col(hypertension) == "Yes", RISK_HYPERTENSION))
    return F.least(score, F.lit(RISK_CAP))
