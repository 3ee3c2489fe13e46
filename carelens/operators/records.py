"""Clean, de-identified and checked copies of the admissions export."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens import schemas
from carelens.functions.common import trim_space

# Stored spellings (lower case, inner spaces as underscores) of each accepted value.
YES_NO = {"Yes": ["yes", "y"], "No": ["no", "n"]}
SPELLINGS = {
    "gender": {"Male": ["male", "m"], "Female": ["female", "f"], "Other": ["other"]},
    "diabetes": YES_NO,
    "hypertension": YES_NO,
    "discharge_destination": {"Home": ["home"], "Nursing_Facility": ["nursing_facility"], "Rehab": ["rehab"],
                              "Hospice": ["hospice"]},
    "readmitted_30_days": YES_NO,
}
PRESSURE = r"(?U)^\s*([0-9]+)\s*[/-]\s*([0-9]+)\s*$"
AGE_CAP = 90
IDENTIFYING = ["admission_id", "patient_id", "hospital_code", "admission_date", "discharge_date"]


def one_spelling(name: str) -> Column:
    """The accepted value that the text of column ``name`` stands for, or NULL."""
    text = F.lower(trim_space(name))
    if name == "discharge_destination":
        text = F.replace(text, F.lit(" "), F.lit("_"))
    value = F.lit(None).cast("string")
    for accepted, spellings in SPELLINGS[name].items():
        value = F.when(text.isin(spellings), accepted).otherwise(value)
    return value


def pressures() -> tuple[Column, Column]:
    """Systolic and diastolic pressure; both NULL unless both can be read as INT."""
    high, low = (F.regexp_extract("blood_pressure", PRESSURE, i).try_cast("int") for i in (1, 2))
    both = high.isNotNull() & low.isNotNull()
    return F.when(both, high), F.when(both, low)


def clean_admissions(admissions: DataFrame) -> DataFrame:
    """One line per stay with one spelling for every flag, gender and destination, and the
    blood pressure as two numbers. Text that can't be read becomes NULL; cleaning a clean
    table changes nothing."""
    high, low = pressures()
    return (admissions.dropDuplicates(["admission_id"])
            .withColumns({name: one_spelling(name) for name in SPELLINGS} | {"systolic_bp": high, "diastolic_bp": low})
            .select(*schemas.ADMISSIONS.names, "systolic_bp", "diastolic_bp"))


def unreadable_values(admissions: DataFrame) -> DataFrame:
    """(admission_id, column_name, value) of every text that :func:`clean_admissions` turns
    into NULL. Only lines with such text are shuffled."""
    readable = {name: one_spelling(name) for name in SPELLINGS} | {"blood_pressure": pressures()[0]}
    bad = F.array(*[F.when(F.col(name).isNotNull() & value.isNull(),
                           F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")))
                    for name, value in readable.items()])
    found = admissions.select("admission_id", F.array_compact(bad).alias("_bad")).where(F.size("_bad") > 0)
    return found.dropDuplicates(["admission_id"]).select("admission_id", F.inline("_bad"))


def deidentify(admissions: DataFrame, secret: str) -> DataFrame:
    """One line per stay without ids, hospital, full dates or ages above 90.

    Ids become HMAC-SHA256 keys, so equal ids keep equal keys under one ``secret`` and no key
    can be traced or confirmed without it. The keys are made in Python because a secret
    inside a Spark expression would show in query plans and event logs.
    """
    if not secret:
        raise ValueError("a secret is needed to replace patient identifiers")
    signer = secret.encode()

    @F.pandas_udf("string")
    def key(ids: pd.Series) -> pd.Series:
        return ids.map(lambda text: hmac.new(signer, text.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    def key_of(kind: str) -> Column:
        return key(F.concat(F.lit(f"{kind}:"), F.col(f"{kind}_id").cast("string")))

    kept = [c for c in schemas.ADMISSIONS.names if c not in IDENTIFYING]
    return (admissions.dropDuplicates(["admission_id"])
            .withColumns({"stay_key": key_of("admission"), "patient_key": key_of("patient"),
                          "age": F.when(F.col("age") >= AGE_CAP, AGE_CAP).otherwise(F.col("age")),
                          "admission_year": F.year("admission_date"), "discharge_year": F.year("discharge_date")})
            .select("stay_key", "patient_key", *kept, "admission_year", "discharge_year"))


def schema_fit(inferred: DataFrame) -> DataFrame:
    """Declared against inferred type of every column of an export read with inferred types.

    An integer column fits a wider numeric one, any column fits text, and an empty column
    fits everything.
    """
    found = {f.name: f.dataType for f in inferred.schema}
    types = []
    for position, field in enumerate(schemas.ADMISSIONS, 1):
        name = found[field.name].simpleString().upper()
        # Whole numbers beyond BIGINT are inferred as decimals.
        types.append((position, field.name, field.dataType.simpleString().upper(),
                      "DOUBLE" if name.startswith("DECIMAL") else name))
    filled = inferred.agg(*[F.count(F.when(F.col(c).cast("string") != "", 1)).alias(c) for c in schemas.ADMISSIONS.names])
    rows = F.array(*[F.struct(F.lit(position).alias("position"), F.lit(name).alias("column_name"),
                              F.lit(declared).alias("declared_type"), F.lit(got).alias("inferred_type"),
                              (F.lit(got == declared or declared == "STRING"
                                     or (got == "INT" and declared in ("BIGINT", "DOUBLE"))) | (F.col(name) == 0)).alias("fits"))
                     for position, name, declared, got in types])
    return filled.select(F.inline(rows))
