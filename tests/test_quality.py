"""Data-quality measures: completeness, PSI and the verdicts."""

# Tables built in these tests are made up for the test.

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelens import schemas
from carelens.operators import quality


def test_quality_gate_example(spark):
    drift = spark.createDataFrame([("age", 0.15), ("bmi", 0.01)], "column_name string, psi double")
    compliance = spark.createDataFrame([("all", 99.8), ("lab_results", 99.0)], "topic string, compliance_pct double")
    complete = spark.createDataFrame([("all", 99.5), ("age", 90.0)], "column_name string, completeness_pct double")
    got = {r.check: (r.value, r.passed) for r in quality.quality_verdicts(drift, compliance, complete).collect()}
    assert got == {"data_drift": (0.15, True), "schema_compliance_pct": (99.8, True),
                   "completeness_pct": (99.5, True)}


def test_completeness(spark):
    df = spark.createDataFrame([(1, None, ""), (2, "x", None)], "a int, b string, c string")
    got = {r.column_name: r.completeness_pct for r in quality.completeness(df).collect()}
    assert got == {"a": 100.0, "b": 50.0, "c": 50.0, "all": pytest.approx(400 / 6)}
    empty = spark.createDataFrame([], "a int")
    assert {r.column_name: r.completeness_pct for r in quality.completeness(empty).collect()} == \
        {"a": 100.0, "all": 100.0}


def _adm(spark, rows):
    df = spark.createDataFrame(rows, "admission_id long, admission_date date, age int")
    for f in schemas.ADMISSIONS.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return df


def test_psi_zero_for_identical_months_and_positive_otherwise(spark):
    import datetime as dt
    jan, feb, mar = dt.date(2026, 1, 5), dt.date(2026, 2, 5), dt.date(2026, 3, 5)
    rows = [(i, jan, 20 + i % 50) for i in range(500)] + [(1000 + i, feb, 20 + i % 50) for i in range(500)]
    rows += [(2000 + i, mar, 60 + i % 50) for i in range(500)] + [(3000, None, 99)]
    got = {(r.month.replace(day=5), r.column_name): r
           for r in quality.drift_by_month(_adm(spark, rows), ["age"]).collect()}
    assert got[(feb, "age")].psi == pytest.approx(0.0, abs=1e-12) and not got[(feb, "age")].drifted
    assert got[(mar, "age")].psi > 0.2 and got[(mar, "age")].drifted
    d = quality.data_drift(_adm(spark, rows), ["age"]).first()
    assert (d.baseline_values, d.current_values) == (500, 500)
    # out-of-range values fall in the outer bins, which the floor keeps finite
    assert d.psi == pytest.approx(got[(mar, "age")].psi)


def test_drift_reads_only_the_compared_months(spark, scratch_dir):
    days = [dt.date(2026, month, day) for month in (1, 2, 3) for day in (1, 28)]
    _adm(spark, [(i, day, 30 + i) for i, day in enumerate(days)] + [(9, None, 50)]).write.parquet(f"{scratch_dir}/lines")
    drift = quality.data_drift(spark.read.parquet(f"{scratch_dir}/lines"), ["age"])
    plan = drift._jdf.queryExecution().toString()
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(admission_date,2026-01-01),LessThan(admission_date,2026-02-01))" in plan
    assert [(r.baseline_values, r.current_values) for r in drift.collect()] == [(2, 2)]
    empty = spark.createDataFrame([], "admission_date date, age int")
    assert quality.data_drift(empty, ["age"]).count() == quality.drift_by_month(empty, ["age"]).count() == 0


def test_a_month_without_measures_keeps_its_rows(spark):
    lines = [(dt.date(2026, 1, 5), 40.0), (dt.date(2026, 1, 6), 60.0), (dt.date(2026, 2, 1), None), (dt.date(2026, 3, 1), 50.0)]
    df = spark.createDataFrame(lines, "admission_date date, age double")
    got = [(r.month.month, r.column_name) for r in quality.drift_by_month(df, ["age"]).orderBy("month").collect()]
    assert got == [(2, "age"), (3, "age")]
