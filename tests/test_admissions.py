"""Hand-worked cases for the admissions operators."""

# Admissions rows built in these tests are made up for the test.

import pytest
from pyspark.sql import functions as F

from carelens import schemas
from carelens.operators import admissions as ops


def _adm(spark, rows, cols):
    """Admissions lines with only ``cols`` given; other columns NULL."""
    df = spark.createDataFrame(rows, ", ".join(f"{c} {schemas.ADMISSIONS[c].dataType.simpleString()}" for c in cols))
    for f in schemas.ADMISSIONS.fields:
        if f.name not in cols:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return df.select(*[f.name for f in schemas.ADMISSIONS.fields])


BP = ["120/80", "150/100", "95/60", "95/110", None, "150 / 90", " 130/85 ", "120-80", "", "n/a", "NULL", "?"]


def test_blood_pressure_split(spark):
    df = _adm(spark, [(i, bp) for i, bp in enumerate(BP)], ["admission_id", "blood_pressure"])
    got = [(r.systolic_bp, r.diastolic_bp) for r in ops.split_blood_pressure(df).orderBy("admission_id").collect()]
    assert got == [(120, 80), (150, 100), (95, 60), (95, 110), (None, None), (150, 90), (130, 85),
                   (None, None), (None, None), (None, None), (None, None), (None, None)]


def test_blood_pressure_fixed_offsets(spark):
    df = _adm(spark, [(i, bp) for i, bp in enumerate(BP[:5])], ["admission_id", "blood_pressure"])
    got = [(r.systolic_bp, r.diastolic_bp)
           for r in ops.split_blood_pressure(df, fixed_offsets=True).orderBy("admission_id").collect()]
    assert got == [(120, 80), (150, 10), (None, 0), (None, 10), (None, None)]


def test_yes_flags_and_bands(spark):
    df = _adm(spark, [(1, "Yes", 29, 18.4), (2, "No", 30, 18.5), (3, "yes", 59, 25.0), (4, None, 60, 30.0),
                      (5, " Yes", None, None)],
              ["admission_id", "diabetes", "age", "bmi"])
    out = ops.add_bands(ops.encode_flags(df)).orderBy("admission_id").collect()
    assert [r.diabetes_encoded for r in out] == [1, 0, 0, 0, 0]
    assert [r.age_group for r in out] == ["young", "middle", "middle", "senior", "senior"]
    assert [r.bmi_category for r in out] == ["underweight", "normal", "overweight", "obese", "obese"]


def test_readmission_risk(spark):
    df = _adm(spark, [(1, 65, 30.0, 240, "No", "No"), (2, 66, 31.0, 241, "Yes", "Yes"),
                      (3, None, None, None, None, None), (4, 70, 35.0, 300, "yes", " Yes")],
              ["admission_id", "age", "bmi", "cholesterol", "diabetes", "hypertension"])
    got = [r.readmission_risk for r in ops.with_readmission_risk(df).orderBy("admission_id").collect()]
    assert got == pytest.approx([0.10, 0.75, 0.10, 0.40])


def test_destination_index_ties_and_nulls(spark):
    vals = ["Home", "Home", "Rehab", "Hospice", "Rehab", "home", None, "Hospice", "Home"]
    df = _adm(spark, [(i, v) for i, v in enumerate(vals)], ["admission_id", "discharge_destination"])
    out = {r.discharge_destination: r.destination_encoded
           for r in ops.index_by_frequency(df, "discharge_destination", "destination_encoded").collect()}
    # Home 3; Hospice and Rehab 2 each (code-point order); home 1; NULL has no index.
    assert out == {"Home": 0.0, "Hospice": 1.0, "Rehab": 2.0, "home": 3.0, None: None}


def test_hospital_costs_and_rate(spark):
    df = _adm(spark, [(1, 2, "Yes"), (2, 3, "No"), (3, None, "Yes"), (4, 5, "yes")],
              ["admission_id", "length_of_stay", "readmitted_30_days"])
    c = ops.hospital_costs(df).first()
    assert (c.total_cost, c.readmission_cost, c.cost_savings_potential) == pytest.approx((15000.0, 3000.0, 900.0))
    r = ops.readmission_rate(df).first()
    assert r.readmission_rate == pytest.approx(0.5) and r.total_patients == 4


def test_empty_table(spark):
    df = _adm(spark, [], ["admission_id"])
    assert ops.readmission_rate(df).first().readmission_rate is None
    c = ops.hospital_costs(df).first()
    assert (c.total_cost, c.readmission_cost) == (0.0, 0.0)
    m = ops.means_with_defaults(df).first()
    assert tuple(m) == (7.0, 25.0, 200.0, 120.0)
    prof = {r.summary: r.age for r in ops.numeric_profile(df).collect()}
    assert prof == {"count": 0.0, "mean": None, "stddev": None, "min": None, "max": None}


def test_means_default_on_zero(spark):
    df = _adm(spark, [(1, 0, 0.0, 0, "0/80"), (2, 0, 0.0, 0, "x")],
              ["admission_id", "length_of_stay", "bmi", "cholesterol", "blood_pressure"])
    assert tuple(ops.means_with_defaults(df).first()) == (7.0, 25.0, 200.0, 120.0)


def test_head_sample_keeps_copies(spark):
    rows = [(i, 1) for i in range(5, 0, -1)] + [(2, 1)]
    df = _adm(spark, rows, ["admission_id", "patient_id"])
    assert [r.admission_id for r in ops.head_sample(df, 3).collect()] == [1, 2, 2]


def test_by_hospital_month_sums_to_totals(spark, sf01):
    from carelens.sources.tables import read_table
    adm = read_table(spark, sf01, "admissions")
    g = ops.readmission_by_hospital_month(adm).agg(F.sum("admissions"), F.sum("total_cost")).first()
    assert g[0] == adm.count()
    assert g[1] == pytest.approx(ops.hospital_costs(adm).first().total_cost)


def test_readmission_intervals_with_a_busy_patient(spark):
    import datetime as dt
    import random
    rnd = random.Random(1)
    rows = []
    for i in range(400):
        pid = 1 if i % 2 else rnd.randint(2, 30)
        start = dt.date(2026, 1, 1) + dt.timedelta(days=rnd.randint(0, 89))
        rows.append((i, pid, None if i % 37 == 0 else start, start + dt.timedelta(days=rnd.randint(0, 5)), "No"))
    df = _adm(spark, rows + rows[:5], ["admission_id", "patient_id", "admission_date", "discharge_date",
                                       "readmitted_30_days"])
    got = {r.admission_id: (r.next_admission_id, r.days_to_next_admission, r.readmitted_within_30_days)
           for r in ops.readmission_intervals(df, bucket_days=3).collect()}
    assert len(got) == 400
    by_patient = {}
    for r in rows:
        by_patient.setdefault(r[1], []).append(r)
    for stays in by_patient.values():
        stays.sort(key=lambda r: (r[2] is not None, r[2] or dt.date.min, r[0]))
        for a, b in zip(stays, stays[1:] + [None]):
            days = None if b is None or b[2] is None else (b[2] - a[3]).days
            assert got[a[0]] == (None if b is None else b[0], days, days is not None and 0 <= days <= 30)
