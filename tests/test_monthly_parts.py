"""The monthly admissions table: equal to one built anew, with unchanged months left alone."""

import os

import pytest
from pyspark.sql import functions as F

from carelens import schemas
from carelens.operators import monthly_parts
from carelens.sources.tables import read_table
from tests.helpers import assert_same_rows, rows


def _written(parts):
    return {str(p.admission_month): (p.lines, p.written_in_run) for p in parts.collect()}


def _line(number, day, **values):
    known = {"admission_id": number, "patient_id": 7, "age": 50, "bmi": 24.0, "gender": "F", "blood_pressure": "120/80"} | values
    return tuple(known.get(c) for c in schemas.ADMISSIONS.names[:-2]) + (day, None)


def _table(spark, lines):
    text = ", ".join(f"{f.name} {'string' if f.name.endswith('_date') else f.dataType.simpleString()}" for f in schemas.ADMISSIONS)
    return spark.createDataFrame(lines, text).withColumns({c: F.col(c).cast("date") for c in ("admission_date", "discharge_date")})


def test_only_changed_months_are_written(spark, scratch_dir):
    first = [_line(1, "2024-01-05"), _line(2, "2024-02-01"), _line(2, "2024-02-01"), _line(3, None), _line(4, "2024-03-09", diabetes="Yes")]
    assert _written(monthly_parts.refresh(_table(spark, first), scratch_dir)) == {
        "2024-01-01": (1, 1), "2024-02-01": (2, 1), "None": (1, 1), "2024-03-01": (1, 1)}

    # Another order; a repeated line gone; a value moved to the next column; a month gone and one new.
    second = [_line(4, "2024-03-09", hypertension="Yes"), _line(3, None), _line(2, "2024-02-01"), _line(5, "2024-04-30")]
    assert _written(monthly_parts.refresh(_table(spark, second), scratch_dir)) == {
        "2024-02-01": (1, 2), "None": (1, 1), "2024-03-01": (1, 2), "2024-04-01": (1, 2)}
    found = monthly_parts.read_enriched(spark, scratch_dir)
    assert_same_rows(rows(found), rows(monthly_parts.enrich_lines(_table(spark, second))))

    monthly_parts.refresh(_table(spark, []), scratch_dir)
    empty = monthly_parts.read_enriched(spark, scratch_dir)
    assert empty.columns == found.columns and empty.count() == 0


def test_table_equals_one_built_anew(spark, data_dir, scratch_dir):
    for size in ("sf0.001", "odd"):
        now = read_table(spark, f"{data_dir}/{size}", "admissions")
        for state in (now.where("admission_id % 3 > 0"), now):
            monthly_parts.refresh(state, f"{scratch_dir}/{size}")
            assert_same_rows(rows(monthly_parts.read_enriched(spark, f"{scratch_dir}/{size}")), rows(monthly_parts.enrich_lines(state)))


def test_readers_keep_the_old_table_when_a_refresh_fails(spark, scratch_dir):
    monthly_parts.refresh(_table(spark, [_line(1, "2024-01-05")]), scratch_dir)
    reader = monthly_parts.read_enriched(spark, scratch_dir)
    broken = _table(spark, [_line(1, "2024-01-05", age=51)]).withColumn("gender", F.when(F.rand() >= 0, F.raise_error(F.lit("unreadable"))))
    with pytest.raises(Exception, match="unreadable"):
        monthly_parts.refresh(broken, scratch_dir)
    assert [r.age for r in monthly_parts.read_enriched(spark, scratch_dir).collect()] == [50]
    monthly_parts.refresh(_table(spark, [_line(1, "2024-01-05", age=52)]), scratch_dir)
    assert [r.age for r in reader.collect()] == [50]
    assert [r.age for r in monthly_parts.read_enriched(spark, scratch_dir).collect()] == [52]


def test_a_table_not_yet_written_is_an_error(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        monthly_parts.read_enriched(spark, os.path.join(scratch_dir, "none"))
