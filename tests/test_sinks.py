"""Round trips through the sinks: topic messages, CSV export, Parquet."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from carelens import schemas
from carelens.plans.publish_reports import admission_messages
from carelens.sources import sinks, topics
from carelens.sources.tables import read_admissions_csv, read_table
from tests.helpers import assert_same_rows, rows


def _odd_admissions(spark):
    """A few admissions lines with NULLs, padded text, empty text and a copy (made up for the test)."""
    data = [
        (1, 10, "H001", 40, " Male ", "120/80", 200, 27.5, "Yes", "No ", 3, 4, "Home", "No",
         dt.date(2026, 1, 2), dt.date(2026, 1, 6)),
        (2, 11, None, None, "", None, None, None, None, None, None, None, None, None, None, None),
        (3, 12, "H002", 999, "F", 'x,"y"', 150, 0.0, "yes", "Y", 0, 0, "REHAB ", " Yes",
         dt.date(2026, 3, 31), dt.date(2026, 3, 31)),
    ]
    df = spark.createDataFrame(data, schemas.ADMISSIONS)
    return df.unionByName(df.where("admission_id = 1"))


def test_topic_messages_round_trip(spark, scratch_dir):
    adm = _odd_admissions(spark)
    msgs = admission_messages(adm)
    topics.publish(msgs, folder=f"{scratch_dir}/topics")
    back = topics.read_published(spark, f"{scratch_dir}/topics")
    assert back.select("topic").distinct().collect()[0].topic == "hospital_admissions"
    parsed = back.select(F.from_json("value", schemas.ADMISSIONS).alias("r")).select("r.*")
    assert_same_rows(rows(parsed), rows(adm.dropDuplicates(["admission_id"])))
    # NULL fields are present as JSON null
    assert '"hospital_code":null' in back.where(F.col("value").contains('"admission_id":2,')).first().value


def test_csv_export_round_trip(spark, scratch_dir):
    adm = _odd_admissions(spark)
    sinks.write_csv(adm, f"{scratch_dir}/export")
    back = read_admissions_csv(spark, f"{scratch_dir}/export")
    assert_same_rows(rows(back), rows(adm))


def test_csv_bad_fields_become_null(spark, scratch_dir):
    path = f"{scratch_dir}/bad.csv"
    header = ",".join(f.name for f in schemas.ADMISSIONS.fields)
    with open(path, "w") as fh:
        fh.write(header + "\n")
        fh.write("1,2,H001,abc,M,120/80,200,27.5,Yes,No,3,4,Home,No,2026-01-02,not-a-date\n")
    r = read_admissions_csv(spark, path).first()
    assert r.age is None and r.discharge_date is None and r.cholesterol == 200


def test_parquet_and_run_metrics(spark, sf001, scratch_dir):
    adm = read_table(spark, sf001, "admissions")
    sinks.write_parquet(adm, f"{scratch_dir}/t")
    assert spark.read.parquet(f"{scratch_dir}/t").count() == adm.count()
    with pytest.raises(Exception):
        sinks.write_parquet(adm, f"{scratch_dir}/t")  # an existing table is never replaced
    sinks.write_parquet(adm, f"{scratch_dir}/t", mode="append")
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 2 * adm.count()
    sinks.append_run_metrics(spark, f"{scratch_dir}/m", "r1", "train", {"auc": 0.7, "maxIter": 100, "note": "x"})
    sinks.append_run_metrics(spark, f"{scratch_dir}/m", "r1", "load", {"rows": 5})
    m = {r.name: r for r in spark.read.parquet(f"{scratch_dir}/m").collect()}
    assert m["auc"].numeric_value == 0.7 and m["note"].numeric_value is None and m["rows"].stage == "load"


def test_inferred_csv(spark, scratch_dir):
    from carelens.sources.tables import read_csv_inferred
    path = f"{scratch_dir}/inferred.csv"
    with open(path, "w") as fh:
        fh.write("id,amount,flag,day\n1,2.5,true,2026-01-02\n2,,false,2026-01-03\n")
    df = read_csv_inferred(spark, path)
    assert dict(df.dtypes) == {"id": "int", "amount": "double", "flag": "boolean", "day": "date"}
    assert df.count() == 2


def test_readmitted_only(spark, sf001):
    from carelens.operators.admissions import readmission_rate, readmitted_only
    adm = read_table(spark, sf001, "admissions")
    r = readmission_rate(adm).first()
    assert readmitted_only(adm).count() == round(r.readmission_rate * r.total_patients)


def test_csv_exports_have_files_of_bounded_size(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_FILE_ROWS", 10)
    sinks.write_csv(spark.range(35).coalesce(1), f"{scratch_dir}/bounded")
    back = spark.read.option("header", True).option("multiLine", True).csv(f"{scratch_dir}/bounded")
    assert len(back.inputFiles()) == 4 and back.count() == 35
