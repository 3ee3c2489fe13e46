"""Readmission scores of arriving messages: the saved model's, once per message, also after a restart."""

import json

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from carelens.operators import model
from carelens.plans import stream_reports
from carelens.plans.model_reports import train_and_record
from carelens.sources.tables import read_table
from carelens.streaming import readmissions
from carelens.streaming.runner import drain
from carelens.streaming.sources import FEED_SCHEMA, table_stream
from tests.helpers import rows


def _message(patient, **values):
    measures = {"age": 70, "cholesterol": 240, "bmi": 31.5, "medication_count": 6, "length_of_stay": 9, "diabetes": "Yes"}
    return json.dumps({"patient_id": patient, "timestamp": "2024-05-01T10:00:00"} | measures | values)


def test_scores_survive_a_restart(spark, sf01, scratch_dir):
    # Made-up messages: a missing measure, a label, a re-sent copy, and one that is no message.
    fitted, _, _ = train_and_record(read_table(spark, sf01, "admissions"), scratch_dir)
    batches = [[_message(1), _message(2, bmi=None), "{"], [_message(3, readmitted_30_days="Yes"), _message(1), _message(4, diabetes="yes")]]
    for number, batch in enumerate(batches):
        feed = [("hospital_admissions", 0, 10 * number + k, None, value) for k, value in enumerate(batch)]
        spark.createDataFrame(feed, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/patient_feed.parquet")
        drain(readmissions.start_scoring(table_stream(spark, scratch_dir, "patient_feed", FEED_SCHEMA), f"{scratch_dir}/model",
                                         f"{scratch_dir}/scored", f"{scratch_dir}/checkpoint"))
    found = {r[0]: r[2:] for r in rows(spark.read.schema(readmissions.SCORES).parquet(f"{scratch_dir}/scored"))}
    assert spark.read.parquet(f"{scratch_dir}/scored").count() == 4 and sorted(found) == [1, 2, 3, 4]
    assert found[2] == (None, None, None)
    assert found[3] == ("Yes", *found[1][1:]) and found[4][1] < found[1][1]

    held_out = model.model_rows(read_table(spark, sf01, "admissions"), "test")
    flags = {1: "Yes", 0: "No"}
    person = held_out.first()
    line = spark.createDataFrame([(*person[1:6], flags[person[6]], flags[person[7]])],
                                 "age int, cholesterol int, bmi double, medication_count int, length_of_stay int, diabetes string, hypertension string")
    again = model.score(PipelineModel.load(f"{scratch_dir}/model"), line).first()
    expected = model.predict(fitted, held_out).where(f"admission_id = {person[0]}").first()
    assert (again.probability, again.prediction) == (expected.probability, expected.prediction)


def test_report_scores_every_admission_message_well(spark, data_dir):
    for size in ("sf0.01", "odd"):
        scored = stream_reports.readmission_feed_scoring(spark, f"{data_dir}/{size}")
        events = stream_reports.admission_feed_ingest(spark, f"{data_dir}/{size}")
        columns = ["patient_id", "event_time", "readmitted_30_days"]
        assert sorted(map(str, rows(scored.select(*columns)))) == sorted(map(str, rows(events.select(*columns))))
    labelled = stream_reports.readmission_feed_scoring(spark, f"{data_dir}/sf0.01").where(
        "probability is not null and readmitted_30_days in ('Yes', 'No')").selectExpr(
        "probability", "double(readmitted_30_days = 'Yes') as label")
    if labelled.count() >= 5000:
        assert BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(labelled) >= 0.6
