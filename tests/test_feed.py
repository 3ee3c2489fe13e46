"""Feed message rules: rejection reasons, typing and schema compliance."""

from carelens.functions import feed as ff
from carelens.operators import feed
from carelens.streaming.sources import FEED_SCHEMA

# Messages below are made up for the test.
GOOD_VITALS = '{"patient_id": 7, "heart_rate": 80, "respiratory_rate": 14, "temperature": 37, "spo2": 97, ' \
              '"blood_glucose": 99, "timestamp": "2026-01-02T03:04:05.5"}'
CASES = [
    ("patient_vitals", None, "null_value"),
    ("patient_vitals", "", "not_json"),
    ("patient_vitals", '{"patient_id": 7, "timestamp": "2026-01-02T03:04:05"', "not_json"),
    ("patient_vitals", "not json: {}", "not_json"),
    ("patient_vitals", "[1, 2]", "not_json"),
    ("patient_vitals", '{"timestamp": "2026-01-02T03:04:05"}', "bad_patient_id"),
    ("patient_vitals", '{"patient_id": "7", "timestamp": "2026-01-02T03:04:05"}', "bad_patient_id"),
    ("patient_vitals", '{"patient_id": 7.5, "timestamp": "2026-01-02T03:04:05"}', "bad_patient_id"),
    ("patient_vitals", '{"patient_id": null, "timestamp": "2026-01-02T03:04:05"}', "bad_patient_id"),
    ("patient_vitals", '{"patient_id": 7}', "bad_timestamp"),
    ("patient_vitals", '{"patient_id": 7, "timestamp": 20260102}', "bad_timestamp"),
    ("patient_vitals", '{"patient_id": 7, "timestamp": "2026-01-02 03:04:05"}', "bad_timestamp"),
    ("patient_vitals", '{"patient_id": 7, "timestamp": "2026-13-02T03:04:05"}', "bad_timestamp"),
    ("patient_vitals", '{"patient_id": 7, "timestamp": "2026-01-02T03:04:05Z"}', "bad_timestamp"),
    ("patient_vitals", GOOD_VITALS, None),
    ("patient_vitals", '{"patient_id": 7, "timestamp": "2026-01-02T03:04:05", "spo2": "97", "note": "x"}', None),
]


def _feed(spark, cases):
    import datetime as dt
    rows = [(t, 0, i, dt.datetime(2026, 1, 2), v) for i, (t, v, _) in enumerate(cases)]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, "
                                       "value string")


def test_reasons(spark):
    df = _feed(spark, CASES)
    got = {r.kafka_offset: r.reason for r in feed.quarantine(df).collect()}
    for i, (_, _, reason) in enumerate(CASES):
        assert got.get(i) == reason, CASES[i]


def test_typing(spark):
    df = _feed(spark, CASES)
    out = feed.distinct_events(feed.typed_events(df, "patient_vitals")).orderBy("heart_rate").collect()
    assert len(out) == 2
    nulls, good = out
    assert good.temperature == 37.0 and good.spo2 == 97 and good.event_time.microsecond == 500000
    assert nulls.spo2 is None and nulls.heart_rate is None


def test_copies_collapse(spark):
    cases = [("patient_vitals", GOOD_VITALS, None)] * 3
    df = _feed(spark, cases)
    df = df.unionByName(df)
    assert feed.distinct_events(feed.typed_events(df, "patient_vitals")).count() == 1


def test_compliance(spark):
    df = _feed(spark, CASES)
    got = {r.topic: (r.messages, r.compliant) for r in feed.schema_compliance(df).collect()}
    # only the fully typed message complies; the one with spo2 as text does not
    assert got == {"patient_vitals": (len(CASES), 1), "all": (len(CASES), 1)}


def test_quarantine_and_accepted_cover_every_message(spark, sf01):
    from pyspark.sql import functions as F
    from carelens.sources.tables import read_table
    f = read_table(spark, sf01, "patient_feed")
    keys = feed.MESSAGE_KEY
    distinct = f.select(*keys).distinct().count()
    rejected = feed.quarantine(f).count()
    accepted = feed.accepted(f).select(*keys).distinct().count()
    assert rejected + accepted == distinct


def test_text_after_the_object_is_no_message(spark):
    good = '{"patient_id": 7, "timestamp": "2026-01-01T00:00:00", "l": [1, {"a": "]"}]}'  # made-up message
    texts = [good, f" {good} ", good + " trailing", good + good, good + ",", good + "}", good + "]", good + "," + good,
             good + "] , [" + good, good + ', "n": 1', good + ",null", good[:-1], "[" + good + "]", "", "7"]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, value string")
    got = {r.k for r in df.where(ff.reject_reason("value").isNull()).collect()}
    assert got == {0, 1}


def test_an_object_that_repeats_a_key_is_accepted_with_its_last_value(spark):
    # Made-up messages.
    values = ['{"patient_id": 1, "patient_id": 2, "timestamp": "2024-01-01T10:00:00", "age": "old", "age": 40}',
              '{"patient_id": 1, "patient_id": "2", "timestamp": "2024-01-01T10:00:00"}']
    messages = spark.createDataFrame([("hospital_admissions", 0, k, None, v) for k, v in enumerate(values)], FEED_SCHEMA)
    assert [(r.patient_id, r.age) for r in feed.typed_events(messages, "hospital_admissions").collect()] == [(2, 40)]
    assert [r.reason for r in feed.quarantine(messages).collect()] == ["bad_patient_id"]
    assert feed.schema_compliance(messages).where("topic = 'all'").first().compliant == 1
