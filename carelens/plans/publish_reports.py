"""Publishing admissions and generated patient feeds as topic messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens import schemas
from carelens.operators import synthetic
from carelens.session import work_dir
from carelens.sources import topics
from carelens.sources.tables import read_table

ADMISSION_COLUMNS = [f.name for f in schemas.ADMISSIONS.fields]
FEED_START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
PATIENTS_PER_SECOND = 50.0
TRANSACTIONS_PER_ACCOUNT = 20
TRANSACTION_SPAN_S = 90 * 86_400


def admission_messages(admissions: DataFrame) -> DataFrame:
    """One hospital_admissions message per distinct admission_id."""
    return topics.json_messages(admissions.dropDuplicates(["admission_id"]), schemas.ADMISSIONS_TOPIC,
                                ADMISSION_COLUMNS)


def admission_topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions lines delivered as JSON messages (to a folder per topic here)."""
    out = work_dir(spark, "admission-topic")
    topics.publish(admission_messages(read_table(spark, tables_dir, "admissions")), folder=out)
    return topics.read_published(spark, out)


def synthetic_patient_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A generated patient for every patient id in admissions, sent as admission,
    vitals and lab messages at 50 patients per second, delivered per topic."""
    ids = read_table(spark, tables_dir, "admissions").select("patient_id").distinct()
    start_us = int(FEED_START.timestamp() * 1_000_000)
    slotted = synthetic.send_slots(ids, "patient_id", start_us, PATIENTS_PER_SECOND)
    messages = synthetic.feed_messages(slotted)
    out = work_dir(spark, "synthetic-feed")
    topics.publish(messages, folder=out)
    return messages


def synthetic_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled generated transactions, 20 per account, over 90 days."""
    start_us = int(FEED_START.timestamp() * 1_000_000)
    return synthetic.transactions(read_table(spark, tables_dir, "accounts"), TRANSACTIONS_PER_ACCOUNT,
                                  start_us, TRANSACTION_SPAN_S)


