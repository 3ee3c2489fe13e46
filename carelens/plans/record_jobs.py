"""Jobs that write a table for others to use: clean and de-identified admissions, patient
events and accounts with refreshed baselines.

Each job has a function that writes to a folder of the caller's and one of
``(spark, tables_dir)`` that writes below the session's checkpoint folder. Both return the
table read back from where it was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens import schemas
from carelens.operators import feed, fraud, patients, records
from carelens.plans.feed_reports import FEED_QUARANTINE_SQL
from carelens.plans.stream_reports import typed_sql
from carelens.session import work_dir
from carelens.sources import sinks
from carelens.sources.tables import read_csv_inferred, read_table


def _written(df: DataFrame, path: str) -> DataFrame:
    sinks.write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def clean_admissions(admissions: DataFrame, out_dir: str) -> DataFrame:
    """Write ``admissions`` in one spelling, and the text that could not be read to ``quarantine``."""
    sinks.write_parquet(records.unreadable_values(admissions), f"{out_dir}/quarantine")
    return _written(records.clean_admissions(admissions), f"{out_dir}/admissions")


def admissions_cleaning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean line per stay, with the values that could not be read in a quarantine table."""
    return clean_admissions(read_table(spark, tables_dir, "admissions"), work_dir(spark, "clean-admissions"))


def export_deidentified(admissions: DataFrame, secret: str, out_dir: str) -> DataFrame:
    """Write admissions for research, without anything that identifies a patient."""
    return _written(records.deidentify(admissions, secret), f"{out_dir}/admissions")


def patient_event_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The admission, vitals and lab messages of each patient event as one record."""
    return _written(feed.patient_events(read_table(spark, tables_dir, "patient_feed")), f"{work_dir(spark, 'patient-events')}/events")


def patient_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's stays, latest vital signs and lab results, and payments, as JSON for a health-record system."""
    records_of_all = patients.patient_history(
        read_table(spark, tables_dir, "admissions"), feed.patient_events(read_table(spark, tables_dir, "patient_feed")),
        read_table(spark, tables_dir, "transactions"))
    path = f"{work_dir(spark, 'patient-history')}/patients"
    sinks.write_json(records_of_all, path)
    return spark.read.schema(records_of_all.schema).json(path)


def account_baseline_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with their usual amount brought up to date, as a table for the scoring jobs."""
    fresh = fraud.refresh_baselines(read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "transactions"))
    return _written(fresh, f"{work_dir(spark, 'account-baselines')}/accounts.parquet")


def export_schema_report(spark: SparkSession, csv_path: str) -> DataFrame:
    """Which columns of the admissions export no longer fit the fixed schema.

    ``csv_path`` is a folder of files of bounded size; each is parsed by one task.
    """
    return records.schema_fit(read_csv_inferred(spark, csv_path, multi_line=True))


def _spelling_sql(name: str) -> str:
    text = rf"lower(regexp_replace({name}, '^\s+|\s+$', '', 'g'))"
    text = f"replace({text}, ' ', '_')" if name == "discharge_destination" else text
    whens = " ".join("WHEN {} IN ({}) THEN '{}'".format(text, ", ".join(f"'{s}'" for s in spellings), value)
                     for value, spellings in records.SPELLINGS[name].items())
    return f"CASE {whens} END AS {name}"


ADMISSIONS_CLEANING_JOB_SQL = rf"""
WITH a AS (SELECT DISTINCT ON (admission_id) *,
  regexp_extract(blood_pressure, '^\s*([0-9]+)\s*[/-]\s*([0-9]+)\s*$', ['high', 'low']) AS bp FROM admissions),
n AS (SELECT *, TRY_CAST(bp.high AS INTEGER) AS high, TRY_CAST(bp.low AS INTEGER) AS low FROM a)
SELECT {", ".join(_spelling_sql(c) if c in records.SPELLINGS else c for c in schemas.ADMISSIONS.names)},
  CASE WHEN low IS NOT NULL THEN high END AS systolic_bp, CASE WHEN high IS NOT NULL THEN low END AS diastolic_bp
FROM n
"""

ACCOUNT_BASELINE_REFRESH_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM transactions),
u AS (SELECT account_id, avg(amount) AS usual, count(*) AS used FROM t
      WHERE NOT is_fraud_actual AND amount > 0 AND isfinite(amount) GROUP BY 1)
SELECT a.account_id, risk_level, coalesce(usual, avg_transaction_amount) AS avg_transaction_amount,
  avg_transaction_amount AS previous_amount, coalesce(used, 0) AS transactions_used, home_region, device_types, opened_at
FROM accounts a LEFT JOIN u ON a.account_id = u.account_id
"""


def _topic_sql(topic: str) -> str:
    fields = ", ".join(f"{typed_sql(name, kind)} AS {'event_time' if name == 'timestamp' else name}"
                       for name, kind in schemas.FEED_FIELDS[topic])
    return f"""(SELECT DISTINCT ON (patient_id, event_time) * FROM
      (SELECT {fields}, kafka_ts, kafka_partition, kafka_offset FROM ok WHERE topic = '{topic}')
      ORDER BY patient_id, event_time, kafka_ts DESC, kafka_partition DESC, kafka_offset DESC)"""


_PARTS = {"a": schemas.ADMISSIONS_TOPIC, "v": schemas.VITALS_TOPIC, "l": schemas.LABS_TOPIC}

PATIENT_EVENT_ASSEMBLY_SQL = f"""
WITH bad AS ({FEED_QUARANTINE_SQL}),
ok AS (SELECT DISTINCT *, value AS j FROM patient_feed p WHERE NOT EXISTS (
         SELECT 1 FROM bad b WHERE b.topic = p.topic AND b.kafka_partition = p.kafka_partition AND b.kafka_offset = p.kafka_offset)),
a AS {_topic_sql(_PARTS["a"])}, v AS {_topic_sql(_PARTS["v"])}, l AS {_topic_sql(_PARTS["l"])}
SELECT patient_id, event_time, a.kafka_ts IS NOT NULL AS has_admission, v.kafka_ts IS NOT NULL AS has_vitals,
  l.kafka_ts IS NOT NULL AS has_labs, {", ".join(f"{t}.{name}" for t, topic in _PARTS.items() for name, _ in schemas.FEED_FIELDS[topic][2:])}
FROM a FULL JOIN v USING (patient_id, event_time) FULL JOIN l USING (patient_id, event_time)
"""

PATIENT_HISTORY_SQL = f"""
WITH e AS ({PATIENT_EVENT_ASSEMBLY_SQL}),
s AS (SELECT patient_id, list({{{", ".join(f"'{c}': {c}" for c in patients.STAY_FIELDS)}}} ORDER BY admission_date NULLS LAST, admission_id) AS stays
      FROM (SELECT DISTINCT ON (admission_id) * FROM admissions) GROUP BY 1),
v AS (SELECT DISTINCT ON (patient_id) *, event_time AS vitals_at FROM e WHERE has_vitals ORDER BY patient_id, event_time DESC),
l AS (SELECT DISTINCT ON (patient_id) *, event_time AS labs_at FROM e WHERE has_labs ORDER BY patient_id, event_time DESC),
t AS (SELECT patient_id, count(*) AS payments, sum(amount) AS paid_amount
      FROM (SELECT DISTINCT ON (transaction_id) * FROM transactions) GROUP BY 1),
p AS (SELECT patient_id FROM s UNION SELECT patient_id FROM e UNION SELECT patient_id FROM t)
SELECT p.patient_id, coalesce(s.stays, []) AS stays,
  vitals_at, {", ".join(f"v.{name}" for name, _ in schemas.FEED_FIELDS[schemas.VITALS_TOPIC][2:])},
  labs_at, {", ".join(f"l.{name}" for name, _ in schemas.FEED_FIELDS[schemas.LABS_TOPIC][2:])},
  coalesce(payments, 0) AS payments, coalesce(paid_amount, 0) AS paid_amount
FROM p LEFT JOIN s USING (patient_id) LEFT JOIN v USING (patient_id) LEFT JOIN l USING (patient_id) LEFT JOIN t USING (patient_id)
WHERE p.patient_id IS NOT NULL
"""
