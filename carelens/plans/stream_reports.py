"""Streaming jobs run over the tables: each streams a table through its job into a
fresh output folder under the session's checkpoint folder, drains it, and returns
the job's output read back as a table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens import schemas
from carelens.operators import fraud
from carelens.plans.feed_reports import FEED_QUARANTINE_SQL
from carelens.plans.model_reports import train_and_record
from carelens.plans.quality_reports import kind_check_sql
from carelens.session import work_dir
from carelens.sources.tables import read_table
from carelens.streaming import alerts, decisions, feed_ingest, readmissions, scoring, service_metrics, velocity
from carelens.streaming.runner import drain
from carelens.streaming.sources import FEED_SCHEMA, table_stream


def _read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """A job's output folder with its known schema (empty when nothing was written)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _ingest(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    out = work_dir(spark, f"ingest-{topic}")
    messages = table_stream(spark, tables_dir, "patient_feed", FEED_SCHEMA)
    schema = feed_ingest.events_stream(messages, topic).schema
    drain(*feed_ingest.start_ingest(messages, topic, f"{out}/events", f"{out}/quarantine", f"{out}/_checkpoints"))
    return _read_output(spark, f"{out}/events", schema)


def admission_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, distinct admission events from the hospital_admissions topic."""
    return _ingest(spark, tables_dir, schemas.ADMISSIONS_TOPIC)


def vitals_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, distinct vital-sign readings from the patient_vitals topic."""
    return _ingest(spark, tables_dir, schemas.VITALS_TOPIC)


def labs_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, distinct lab results from the lab_results topic."""
    return _ingest(spark, tables_dir, schemas.LABS_TOPIC)


def transaction_stream_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions scored as they arrive against the static accounts table."""
    out = work_dir(spark, "stream-scoring")
    tx = table_stream(spark, tables_dir, "transactions")
    accounts = read_table(spark, tables_dir, "accounts")
    schema = scoring.scored_stream(tx, accounts).schema
    busy = fraud.busy_accounts(read_table(spark, tables_dir, "transactions"))
    drain(scoring.start_scoring(tx, accounts, f"{out}/scored", f"{out}/_checkpoint", busy=busy))
    return _read_output(spark, f"{out}/scored", schema)


def service_metrics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and hour request figures kept current from the request stream."""
    out = work_dir(spark, "service-metrics")
    reqs = table_stream(spark, tables_dir, "requests")
    schema = service_metrics.windowed_metrics(reqs).withColumn("batch_id", F.lit(0).cast("long")).schema
    drain(service_metrics.start_metrics(reqs, f"{out}/updates", f"{out}/_checkpoint"))
    return service_metrics.current_metrics(_read_output(spark, f"{out}/updates", schema))


def live_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spill and drift alerts, each sent by the sample that filled its duration."""
    out = work_dir(spark, "live-alerts")
    samples = table_stream(spark, tables_dir, "metric_samples")
    schema = alerts.live_alerts(samples).schema
    drain(alerts.start_alerts(samples, f"{out}/alerts", f"{out}/_checkpoint"))
    return _read_output(spark, f"{out}/alerts", schema)


def live_velocity_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions scored on arrival with their account's count of the last hour."""
    out = work_dir(spark, "velocity-scoring")
    tx, accounts = table_stream(spark, tables_dir, "transactions"), read_table(spark, tables_dir, "accounts")
    schema = velocity.scored_stream(tx, accounts).schema
    backlog = read_table(spark, tables_dir, "transactions")
    drain(velocity.start_scoring(tx, accounts, f"{out}/scored", f"{out}/_checkpoint", busy=fraud.busy_accounts(backlog),
                                 shards=velocity.shards_for(backlog.count())))
    return _read_output(spark, f"{out}/scored", schema)


def live_detection_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection quality per day of arrival, undecided payments counting as not flagged."""
    out = work_dir(spark, "live-quality")
    tx, calls = table_stream(spark, tables_dir, "transactions"), table_stream(spark, tables_dir, "scoring_calls")
    backlog = read_table(spark, tables_dir, "transactions")
    shards = velocity.shards_for(backlog.count() + read_table(spark, tables_dir, "scoring_calls").count())
    drain(*decisions.start_quality(tx, calls, read_table(spark, tables_dir, "accounts"), out, f"{out}/_checkpoints",
                                   busy=fraud.busy_accounts(backlog), shards=shards))
    return decisions.daily_quality(_read_output(spark, f"{out}/payments", decisions.PAYMENTS),
                                   _read_output(spark, f"{out}/calls", decisions.CALLS))


def readmission_feed_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients' readmission risk as their admission messages arrive, by the model learnt from past admissions."""
    out = work_dir(spark, "readmission-scoring")
    train_and_record(read_table(spark, tables_dir, "admissions"), out)
    messages = table_stream(spark, tables_dir, "patient_feed", FEED_SCHEMA)
    drain(readmissions.start_scoring(messages, f"{out}/model", f"{out}/scored", f"{out}/_checkpoint"))
    return _read_output(spark, f"{out}/scored", readmissions.SCORES)


def typed_sql(field: str, kind: str) -> str:
    if kind == "datetime":
        return f"CASE WHEN {kind_check_sql(field, kind)} THEN TRY_CAST(json_extract_string(j, '$.{field}') AS TIMESTAMP) END"
    sql_type = {"int": "INTEGER", "long": "BIGINT", "double": "DOUBLE", "string": "VARCHAR"}[kind]
    expr = f"json_extract_string(j, '$.{field}')" if kind == "string" else f"TRY_CAST(json_extract(j, '$.{field}') AS {sql_type})"
    return f"CASE WHEN {kind_check_sql(field, kind)} THEN {expr} END"


def _ingest_sql(topic: str) -> str:
    cols = ",\n  ".join(f"{typed_sql(f, k)} AS {'event_time' if f == 'timestamp' else f}"
                        for f, k in schemas.FEED_FIELDS[topic])
    return f"""
WITH bad AS ({FEED_QUARANTINE_SQL}),
ok AS (SELECT DISTINCT p.value FROM patient_feed p
       WHERE p.topic = '{topic}' AND NOT EXISTS (
         SELECT 1 FROM bad b WHERE b.topic = p.topic AND b.kafka_partition = p.kafka_partition
                               AND b.kafka_offset = p.kafka_offset)),
v AS (SELECT value AS j FROM ok)
SELECT {cols}
FROM v
"""


ADMISSION_FEED_INGEST_SQL = _ingest_sql(schemas.ADMISSIONS_TOPIC)
VITALS_FEED_INGEST_SQL = _ingest_sql(schemas.VITALS_TOPIC)
LABS_FEED_INGEST_SQL = _ingest_sql(schemas.LABS_TOPIC)

TRANSACTION_STREAM_SCORING_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
i AS (SELECT t.transaction_id, t.account_id, t.event_time, coalesce(t.amount, 0.0) AS amount,
        coalesce(a.avg_transaction_amount, 10000.0) AS avg_transaction,
        CASE WHEN t.account_id IS NULL THEN 3 WHEN t.account_id % 100 < 5 THEN 15
             WHEN t.account_id % 100 < 20 THEN 8 ELSE 3 END AS transactions_last_hour,
        coalesce(t.ip_region IS NOT NULL AND a.home_region IS NOT NULL AND t.ip_region <> a.home_region, false) AS location_mismatch,
        hour(t.event_time AT TIME ZONE 'UTC') > 22 OR hour(t.event_time AT TIME ZONE 'UTC') < 6 AS unusual_time,
        coalesce(a.risk_level, 'LOW') AS risk_category
      FROM t LEFT JOIN accounts a ON t.account_id = a.account_id),
s AS (SELECT *, least(greatest((
        (CASE WHEN amount > avg_transaction * 2.5 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 0.35::DOUBLE
      + (CASE WHEN transactions_last_hour > 8 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 0.25::DOUBLE
      + (CASE WHEN location_mismatch THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 0.20::DOUBLE
      + (CASE WHEN unusual_time THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 0.10::DOUBLE
      + least(amount / (avg_transaction + 1.0::DOUBLE), 2.0::DOUBLE) / 2.0::DOUBLE * 0.10::DOUBLE)
      * CASE risk_category WHEN 'HIGH' THEN 1.5::DOUBLE WHEN 'MEDIUM' THEN 1.0::DOUBLE WHEN 'LOW' THEN 0.5::DOUBLE ELSE 1.0::DOUBLE END,
      0.0::DOUBLE), 1.0::DOUBLE) AS risk_score FROM i)
SELECT transaction_id, account_id, event_time, amount, avg_transaction, transactions_last_hour, location_mismatch,
       unusual_time, risk_category, risk_score, risk_score > 0.7::DOUBLE AS is_fraud
FROM s
"""

LIVE_ALERTS_SQL = """
WITH rules(alert, severity, metric, lim, min_s) AS (VALUES
  ('HighShuffleSpill', 'warning', 'spark_shuffle_spill_memory', 1e9, 600),
  ('HighDataDrift', 'critical', 'data_drift_score', 0.2, 300)),
s AS (SELECT m.*, r.alert, r.severity, r.min_s, coalesce(m.reading > r.lim AND NOT isnan(m.reading), false) AS above
      FROM metric_samples m JOIN rules r ON m.metric = r.metric),
l AS (SELECT *, lag(event_time) OVER w AS pt, lag(above) OVER w AS pa FROM s
      WINDOW w AS (PARTITION BY instance, alert ORDER BY event_time, sample_id)),
n AS (SELECT *, sum(CASE WHEN above AND (pt IS NULL OR NOT pa OR epoch_us(event_time) - epoch_us(pt) > 60000000) THEN 1 ELSE 0 END)
        OVER (PARTITION BY instance, alert ORDER BY event_time, sample_id) AS run FROM l),
g AS (SELECT *, min(event_time) OVER (PARTITION BY instance, alert, run) AS started_at FROM n WHERE above)
SELECT alert, severity, service, instance, started_at, event_time AS fired_at, reading FROM g
WHERE epoch_us(event_time) - epoch_us(started_at) >= min_s * 1000000
QUALIFY row_number() OVER (PARTITION BY instance, alert, run ORDER BY event_time, sample_id) = 1
"""

LIVE_VELOCITY_SCORING_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
k AS (SELECT *, epoch_us(event_time) AS e, epoch_us(ingest_time) AS i, epoch_us(ingest_time) - epoch_us(event_time) > 3600000000 AS late FROM t),
p AS (SELECT a.transaction_id, count(*) AS n FROM k a JOIN k b ON a.account_id = b.account_id AND b.e < a.e AND b.e >= a.e - 3600000000
      WHERE NOT a.late AND NOT b.late AND b.i <= a.i GROUP BY 1),
s AS (SELECT k.*, coalesce(p.n, 0)::BIGINT AS transactions_last_hour, coalesce(k.amount, 0.0) AS paid,
        coalesce(a.avg_transaction_amount, 10000.0) AS usual, coalesce(a.risk_level, 'LOW') AS risk,
        coalesce(k.ip_region <> a.home_region, false) AS elsewhere, hour(k.event_time AT TIME ZONE 'UTC') AS h
      FROM k LEFT JOIN p ON k.transaction_id = p.transaction_id LEFT JOIN accounts a ON k.account_id = a.account_id),
r AS (SELECT *, least(greatest((
        (CASE WHEN paid > usual * 2.5 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 0.35::DOUBLE
      + (CASE WHEN transactions_last_hour > 8 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 0.25::DOUBLE
      + (CASE WHEN elsewhere THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 0.20::DOUBLE
      + (CASE WHEN h > 22 OR h < 6 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 0.10::DOUBLE
      + least(paid / (usual + 1.0::DOUBLE), 2.0::DOUBLE) / 2.0::DOUBLE * 0.10::DOUBLE)
      * CASE risk WHEN 'HIGH' THEN 1.5::DOUBLE WHEN 'LOW' THEN 0.5::DOUBLE ELSE 1.0::DOUBLE END, 0.0::DOUBLE), 1.0::DOUBLE) AS risk_score FROM s)
SELECT transaction_id, account_id, event_time, ingest_time, late, transactions_last_hour, risk_score, risk_score > 0.7::DOUBLE AS is_fraud FROM r
"""

LIVE_DETECTION_QUALITY_SQL = f"""
WITH scored AS ({TRANSACTION_STREAM_SCORING_SQL}),
t AS (SELECT DISTINCT transaction_id, ingest_time, is_fraud_actual FROM transactions),
ok AS (SELECT DISTINCT t.transaction_id, true AS decided FROM t JOIN scoring_calls c ON t.transaction_id = c.transaction_id
       WHERE c.ok AND c.called_at BETWEEN t.ingest_time AND t.ingest_time + INTERVAL 10 MINUTE),
r AS (SELECT (t.ingest_time AT TIME ZONE 'UTC')::DATE AS day, coalesce(decided, false) AS decided, coalesce(decided, false) AND is_fraud AS flagged,
             is_fraud_actual AS fraud FROM t JOIN scored USING (transaction_id) LEFT JOIN ok USING (transaction_id)),
n AS (SELECT day, count(*)::BIGINT AS transactions, (count(*) FILTER (WHERE decided))::BIGINT AS decided,
             (count(*) FILTER (WHERE flagged AND fraud))::BIGINT AS tp, (count(*) FILTER (WHERE flagged AND NOT fraud))::BIGINT AS fp,
             (count(*) FILTER (WHERE NOT flagged AND fraud))::BIGINT AS fn, (count(*) FILTER (WHERE NOT flagged AND NOT fraud))::BIGINT AS tn
      FROM r GROUP BY day)
SELECT *, CASE WHEN tp + fp = 0 THEN 0.0::DOUBLE ELSE 100.0::DOUBLE * tp / (tp + fp) END AS precision_pct,
       100.0::DOUBLE * fp / transactions AS fp_share_pct FROM n
"""
