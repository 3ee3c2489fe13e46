"""Batch views of the patient feed: the quarantine of rejected messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators import feed
from carelens.plans.quality_reports import _ISO
from carelens.sources.tables import read_table


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected feed message with the first rule it fails."""
    return feed.quarantine(read_table(spark, tables_dir, "patient_feed"))


def feed_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and day: how late accepted messages reach the broker after their own
    timestamp (median, p99, maximum, share later than a day)."""
    return feed.lateness(read_table(spark, tables_dir, "patient_feed"))


FEED_QUARANTINE_SQL = f"""
WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *,
             CASE WHEN json_valid(value) THEN value END AS j FROM patient_feed),
r AS (SELECT *, CASE
    WHEN value IS NULL THEN 'null_value'
    WHEN NOT coalesce(json_type(j) = 'OBJECT', false) THEN 'not_json'
    WHEN coalesce(json_type(j, '$.patient_id') NOT IN ('UBIGINT', 'BIGINT'), true) THEN 'bad_patient_id'
    WHEN NOT coalesce(json_type(j, '$.timestamp') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(j, '$.timestamp'), '{_ISO}')
           AND TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMP) IS NOT NULL, false) THEN 'bad_timestamp'
  END AS reason FROM d)
SELECT topic, kafka_partition, kafka_offset, kafka_ts, value, reason FROM r WHERE reason IS NOT NULL
"""

FEED_LATENESS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *,
             CASE WHEN json_valid(value) THEN value END AS j FROM patient_feed),
ok AS (SELECT topic, kafka_ts, TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMP) AS ts FROM d
       WHERE value IS NOT NULL AND coalesce(json_type(j) = 'OBJECT', false)
         AND coalesce(json_type(j, '$.patient_id') IN ('UBIGINT', 'BIGINT'), false)
         AND coalesce(json_type(j, '$.timestamp') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(j, '$.timestamp'), '{_ISO}')
           AND TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMP) IS NOT NULL, false)),
x AS (SELECT topic, CAST(kafka_ts AT TIME ZONE 'UTC' AS DATE) AS day,
             (epoch_us(kafka_ts) - epoch_us(ts)) / 1e6::DOUBLE AS delay_s FROM ok),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, day ORDER BY delay_s) - 1 AS pos,
             count(*) OVER (PARTITION BY topic, day) AS n FROM x)
SELECT topic, day, count(*)::BIGINT AS messages,
       max(CASE WHEN pos = least(floor(n * 0.5::DOUBLE), n - 1) THEN delay_s END) AS p50_delay_s,
       max(CASE WHEN pos = least(floor(n * 0.99::DOUBLE), n - 1) THEN delay_s END) AS p99_delay_s,
       max(delay_s) AS max_delay_s,
       100.0 * count(*) FILTER (WHERE delay_s > 86400) / count(*) AS late_share_pct
FROM r GROUP BY topic, day
"""
