"""Fraud reports over admissions lines scored as payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators import fraud as ops
from carelens.plans.admissions_reports import SYSTOLIC_SQL
from carelens.sources.tables import read_table


def transaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment features of every admissions line, with the table-wide baseline."""
    return ops.admission_features(read_table(spark, tables_dir, "admissions"))


def admission_fraud_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every admissions line scored with the weighted fraud rules."""
    return ops.score_admissions(read_table(spark, tables_dir, "admissions"))


def fraud_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored lines, flagged lines, flagged percent and mean score."""
    return ops.fraud_summary(admission_fraud_scoring(spark, tables_dir))


def fraud_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored, flagged, flagged percent and mean score per risk category."""
    return ops.fraud_by_category(admission_fraud_scoring(spark, tables_dir))


_BASELINE_SQL = f"""
baseline AS (
  SELECT coalesce(nullif(avg(length_of_stay)::DOUBLE, 0), 7.0) * 1000
       + coalesce(nullif(avg(bmi)::DOUBLE, 0), 25.0) * 50
       + coalesce(nullif(avg(cholesterol)::DOUBLE, 0), 200.0) * 5 AS avg_transaction
  FROM admissions)"""

TRANSACTION_FEATURES_SQL = f"""
WITH {_BASELINE_SQL}
SELECT a.admission_id AS transaction_id, a.patient_id,
  (a.length_of_stay * 1000 + a.bmi * 50 + a.cholesterol * 5 + (a.patient_id % 1000) * 3)::DOUBLE AS transaction_amount,
  b.avg_transaction,
  CASE WHEN a.patient_id % 100 < 5 THEN 15 WHEN a.patient_id % 100 < 20 THEN 8 ELSE 3 END AS transactions_last_hour,
  a.patient_id % 50 = 0 AS location_mismatch,
  (a.length_of_stay % 24 > 22) OR (a.length_of_stay % 24 < 6) AS unusual_time,
  CASE WHEN a.length_of_stay > 15 THEN 'HIGH' WHEN a.length_of_stay > 8 THEN 'MEDIUM' ELSE 'LOW' END AS risk_category,
  (a.age > 70) OR (a.cholesterol > 240) OR ({SYSTOLIC_SQL.replace('blood_pressure', 'a.blood_pressure')} > 140) AS is_high_risk_patient
FROM admissions a, baseline b
"""

ADMISSION_FRAUD_SCORING_SQL = f"""
WITH f AS ({TRANSACTION_FEATURES_SQL}),
i AS (
  SELECT transaction_id, risk_category, coalesce(transaction_amount, 0.0) AS amount, avg_transaction,
         transactions_last_hour, coalesce(location_mismatch, false) AS location_mismatch,
         coalesce(unusual_time, false) AS unusual_time
  FROM f),
s AS (
  SELECT *, amount > avg_transaction * 2.5 AS is_high_amount, transactions_last_hour > 8 AS is_frequent,
    least(greatest((
        (CASE WHEN amount > avg_transaction * 2.5 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 0.35::DOUBLE
      + (CASE WHEN transactions_last_hour > 8 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 0.25::DOUBLE
      + (CASE WHEN location_mismatch THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 0.20::DOUBLE
      + (CASE WHEN unusual_time THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 0.10::DOUBLE
      + least(amount / (avg_transaction + 1.0::DOUBLE), 2.0::DOUBLE) / 2.0::DOUBLE * 0.10::DOUBLE)
      * CASE risk_category WHEN 'HIGH' THEN 1.5::DOUBLE WHEN 'MEDIUM' THEN 1.0::DOUBLE WHEN 'LOW' THEN 0.5::DOUBLE ELSE 1.0::DOUBLE END,
      0.0::DOUBLE), 1.0::DOUBLE) AS risk_score
  FROM i)
SELECT transaction_id, risk_category, amount, is_high_amount, is_frequent, risk_score, risk_score > 0.7::DOUBLE AS is_fraud
FROM s
"""

FRAUD_SUMMARY_SQL = f"""
WITH s AS ({ADMISSION_FRAUD_SCORING_SQL})
SELECT count(*)::BIGINT AS total_transactions,
       (count(*) FILTER (WHERE is_fraud))::BIGINT AS fraud_detected,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) FILTER (WHERE is_fraud)) / count(*) END AS fraud_rate_pct,
       coalesce(avg(risk_score), 0.0) AS avg_risk_score
FROM s
"""

FRAUD_BY_CATEGORY_SQL = f"""
WITH s AS ({ADMISSION_FRAUD_SCORING_SQL}),
cats(risk_category) AS (VALUES ('HIGH'), ('MEDIUM'), ('LOW')),
g AS (SELECT risk_category, count(*) AS n, count(*) FILTER (WHERE is_fraud) AS f, avg(risk_score) AS m
      FROM s GROUP BY 1)
SELECT c.risk_category, coalesce(g.n, 0)::BIGINT AS transactions, coalesce(g.f, 0)::BIGINT AS fraud_detected,
       CASE WHEN coalesce(g.n, 0) = 0 THEN 0.0 ELSE 100.0 * g.f / g.n END AS fraud_rate_pct,
       coalesce(g.m, 0.0) AS avg_risk_score
FROM cats c LEFT JOIN g ON c.risk_category = g.risk_category
"""
