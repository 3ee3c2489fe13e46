"""Payment transaction reports: velocity, gaps, rule scoring and detection quality."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import activity, fraud, fraud_model, payments
from carelens.session import work_dir
from carelens.sources import sinks
from carelens.sources.tables import read_table


def transactions_last_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction's count of the account's transactions in the hour before it."""
    tx = activity.with_last_hour(read_table(spark, tables_dir, "transactions"))
    return tx.select("transaction_id", "account_id", "event_time", "transactions_last_hour")


def time_since_last_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds since the account's previous transaction."""
    return activity.time_since_last(read_table(spark, tables_dir, "transactions"))


def scored_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = activity.with_last_hour(read_table(spark, tables_dir, "transactions"))
    inputs = fraud.account_scoring_input(tx, read_table(spark, tables_dir, "accounts"))
    return fraud.score(inputs)


def transaction_risk_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct transaction scored with its account's profile and real velocity."""
    return scored_transactions(spark, tables_dir).select(
        "transaction_id", "account_id", "event_time", "amount", "avg_transaction", "transactions_last_hour",
        "location_mismatch", "unusual_time", "risk_category", "risk_score", "is_fraud", "is_fraud_actual")


def account_fraud_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and month: scored, flagged and labelled transactions, precision and recall."""
    return fraud.account_profile(scored_transactions(spark, tables_dir))


def merchant_category_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant category and month: scored, flagged and labelled transactions, precision
    and recall of the rule score."""
    return fraud.category_profile(scored_transactions(spark, tables_dir))


def region_mismatch_by_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per risk category and month: how often the IP region differs from the account's home
    region, and the fraud rates of mismatched and matched transactions."""
    return fraud.region_mismatch_profile(scored_transactions(spark, tables_dir))


def account_velocity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many transactions each account makes within an hour, to tune the frequency rule."""
    return activity.velocity_profile(transactions_last_hour(spark, tables_dir))


def fraud_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and false positives of the rule score at every flagging threshold."""
    return fraud.threshold_sweep(scored_transactions(spark, tables_dir))


def scoring_latency_by_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency of scoring calls per risk category and flag of their transaction."""
    return payments.scoring_latency(read_table(spark, tables_dir, "scoring_calls"), scored_transactions(spark, tables_dir))


def stay_payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments made for a patient during each stay, next to the stay's bed cost."""
    return payments.stay_payments(read_table(spark, tables_dir, "admissions"), read_table(spark, tables_dir, "transactions"))


def train_fraud_model(scored: DataFrame, out_dir: str) -> DataFrame:
    """Learn from all months but the latest, save the model, and score the latest month with
    the saved copy. The figures of model and rule score go to the run metrics."""
    sinks.write_parquet(fraud_model.features(scored), f"{out_dir}/features")
    rows = scored.sparkSession.read.parquet(f"{out_dir}/features")
    latest = rows.agg(F.max("month")).scalar()
    fraud_model.fit(rows.where(F.col("month") < latest)).write().save(f"{out_dir}/model")
    model = PipelineModel.load(f"{out_dir}/model")
    sinks.write_parquet(fraud_model.predict(model, rows.where(F.col("month") == latest)), f"{out_dir}/predictions")
    predictions = scored.sparkSession.read.parquet(f"{out_dir}/predictions")
    sinks.append_run_metrics(scored.sparkSession, f"{out_dir}/run_metrics", uuid.uuid4().hex, "train", fraud_model.compare(predictions))
    return predictions


def fraud_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest month's transactions with a learnt fraud probability, next to the rule score."""
    return train_fraud_model(scored_transactions(spark, tables_dir), work_dir(spark, "fraud-model"))


def detection_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and rates of the fraud flags against investigated labels."""
    return fraud.detection_quality(scored_transactions(spark, tables_dir))


_DISTINCT_TX = "t AS (SELECT DISTINCT * FROM transactions)"

_LAST_HOUR = f"""{_DISTINCT_TX},
h AS (SELECT a.transaction_id, count(b.transaction_id) AS n
      FROM t a LEFT JOIN t b ON a.account_id = b.account_id
        AND b.event_time >= a.event_time - INTERVAL 1 HOUR AND b.event_time < a.event_time
      GROUP BY a.transaction_id),
tl AS (SELECT t.*, coalesce(h.n, 0)::BIGINT AS transactions_last_hour FROM t JOIN h USING (transaction_id))"""

TRANSACTIONS_LAST_HOUR_SQL = f"""
WITH {_LAST_HOUR}
SELECT transaction_id, account_id, event_time, transactions_last_hour FROM tl
"""

TIME_SINCE_LAST_TRANSACTION_SQL = f"""
WITH {_DISTINCT_TX}
SELECT transaction_id, account_id, event_time,
  CASE WHEN account_id IS NULL THEN NULL ELSE
    (epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY account_id ORDER BY event_time, transaction_id))) / 1e6::DOUBLE
  END AS seconds_since_last
FROM t
"""

_SCORED = f"""{_LAST_HOUR},
i AS (SELECT tl.transaction_id, tl.account_id, tl.event_time, coalesce(tl.amount, 0.0) AS amount,
        coalesce(a.avg_transaction_amount, 10000.0) AS avg_transaction, tl.transactions_last_hour,
        coalesce(tl.ip_region IS NOT NULL AND a.home_region IS NOT NULL AND tl.ip_region <> a.home_region, false) AS location_mismatch,
        hour(tl.event_time AT TIME ZONE 'UTC') > 22 OR hour(tl.event_time AT TIME ZONE 'UTC') < 6 AS unusual_time,
        coalesce(a.risk_level, 'LOW') AS risk_category, tl.is_fraud_actual, tl.merchant_category
      FROM tl LEFT JOIN accounts a ON tl.account_id = a.account_id),
s AS (SELECT *, least(greatest((
        (CASE WHEN amount > avg_transaction * 2.5 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 0.35::DOUBLE
      + (CASE WHEN transactions_last_hour > 8 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 0.25::DOUBLE
      + (CASE WHEN location_mismatch THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 0.20::DOUBLE
      + (CASE WHEN unusual_time THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 0.10::DOUBLE
      + least(amount / (avg_transaction + 1.0::DOUBLE), 2.0::DOUBLE) / 2.0::DOUBLE * 0.10::DOUBLE)
      * CASE risk_category WHEN 'HIGH' THEN 1.5::DOUBLE WHEN 'MEDIUM' THEN 1.0::DOUBLE WHEN 'LOW' THEN 0.5::DOUBLE ELSE 1.0::DOUBLE END,
      0.0::DOUBLE), 1.0::DOUBLE) AS risk_score FROM i)"""

TRANSACTION_RISK_SCORING_SQL = f"""
WITH {_SCORED}
SELECT transaction_id, account_id, event_time, amount, avg_transaction, transactions_last_hour, location_mismatch,
       unusual_time, risk_category, risk_score, risk_score > 0.7::DOUBLE AS is_fraud, is_fraud_actual
FROM s
"""

DETECTION_QUALITY_SQL = f"""
WITH {_SCORED}, c AS (SELECT count(*) AS n,
    count(*) FILTER (WHERE risk_score > 0.7 AND is_fraud_actual) AS tp,
    count(*) FILTER (WHERE risk_score > 0.7 AND NOT is_fraud_actual) AS fp,
    count(*) FILTER (WHERE NOT risk_score > 0.7 AND is_fraud_actual) AS fn,
    count(*) FILTER (WHERE NOT risk_score > 0.7 AND NOT is_fraud_actual) AS tn FROM s)
SELECT n::BIGINT AS transactions, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE 100.0 * tp / (tp + fp) END AS precision_pct,
  CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * fp / n END AS fp_share_pct,
  CASE WHEN fp + tn = 0 THEN 0.0 ELSE 100.0 * fp / (fp + tn) END AS fpr_pct
FROM c
"""

ACCOUNT_FRAUD_PROFILE_SQL = f"""
WITH {_SCORED}, f AS (SELECT *, risk_score > 0.7 AS is_fraud FROM s)
SELECT account_id, CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*)::BIGINT AS transactions, (count(*) FILTER (WHERE is_fraud))::BIGINT AS flagged,
       (count(*) FILTER (WHERE is_fraud_actual))::BIGINT AS labelled_fraud,
       (count(*) FILTER (WHERE is_fraud AND is_fraud_actual))::BIGINT AS true_positives,
       avg(risk_score) AS avg_risk_score,
       CASE WHEN count(*) FILTER (WHERE is_fraud) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE is_fraud AND is_fraud_actual) / count(*) FILTER (WHERE is_fraud) END AS precision_pct,
       CASE WHEN count(*) FILTER (WHERE is_fraud_actual) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE is_fraud AND is_fraud_actual) / count(*) FILTER (WHERE is_fraud_actual) END AS recall_pct
FROM f GROUP BY 1, 2
"""

MERCHANT_CATEGORY_FRAUD_SQL = f"""
WITH {_SCORED}, f AS (SELECT *, risk_score > 0.7 AS is_fraud,
                        lower(regexp_replace(merchant_category, '^\\s+|\\s+$', '', 'g')) AS cat FROM s)
SELECT cat AS merchant_category, CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*)::BIGINT AS transactions, (count(*) FILTER (WHERE is_fraud))::BIGINT AS flagged,
       (count(*) FILTER (WHERE is_fraud_actual))::BIGINT AS labelled_fraud,
       (count(*) FILTER (WHERE is_fraud AND is_fraud_actual))::BIGINT AS true_positives,
       avg(amount) AS avg_amount,
       CASE WHEN count(*) FILTER (WHERE is_fraud) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE is_fraud AND is_fraud_actual) / count(*) FILTER (WHERE is_fraud) END AS precision_pct,
       CASE WHEN count(*) FILTER (WHERE is_fraud_actual) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE is_fraud AND is_fraud_actual) / count(*) FILTER (WHERE is_fraud_actual) END AS recall_pct
FROM f GROUP BY 1, 2
"""

REGION_MISMATCH_BY_RISK_SQL = f"""
WITH {_SCORED}, f AS (SELECT *, risk_score > 0.7 AS is_fraud FROM s)
SELECT risk_category, CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*)::BIGINT AS transactions, (count(*) FILTER (WHERE location_mismatch))::BIGINT AS mismatched,
       100.0 * count(*) FILTER (WHERE location_mismatch) / count(*) AS mismatch_pct,
       CASE WHEN count(*) FILTER (WHERE location_mismatch) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE location_mismatch AND is_fraud_actual)
                 / count(*) FILTER (WHERE location_mismatch) END AS fraud_pct_mismatched,
       CASE WHEN count(*) FILTER (WHERE NOT location_mismatch) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE NOT location_mismatch AND is_fraud_actual)
                 / count(*) FILTER (WHERE NOT location_mismatch) END AS fraud_pct_matched,
       CASE WHEN count(*) FILTER (WHERE location_mismatch) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE location_mismatch AND is_fraud)
                 / count(*) FILTER (WHERE location_mismatch) END AS flagged_pct_mismatched
FROM f GROUP BY 1, 2
"""

ACCOUNT_VELOCITY_PROFILE_SQL = f"""
WITH c AS ({TRANSACTIONS_LAST_HOUR_SQL}),
v AS (SELECT account_id, list(transactions_last_hour ORDER BY transactions_last_hour) AS l, count(*) AS n,
        count(*) FILTER (transactions_last_hour > 8) AS frequent
      FROM c WHERE account_id IS NOT NULL GROUP BY 1)
SELECT account_id, n AS transactions, CAST(l[n // 2 + 1] AS BIGINT) AS median_last_hour,
  CAST(l[n * 99 // 100 + 1] AS BIGINT) AS p99_last_hour, CAST(l[n] AS BIGINT) AS max_last_hour, frequent
FROM v
"""

FRAUD_THRESHOLD_SWEEP_SQL = f"""
WITH r AS ({TRANSACTION_RISK_SCORING_SQL}),
k AS (SELECT unnest(range(0, 21)) AS k),
f AS (SELECT k, count(*) AS n, count(*) FILTER (is_fraud_actual) AS fraud,
        count(*) FILTER (risk_score > k / 20.0 + 1e-9) AS flagged,
        count(*) FILTER (risk_score > k / 20.0 + 1e-9 AND is_fraud_actual) AS tp
      FROM r, k GROUP BY 1)
SELECT CAST(k / 20.0 AS DECIMAL(3, 2)) AS threshold, flagged, tp, flagged - tp AS fp,
  CASE WHEN flagged = 0 THEN 0.0 ELSE 100.0 * tp / flagged END::DOUBLE AS precision_pct,
  CASE WHEN fraud = 0 THEN 0.0 ELSE 100.0 * tp / fraud END::DOUBLE AS recall_pct,
  CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * (flagged - tp) / n END::DOUBLE AS fp_share_pct
FROM f
"""

SCORING_LATENCY_BY_RISK_SQL = f"""
WITH r AS ({TRANSACTION_RISK_SCORING_SQL}),
c AS (SELECT DISTINCT ON (call_id) * FROM scoring_calls),
j AS (SELECT r.risk_category, r.is_fraud, c.ok, c.latency_ms FROM c LEFT JOIN r USING (transaction_id)),
g AS (SELECT risk_category, is_fraud, count(*) AS calls, count(*) FILTER (NOT ok) AS failed, count(latency_ms) AS measured,
        avg(latency_ms) AS mean, max(latency_ms) AS top, count(*) FILTER (latency_ms >= 50) AS over_limit,
        list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS l FROM j GROUP BY 1, 2)
SELECT risk_category, is_fraud, calls, failed, measured, coalesce(mean, 0) AS avg_latency_ms,
  coalesce(l[CAST(floor(measured * 0.95::DOUBLE) AS BIGINT) + 1], 0) AS p95_latency_ms,
  coalesce(l[CAST(floor(measured * 0.99::DOUBLE) AS BIGINT) + 1], 0) AS p99_latency_ms,
  coalesce(top, 0) AS max_latency_ms, over_limit
FROM g
"""

STAY_PAYMENT_TOTALS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) transaction_id, patient_id, amount,
             CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day FROM transactions),
a AS (SELECT DISTINCT ON (admission_id) * FROM admissions),
p AS (SELECT a.admission_id, count(*) AS payments, sum(t.amount) AS paid
      FROM a JOIN t ON a.patient_id = t.patient_id AND t.day BETWEEN a.admission_date AND a.discharge_date GROUP BY 1)
SELECT a.admission_id, a.patient_id, a.admission_date, a.discharge_date,
  CASE WHEN a.admission_date IS NOT NULL AND a.discharge_date IS NOT NULL THEN coalesce(p.payments, 0) END AS payments,
  CASE WHEN a.admission_date IS NOT NULL AND a.discharge_date IS NOT NULL THEN coalesce(p.paid, 0) END::DOUBLE AS paid_amount,
  1500.0::DOUBLE * a.length_of_stay AS bed_cost
FROM a LEFT JOIN p USING (admission_id)
"""
