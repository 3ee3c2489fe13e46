"""Fraud rule scoring: hand-worked scores, boundaries and invariants."""

# Transactions and admissions built in these tests are made up for the test.

import pytest
from pyspark.sql import functions as F

from carelens.operators import fraud


def _inputs(spark, rows):
    return spark.createDataFrame(rows, "transaction_id long, amount double, avg_transaction double, "
                                       "transactions_last_hour int, location_mismatch boolean, "
                                       "unusual_time boolean, risk_category string")


def test_hand_worked_scores(spark):
    rows = [(1, 3000.0, 999.0, 9, True, True, "HIGH"), (2, 3000.0, 999.0, 9, True, True, "MEDIUM"),
            (3, 3000.0, 999.0, 9, True, True, "LOW"), (4, 3000.0, 999.0, 9, False, False, "MEDIUM"),
            (5, 1000.0, 999.0, 8, False, False, "LOW"), (6, 1000.0, 999.0, 8, False, False, "UNKNOWN")]
    out = fraud.score(_inputs(spark, rows)).orderBy("transaction_id").collect()
    assert [r.risk_score for r in out] == pytest.approx([1.0, 1.0, 0.5, 0.7, 0.025, 0.05])
    assert [r.is_fraud for r in out] == [True, True, False, False, False, False]


def test_exactly_point_seven_is_not_fraud(spark):
    out = fraud.score(_inputs(spark, [(1, 3000.0, 999.0, 9, False, False, "MEDIUM")])).first()
    assert out.risk_score == 0.7 and out.is_fraud is False


def test_negative_amount_lowers_score(spark):
    out = fraud.score(_inputs(spark, [(1, -500.0, 100.0, 0, False, False, "MEDIUM")])).first()
    assert out.risk_score == 0.0


def test_admission_features(spark):
    df = spark.createDataFrame(
        [(1, 1001, 5, 30.0, 200, 71, "120/80"), (2, 100, 24, 20.0, 150, 20, "150/90"),
         (3, 4, None, None, None, None, None), (4, 19, 9, 25.0, 180, 30, None)],
        "admission_id long, patient_id long, length_of_stay int, bmi double, cholesterol int, age int, "
        "blood_pressure string")
    out = fraud.admission_features(df).orderBy("transaction_id").collect()
    assert out[0].transaction_amount == 7503.0
    assert [r.transactions_last_hour for r in out] == [15, 15, 15, 8]
    assert [r.location_mismatch for r in out] == [False, True, False, False]
    assert [r.unusual_time for r in out] == [True, True, None, False]
    assert [r.risk_category for r in out] == ["LOW", "HIGH", "LOW", "MEDIUM"]
    assert [r.is_high_risk_patient for r in out] == [True, True, None, None]


def test_scores_bounded_and_low_never_flagged(spark, sf01):
    from carelens.sources.tables import read_table
    scored = fraud.score_admissions(read_table(spark, sf01, "admissions"))
    agg = scored.agg(F.min("risk_score"), F.max("risk_score"),
                     F.count_if((F.col("risk_category") == "LOW") & F.col("is_fraud"))).first()
    assert 0.0 <= agg[0] and agg[1] <= 1.0 and agg[2] == 0


def test_fraud_by_category_always_three_rows(spark):
    empty = spark.createDataFrame([], "transaction_id long, risk_category string, risk_score double, "
                                      "is_fraud boolean")
    out = fraud.fraud_by_category(empty).collect()
    assert [(r.risk_category, r.transactions, r.fraud_rate_pct) for r in out] == \
        [("HIGH", 0, 0.0), ("MEDIUM", 0, 0.0), ("LOW", 0, 0.0)]
    s = fraud.fraud_summary(empty).first()
    assert (s.total_transactions, s.fraud_rate_pct, s.avg_risk_score) == (0, 0.0, 0.0)


def test_detection_quality_zero_denominators(spark):
    df = spark.createDataFrame([(False, False), (False, True)], "is_fraud boolean, is_fraud_actual boolean")
    q = fraud.detection_quality(df).first()
    assert (q.tp, q.fp, q.fn, q.tn, q.precision_pct, q.fp_share_pct, q.fpr_pct) == (0, 0, 1, 1, 0.0, 0.0, 0.0)


def _rule(amount, avg, count, loc, unusual, category):
    """The weighted rule written out directly, term by term in the same order."""
    raw = ((1.0 if amount > avg * 2.5 else 0.0) * 0.35 + (1.0 if count > 8 else 0.0) * 0.25
           + (1.0 if loc else 0.0) * 0.20 + (1.0 if unusual else 0.0) * 0.10
           + min(amount / (avg + 1.0), 2.0) / 2.0 * 0.10) * {"HIGH": 1.5, "MEDIUM": 1.0, "LOW": 0.5}.get(category, 1.0)
    return min(max(raw, 0.0), 1.0)


def test_score_matches_the_rule_on_random_inputs(spark):
    import random
    rnd = random.Random(17)
    rows = []
    for i in range(3000):
        avg = rnd.choice([0.0, 1.0, 999.0, 10000.0, rnd.uniform(1, 5000)])
        amount = rnd.choice([0.0, -250.0, avg * 2.5, avg * 2.5 + 0.01, rnd.uniform(-100, 40000), 1e12])
        rows.append((i, amount, avg, rnd.choice([0, 8, 9, 15]), rnd.random() < 0.5, rnd.random() < 0.5,
                     rnd.choice(["HIGH", "MEDIUM", "LOW", "low", "CRITICAL"])))
    got = {r.transaction_id: (r.risk_score, r.is_fraud) for r in fraud.score(_inputs(spark, rows)).collect()}
    for r in rows:
        exp = _rule(*r[1:])
        assert got[r[0]][0] == exp and got[r[0]][1] == (exp > 0.7), r


def test_threshold_sweep_counts_scores_above_each_threshold(spark):
    scores = [(0.0, False), (0.05, True), (0.7, True), (0.7000001, False), (1.0, True), (0.30000000000000004, False)]
    df = spark.createDataFrame(scores, "risk_score double, is_fraud_actual boolean")
    got = {str(r.threshold): (r.flagged, r.tp, r.fp, round(r.recall_pct, 2)) for r in fraud.threshold_sweep(df).collect()}
    assert len(got) == 21 and got["0.00"] == (5, 3, 2, 100.0) and got["0.05"] == (4, 2, 2, 66.67)
    assert got["0.30"] == (3, 2, 1, 66.67) and got["0.70"] == (2, 1, 1, 33.33) and got["1.00"] == (0, 0, 0, 0.0)


def test_spread_accounts_split_a_busy_one(spark):
    # Account 1 has most transactions, account 9 is unknown and some have none; all made up for the test.
    tx = spark.range(4000).select(
        F.col("id").alias("transaction_id"), F.expr("case when id % 4 < 2 then 1 when id % 4 = 2 then null else 9 - id % 3 end")
        .cast("long").alias("account_id"), F.expr("timestamp'2026-01-01 12:00:00'").alias("event_time"),
        F.lit(5.0).alias("amount"), F.lit(1).alias("transactions_last_hour"), F.lit("eu").alias("ip_region"),
        F.lit(False).alias("is_fraud_actual"), F.lit("food").alias("merchant_category"))
    accounts = spark.createDataFrame([(1, 10.0, "HIGH", "us"), (8, 20.0, "LOW", "eu")],
                                     "account_id long, avg_transaction_amount double, risk_level string, home_region string")
    assert fraud.busy_accounts(tx) == [1, 7, 8, 9] and fraud.busy_accounts(tx, 0.3) == [1]
    assert fraud.busy_accounts(tx.limit(0)) == []
    plain, spread = fraud.account_scoring_input(tx, accounts), fraud.account_scoring_input(tx, accounts, busy=[1])
    assert spread.count() == 4000 and spread.exceptAll(plain).isEmpty()
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:  # as in a stream whose accounts are too many to send to every task
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        for df, account, least, most in ((plain, 1, 1, 1), (spread, 1, 3, 16), (spread, 8, 1, 1)):
            tasks = df.where(F.col("account_id") == account).select(F.spark_partition_id()).distinct().count()
            assert least <= tasks <= most
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
