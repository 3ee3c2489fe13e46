"""Per-account velocity and gaps against brute force, with one hot account."""

# Transactions built in these tests are made up for the test.

import datetime as dt
import random

from carelens.operators import activity

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _transactions(n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        acc = 1 if rnd.random() < 0.4 else rnd.choice([2, 3, 4, None])
        # clustered times with exact ties and events exactly one hour apart
        t = T0 + dt.timedelta(seconds=rnd.choice([rnd.uniform(0, 20000), 3600.0, 7200.0, 5000.5]))
        rows.append((f"TXN_{i:012d}", t, acc))
    rows += rows[:50]  # repeated rows are one transaction
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, "transaction_id string, event_time timestamp, account_id long")


def test_last_hour_matches_brute_force(spark):
    rows = _transactions()
    distinct = {r[0]: r for r in rows}.values()
    got = {r.transaction_id: r.transactions_last_hour
           for r in activity.with_last_hour(_df(spark, rows), bucket_us=60_000_000).collect()}
    hour = dt.timedelta(hours=1)
    for tid, t, acc in distinct:
        exp = 0 if acc is None else sum(1 for o, t2, a2 in distinct
                                        if a2 == acc and o != tid and t - hour <= t2 < t)
        assert got[tid] == exp, tid


def test_last_hour_bucket_width_does_not_matter(spark):
    df = _df(spark, _transactions(800, seed=5))
    a = sorted(activity.with_last_hour(df, bucket_us=7_000_000).select("transaction_id", "transactions_last_hour").collect())
    b = sorted(activity.with_last_hour(df, bucket_us=86_400_000_000).select("transaction_id", "transactions_last_hour").collect())
    assert a == b


def test_last_hour_keeps_every_column_and_rows_without_account_or_time(spark):
    rows = [("a", T0, 1, "x"), ("b", T0 + dt.timedelta(minutes=5), 1, None), ("c", None, 1, "y"), ("d", T0, None, "z"), ("e", T0, None, "z"),
            ("a", T0, 1, "x"), (None, T0 + dt.timedelta(minutes=65), 1, "w")]
    df = spark.createDataFrame(rows, "transaction_id string, event_time timestamp, account_id long, note string")
    got = activity.with_last_hour(df)
    assert got.columns == [*df.columns, "transactions_last_hour"]
    assert {(r.transaction_id, r.account_id, r.note, r.transactions_last_hour) for r in got.collect()} == {
        ("a", 1, "x", 0), ("b", 1, None, 1), ("c", 1, "y", 0), ("d", None, "z", 0), ("e", None, "z", 0), (None, 1, "w", 1)}
    assert got.count() == 6


def test_time_since_last_matches_brute_force(spark):
    rows = _transactions(1500, seed=11)
    distinct = list({r[0]: r for r in rows}.values())
    got = {r.transaction_id: r.seconds_since_last
           for r in activity.time_since_last(_df(spark, rows), bucket_us=30_000_000).collect()}
    assert len(got) == len(distinct)
    by_acc = {}
    for tid, t, acc in distinct:
        by_acc.setdefault(acc, []).append((t, tid))
    for acc, items in by_acc.items():
        items.sort()
        for i, (t, tid) in enumerate(items):
            exp = None if acc is None or i == 0 else (t - items[i - 1][0]).total_seconds()
            assert got[tid] == exp or abs(got[tid] - exp) < 1e-6, tid


def test_velocity_profile_of_known_counts(spark):
    counts = [(1, k) for k in range(100)] + [(2, 0), (None, 50)]
    df = spark.createDataFrame(counts, "account_id long, transactions_last_hour long")
    got = sorted(tuple(r) for r in activity.velocity_profile(df).collect())
    assert got == [(1, 100, 50, 99, 99, 91), (2, 1, 0, 0, 0, 0)]


def test_velocity_profile_counts_transactions_without_a_count(spark):
    df = spark.createDataFrame([(1, None), (1, 9), (1, 9), (2, 3)], "account_id long, transactions_last_hour long")
    got = sorted(tuple(r) for r in activity.velocity_profile(df).collect())
    assert got == [(1, 3, 9, 9, 9, 2), (2, 1, 3, 3, 3, 0)]
