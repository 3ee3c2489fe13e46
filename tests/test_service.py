"""Request-log figures: hand-worked latency cases, rank percentiles and partitioning."""

# Request lines built in these tests are made up for the test.

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelens.operators import checks, service
from carelens.operators.percentiles import rank_percentiles

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _requests(spark, latencies, service_name="svc", ok=None, start=T0, step_s=1.0):
    rows = [(i, start + dt.timedelta(seconds=i * step_s), service_name, "h1", lat,
             True if ok is None else ok[i], 200, 1) for i, lat in enumerate(latencies)]
    return spark.createDataFrame(rows, "request_id long, event_time timestamp, service string, host string, "
                                       "latency_ms double, ok boolean, status_code int, n_transactions int")


TEN = [45.0, 48.0, 52.0, 47.0, 49.0, 51.0, 46.0, 50.0, 48.0, 47.0]


def test_ten_values(spark):
    df = _requests(spark, TEN)
    s = service.latency_stats(df).first()
    p = service.latency_percentiles(df).first()
    assert (s.avg_latency_ms, s.max_latency_ms) == pytest.approx((48.3, 52.0))
    assert (p.p95_latency_ms, p.p99_latency_ms) == (52.0, 52.0)
    c = {r.rule_set: r.passed for r in checks.latency_checks(service.latency_stats(df),
                                                             service.latency_percentiles(df)).collect()}
    assert c == {"percentiles": True, "max": True}


def test_one_to_thousand(spark):
    df = _requests(spark, [float(i) for i in range(1, 1001)])
    p = service.latency_percentiles(df).first()
    assert (p.measured, p.p95_latency_ms, p.p99_latency_ms) == (1000, 951.0, 991.0)
    h = checks.latency_headroom(service.latency_percentiles(df)).first()
    assert (h.margin_ms, h.risk, h.spare_instances) == (50.0 - 991.0, "high", 1)


def test_ties_and_copies(spark):
    df = _requests(spark, [5.0] * 50 + [7.0] * 50)
    df = df.unionByName(df.limit(10))  # repeated log lines are one request
    p = service.latency_percentiles(df).first()
    assert (p.measured, p.p95_latency_ms) == (100, 7.0)


def test_no_latency_gives_zero(spark):
    df = _requests(spark, [None, None])
    p = service.latency_percentiles(df).first()
    s = service.latency_stats(df).first()
    assert (p.measured, p.p95_latency_ms, s.avg_latency_ms, s.max_latency_ms) == (0, 0.0, 0.0, 0.0)


def test_rank_percentiles_against_sorting(spark):
    import random
    rnd = random.Random(7)
    vals = [rnd.choice([rnd.uniform(-5, 5), rnd.lognormvariate(3, 2), 0.0, 12.5]) for _ in range(3000)]
    vals += [float("nan")] * 3
    groups = [rnd.choice("abc") if i % 3 else "hot" for i in range(len(vals))]
    df = spark.createDataFrame(list(zip(groups, vals)), "g string, v double")
    got = {r.g: (r.measured, r.p50, r.p95, r.p99)
           for r in rank_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95, "p99": 0.99}).collect()}
    for g in set(groups):
        xs = sorted([v for gg, v in zip(groups, vals) if gg == g], key=lambda x: (x != x, x))
        n = len(xs)
        exp = tuple(xs[min(int(n * p), n - 1)] for p in (0.5, 0.95, 0.99))
        assert got[g][0] == n
        for a, b in zip(got[g][1:], exp):
            assert (a != a and b != b) or a == b


def test_availability(spark):
    df = spark.range(1_000_000).select(
        F.col("id").alias("request_id"), F.lit(T0).alias("event_time"), F.lit("svc").alias("service"),
        (F.col("id") >= 800).alias("ok"))
    a = service.availability(df).first()
    assert (a.requests, a.failed, a.availability_pct) == (1_000_000, 800, pytest.approx(99.92))


def test_running_throughput_and_latest(spark):
    df = _requests(spark, [1.0] * 1001, step_s=0.5)
    rt = service.running_throughput(df, 200).orderBy("position").collect()
    assert [r.position for r in rt] == [200, 400, 600, 800, 1000]
    assert rt[0].elapsed_s == 100.0 and rt[0].running_rps == 2.0
    latest = service.latest_requests(df.unionByName(df), 10)
    assert sorted(r.request_id for r in latest.collect()) == list(range(991, 1001))


def test_partitioning_does_not_change_percentiles(spark, sf01):
    from carelens.sources.tables import read_table
    reqs = read_table(spark, sf01, "requests")
    a = sorted(service.service_daily_report(reqs.repartition(1)).collect())
    b = sorted(service.service_daily_report(reqs.repartition(13, "latency_ms")).collect())
    assert a == b


def test_approx_percentiles_within_rank_error(spark, sf01):
    from carelens.sources.tables import read_table
    reqs = read_table(spark, sf01, "requests")
    approx = {(r.service, r.day): r for r in service.approx_latency_percentiles(reqs).collect()}
    exact = service.distinct_requests(reqs).where(F.col("latency_ms").isNotNull()).withColumn(
        "day", F.to_date("event_time")).groupBy("service", "day").agg(F.sort_array(F.collect_list("latency_ms")).alias("xs"))
    import math
    for r in exact.collect():
        xs, n = r.xs, len(r.xs)
        a = approx[(r.service, r.day)]
        assert a.measured == n
        for p, v in ((0.5, a.p50_latency_ms), (0.95, a.p95_latency_ms), (0.99, a.p99_latency_ms)):
            k = math.ceil(n * p)
            lo, hi = max(1, k - math.floor(0.01 * n)), min(n, k + math.floor(0.01 * n))
            assert v in xs[lo - 1:hi]


def test_latest_window_for_latency(spark):
    df = _requests(spark, [1000.0] * 50 + [1.0] * 20)
    assert service.latency_stats(df, latest=20).first().max_latency_ms == 1.0
    p = service.latency_percentiles(df, latest=20).first()
    assert (p.measured, p.p99_latency_ms) == (20, 1.0)
    assert service.latency_stats(df).first().max_latency_ms == 1000.0
