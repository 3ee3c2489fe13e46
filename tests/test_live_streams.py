"""Live alerts, velocity and detection quality: the same as worked out afterwards, in any batches."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from carelens.operators.alerts import sustained_alerts
from carelens.plans import stream_reports
from carelens.sources.tables import read_table
from carelens.streaming import alerts, decisions, velocity
from carelens.streaming.runner import drain
from carelens.streaming.sources import table_stream
from tests.helpers import assert_same_rows, duck, rows

START = dt.datetime(2026, 1, 5, 10, tzinfo=dt.timezone.utc)
SAMPLES = "sample_id long, event_time timestamp, metric string, service string, instance string, reading double"


@pytest.mark.parametrize("query, sql", [
    (stream_reports.live_alerts, stream_reports.LIVE_ALERTS_SQL),
    (stream_reports.live_velocity_scoring, stream_reports.LIVE_VELOCITY_SCORING_SQL),
    (stream_reports.live_detection_quality, stream_reports.LIVE_DETECTION_QUALITY_SQL)])
def test_live_reports_equal_their_sql(spark, data_dir, query, sql):
    sizes = ["odd", "sf0.1"] if query is stream_reports.live_alerts else ["sf0.01", "odd"]
    for size in sizes:
        found, (names, expected) = query(spark, f"{data_dir}/{size}"), duck(sql, f"{data_dir}/{size}")
        assert found.columns == names
        assert_same_rows(rows(found), expected)


def _samples(spark, instance, points, first_id=0, metric="data_drift_score"):
    data = [(first_id + k, START + dt.timedelta(seconds=s), metric, "batch-etl", instance, r) for k, (s, r) in enumerate(points)]
    return spark.createDataFrame(data, SAMPLES)


def test_an_alert_is_sent_as_soon_as_its_duration_is_full(spark, scratch_dir):
    # Made-up readings every 40 seconds for 20 minutes, in four batches with a restart between them.
    points = [(s, 0.3) for s in range(0, 1201, 40)]
    out, sent = f"{scratch_dir}/out", []
    for k, part in enumerate((points[:7], points[7:9], points[9:20], points[20:])):
        _samples(spark, "i-1", part, 100 * k).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/metric_samples.parquet")
        drain(alerts.start_alerts(table_stream(spark, scratch_dir, "metric_samples"), f"{out}/alerts", f"{out}/checkpoint"))
        sent.append(spark.read.schema("alert string, severity string, service string, instance string, started_at timestamp, "
                                      "fired_at timestamp, reading double").parquet(f"{out}/alerts"))
        sent[-1] = rows(sent[-1])
    alert = ("HighDataDrift", "critical", "batch-etl", "i-1", START.replace(tzinfo=None), START.replace(tzinfo=None) + dt.timedelta(seconds=320), 0.3)
    assert sent == [[], [alert], [alert], [alert]]


def test_alerts_in_batches_equal_the_report_afterwards(spark, scratch_dir):
    # Made-up series that go up and down, with gaps; some samples come a batch late.
    draw, frames = random.Random(8), [[] for _ in range(5)]
    for instance in range(12):
        at = high = 0
        for k in range(900):
            at += draw.choice([15, 15, 15, 30, 58, 90] if draw.random() < 0.1 else [15])
            high = 1 - high if draw.random() < 0.03 else high
            reading = None if draw.random() < 0.002 else 0.5 if high else 0.1
            batch = min(4, at // 3000)
            late = at % 3000 > 2900 and batch < 4 and not high
            frames[batch + late].append((instance * 1000 + k, START + dt.timedelta(seconds=at), "data_drift_score", "s", f"i-{instance}", reading))
    draw.shuffle(frames[2])
    out = f"{scratch_dir}/out"
    for frame in frames:
        spark.createDataFrame(frame, SAMPLES).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/metric_samples.parquet")
        drain(alerts.start_alerts(table_stream(spark, scratch_dir, "metric_samples"), f"{out}/alerts", f"{out}/checkpoint"))
    expected = sustained_alerts(read_table(spark, scratch_dir, "metric_samples"))
    found = spark.read.parquet(f"{out}/alerts")
    keys = ["alert", "severity", "instance", "started_at"]
    assert expected.count() > 10
    assert_same_rows(rows(found.select(keys)), rows(expected.select(keys)))


def test_velocity_in_batches_equals_one_run(spark, sf01, scratch_dir):
    table, accounts = read_table(spark, sf01, "transactions").where("event_time < '2026-01-20'"), read_table(spark, sf01, "accounts")
    cuts = ["2026-01-01", "2026-01-06 10:20:30", "2026-01-13 17:00:00", "2027-01-01"]
    out = f"{scratch_dir}/out"
    for low, high in zip(cuts, cuts[1:]):
        part = table.where((F.col("ingest_time") >= low) & (F.col("ingest_time") < high))
        part.coalesce(2).write.mode("append").parquet(f"{scratch_dir}/transactions.parquet")
        drain(velocity.start_scoring(table_stream(spark, scratch_dir, "transactions"), accounts, f"{out}/scored", f"{out}/checkpoint"))
    accounts.write.parquet(f"{scratch_dir}/accounts.parquet")
    assert_same_rows(rows(spark.read.parquet(f"{out}/scored")), rows(stream_reports.live_velocity_scoring(spark, scratch_dir)))


def test_velocity_deals_a_long_backlog_to_more_shards(spark, sf001, monkeypatch):
    assert 10**8 / velocity.shards_for(10**8) <= velocity.SHARD_PAYMENTS and velocity.shards_for(0) == velocity.SHARDS
    expected = rows(stream_reports.live_velocity_scoring(spark, sf001))
    monkeypatch.setattr(velocity, "SHARD_PAYMENTS", 10)
    assert_same_rows(rows(stream_reports.live_velocity_scoring(spark, sf001)), expected)


def test_velocity_counts_what_has_arrived(spark, scratch_dir):
    # Made-up payments of one account: event and arrival in minutes after ten o'clock.
    times = [(0, 1), (30, 50), (40, 41), (45, 200)]
    data = [(f"T{k}", 5, START + dt.timedelta(minutes=e), START + dt.timedelta(minutes=i), 10.0, "north") for k, (e, i) in enumerate(times)]
    data += [("T9", None, data[0][2], data[0][3], None, None), data[1]]
    spark.createDataFrame(data, "transaction_id string, account_id long, event_time timestamp, ingest_time timestamp, amount double, "
                                "ip_region string").write.parquet(f"{scratch_dir}/transactions.parquet")
    accounts = "account_id long, avg_transaction_amount double, risk_level string, home_region string"
    spark.createDataFrame([], accounts).write.parquet(f"{scratch_dir}/accounts.parquet")
    found = stream_reports.live_velocity_scoring(spark, scratch_dir).collect()
    assert {r.transaction_id: (r.transactions_last_hour, r.late) for r in found} == {
        "T0": (0, False), "T1": (1, False), "T2": (1, False), "T3": (0, True), "T9": (0, False)}


def test_calls_belong_to_payments_whichever_comes_first(spark, scratch_dir):
    # Made-up payments and calls; minutes after ten o'clock. The last ones move both streams on.
    def tx(name, minute):
        return name, START + dt.timedelta(minutes=minute)

    def call(number, name, minute, ok=True):
        return number, name, START + dt.timedelta(minutes=minute), ok

    payments = [[tx("A", 0), tx("B", 1)], [tx("C", 2), tx("A", 0)], [tx("D", 600)], [tx("E", 1200)]]
    calls = [[call(1, "A", 1), call(2, "C", 3), call(3, "X", 4)], [call(2, "C", 3), call(4, "B", 20), call(5, "A", 2, False)],
             [call(6, "D", 600)], [call(7, "E", 1201)]]
    for paid, called in zip(payments, calls):
        spark.createDataFrame(paid, "transaction_id string, ingest_time timestamp").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/transactions.parquet")
        spark.createDataFrame(called, "call_id long, transaction_id string, called_at timestamp, ok boolean").coalesce(1).write.mode("append").parquet(
            f"{scratch_dir}/scoring_calls.parquet")
        judged = decisions.judged_calls(table_stream(spark, scratch_dir, "scoring_calls"), table_stream(spark, scratch_dir, "transactions"))
        drain(judged.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/checkpoint").trigger(availableNow=True)
              .start(f"{scratch_dir}/calls"))
    found = spark.read.parquet(f"{scratch_dir}/calls").collect()
    assert sorted((r.call_id, r.stray) for r in found) == [(1, False), (2, False), (3, True), (4, True), (5, False), (6, False), (7, False)]


def test_a_backlog_of_calls_leaves_little_behind(spark, scratch_dir):
    # Made-up payments of 40 hours, one a minute; every second one has its call half a minute later.
    minutes = spark.range(2400).select(F.concat(F.lit("T"), "id").alias("transaction_id"), "id",
                                       (F.lit(START) + F.make_dt_interval(mins=F.col("id").cast("int"))).alias("ingest_time"))
    minutes.drop("id").write.parquet(f"{scratch_dir}/transactions.parquet")
    called = F.when(F.col("id") % 2 == 0, F.col("transaction_id")).otherwise("unknown")
    minutes.select(F.col("id").alias("call_id"), called.alias("transaction_id"), F.lit(True).alias("ok"),
                   (F.col("ingest_time") + F.expr("INTERVAL 30 SECONDS")).alias("called_at")).write.parquet(f"{scratch_dir}/scoring_calls.parquet")
    judged = decisions.judged_calls(table_stream(spark, scratch_dir, "scoring_calls"), table_stream(spark, scratch_dir, "transactions"), shards=4)
    query = (judged.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/checkpoint").trigger(availableNow=True)
             .start(f"{scratch_dir}/calls"))
    drain(query)
    # The whole backlog is one batch, after which each shard has one entry and no row one of its own.
    assert sum(operator["numRowsTotal"] for operator in query.recentProgress[0]["stateOperators"]) <= 4
    found = spark.read.parquet(f"{scratch_dir}/calls")
    assert found.where("not stray").count() == 1200 and found.where("stray").count() >= 1200 - 31
    assert found.count() == found.select("call_id").distinct().count()
