"""Streaming jobs equal their batch counterparts, also across a restart."""

import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelens import schemas
from carelens.operators import feed
from carelens.operators.activity import distinct_transactions
from carelens.sources.tables import read_table
from carelens.streaming import feed_ingest, scoring, service_metrics
from carelens.streaming.runner import drain
from carelens.streaming.sources import FEED_SCHEMA, table_stream
from tests.helpers import assert_same_rows, rows


def _split_table(src, dst_dir, name, parts):
    """Write a table as ``parts`` files of a folder, returning the file paths in order."""
    table = pq.read_table(src)
    os.makedirs(f"{dst_dir}/staging", exist_ok=True)
    paths = []
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        p = f"{dst_dir}/staging/part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    os.makedirs(f"{dst_dir}/{name}.parquet", exist_ok=True)
    return paths


def _release(paths, dst_dir, name):
    for p in paths:
        os.link(p, f"{dst_dir}/{name}.parquet/{os.path.basename(p)}")


def test_feed_ingest_restart_equals_batch(spark, sf01, scratch_dir):
    src_dir = f"{scratch_dir}/src"
    paths = _split_table(f"{sf01}/patient_feed.parquet", src_dir, "patient_feed", 3)
    out = f"{scratch_dir}/out"
    topic = schemas.VITALS_TOPIC
    for batch in (paths[:1], paths[1:]):
        _release(batch, src_dir, "patient_feed")
        msgs = table_stream(spark, src_dir, "patient_feed", FEED_SCHEMA)
        drain(*feed_ingest.start_ingest(msgs, topic, f"{out}/events", f"{out}/quarantine", f"{out}/ckpt"))
    got = spark.read.parquet(f"{out}/events")
    batch_msgs = read_table(spark, sf01, "patient_feed")
    expected = feed.distinct_events(feed.typed_events(batch_msgs, topic))
    assert_same_rows(rows(got), rows(expected))
    q = spark.read.parquet(f"{out}/quarantine")
    assert_same_rows(rows(q), rows(feed.quarantine(feed.topic_rows(batch_msgs, topic))))


def test_stream_scoring_equals_batch(spark, sf01, scratch_dir):
    src_dir = f"{scratch_dir}/src"
    paths = _split_table(f"{sf01}/transactions.parquet", src_dir, "transactions", 2)
    out = f"{scratch_dir}/out"
    accounts = read_table(spark, sf01, "accounts")
    for batch in (paths[:1], paths[1:]):
        _release(batch, src_dir, "transactions")
        tx = table_stream(spark, src_dir, "transactions")
        drain(scoring.start_scoring(tx, accounts, f"{out}/scored", f"{out}/ckpt"))
    got = spark.read.parquet(f"{out}/scored")
    batch = read_table(spark, sf01, "transactions")
    assert got.count() == distinct_transactions(batch).count()
    assert_same_rows(rows(got), rows(scoring.scored_stream(batch, accounts)))


def test_stream_scoring_keeps_transactions_that_arrive_out_of_order(spark, sf01, scratch_dir):
    src_dir, out = f"{scratch_dir}/src", f"{scratch_dir}/out"
    batch = read_table(spark, sf01, "transactions")
    mixed = f"{scratch_dir}/mixed.parquet"
    batch.repartition(2, "transaction_id").write.parquet(mixed)
    for part in sorted(glob.glob(f"{mixed}/part-*")):
        os.makedirs(f"{src_dir}/transactions.parquet", exist_ok=True)
        shutil.copy(part, f"{src_dir}/transactions.parquet")
        tx = table_stream(spark, src_dir, "transactions", batch.schema)
        drain(scoring.start_scoring(tx, read_table(spark, sf01, "accounts"), f"{out}/scored", f"{out}/ckpt"))
    assert spark.read.parquet(f"{out}/scored").count() == distinct_transactions(batch).count()


@pytest.mark.parametrize("parts", [1, 3])
def test_service_metrics_within_tolerance(spark, sf01, scratch_dir, parts):
    out = f"{scratch_dir}/out"
    if parts == 1:
        drain(service_metrics.start_metrics(table_stream(spark, sf01, "requests"), f"{out}/updates", f"{out}/ckpt"))
    else:
        src_dir = f"{scratch_dir}/src"
        paths = _split_table(f"{sf01}/requests.parquet", src_dir, "requests", parts)
        for p in paths:  # stop and restart from the checkpoint after every file
            _release([p], src_dir, "requests")
            drain(service_metrics.start_metrics(table_stream(spark, src_dir, "requests"),
                                                f"{out}/updates", f"{out}/ckpt"))
    got = {(r.service, r.window_start): r for r in
           service_metrics.current_metrics(spark.read.parquet(f"{out}/updates")).collect()}
    batch = read_table(spark, sf01, "requests").dropDuplicates(["request_id"])
    exact = batch.groupBy("service", F.window("event_time", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("ok")).alias("failed"),
        F.avg("latency_ms").alias("avg"), F.percentile("latency_ms", 0.95).alias("p95"))
    exact_rows = exact.collect()
    missing = [r for r in exact_rows if (r.service, r.window_start) not in got]
    # one pass sees every line before the watermark moves; after restarts only windows made
    # up of lines behind the watermark may be absent, and they are rare
    assert not missing if parts == 1 else len(missing) <= 0.03 * len(exact_rows)
    for r in exact_rows:
        g = got.get((r.service, r.window_start))
        if g is None:
            continue
        assert 0.97 * r.requests <= g.requests <= r.requests
        assert g.failed <= r.failed
        assert g.availability_pct == pytest.approx(100 * (r.requests - r.failed) / r.requests, abs=0.5)
        if r.avg is not None:
            assert g.avg_latency_ms == pytest.approx(r.avg, rel=0.03)


def test_live_feed_publishes_valid_messages(spark, scratch_dir):
    import time
    from carelens.streaming.publisher import start_patient_feed
    q = start_patient_feed(spark, 20, f"{scratch_dir}/ckpt", folder=f"{scratch_dir}/feed")
    try:
        deadline = time.time() + 60
        while time.time() < deadline and not (q.recentProgress and any(p["numInputRows"] for p in q.recentProgress)):
            time.sleep(1)
        q.processAllAvailable()
    finally:
        q.stop()
    msgs = spark.read.text(f"{scratch_dir}/feed")
    assert msgs.count() > 0 and {r.topic for r in msgs.select("topic").distinct().collect()} <= {
        "hospital_admissions", "patient_vitals", "lab_results"}
    full = msgs.select("topic", F.lit(0).alias("kafka_partition"), F.monotonically_increasing_id().alias("kafka_offset"),
                       F.current_timestamp().alias("kafka_ts"), "value")
    assert feed.quarantine(full).count() == 0


def test_late_line_behind_the_watermark_is_dropped(spark, scratch_dir):
    """Lines more than 10 minutes of event time behind the newest one seen may be left
    out; lines within that delay are counted. The lines are made up for the test."""
    import datetime as dt
    utc = dt.timezone.utc
    src = f"{scratch_dir}/src/requests.parquet"
    os.makedirs(src)
    schema = ("request_id long, event_time timestamp, service string, host string, latency_ms double, "
              "ok boolean, status_code int, n_transactions int")

    def line(i, h, m):
        return (i, dt.datetime(2026, 1, 1, h, m, tzinfo=utc), "svc", "h", 10.0, True, 200, 1)

    first = [line(1, 10, 0), line(2, 10, 30), line(3, 11, 30)]
    second = [line(4, 10, 5), line(5, 11, 25), line(6, 11, 40)]  # 4 is late, 5 is within the delay
    out = f"{scratch_dir}/out"
    for i, batch in enumerate([first, second]):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(f"{scratch_dir}/stage{i}")
        part = [f for f in os.listdir(f"{scratch_dir}/stage{i}") if f.endswith(".parquet")][0]
        os.link(f"{scratch_dir}/stage{i}/{part}", f"{src}/part-{i}.parquet")
        drain(service_metrics.start_metrics(table_stream(spark, f"{scratch_dir}/src", "requests"),
                                            f"{out}/updates", f"{out}/ckpt"))
    got = {r.window_start.astimezone(utc).hour: r.requests
           for r in service_metrics.current_metrics(spark.read.parquet(f"{out}/updates")).collect()}
    assert got == {10: 2, 11: 3}


def test_feed_ingest_with_copy_horizon(spark, sf01, scratch_dir):
    out = f"{scratch_dir}/out"
    msgs = table_stream(spark, sf01, "patient_feed", FEED_SCHEMA)
    drain(*feed_ingest.start_ingest(msgs, schemas.LABS_TOPIC, f"{out}/events", f"{out}/quarantine", f"{out}/ckpt",
                                    copy_horizon="7 days"))
    expected = feed.distinct_events(feed.typed_events(read_table(spark, sf01, "patient_feed"), schemas.LABS_TOPIC))
    assert_same_rows(rows(spark.read.parquet(f"{out}/events")), rows(expected))
