"""Sustained alerts and capacity signals on hand-built series."""

# Monitoring samples and requests built in these tests are made up for the test.

import datetime as dt

import pytest

from carelens.operators import alerts

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _samples(spark, series):
    rows, sid = [], 0
    for instance, metric, points in series:
        for sec, reading in points:
            rows.append((sid, T0 + dt.timedelta(seconds=sec), metric, "svc", instance, reading))
            sid += 1
    return spark.createDataFrame(rows, "sample_id long, event_time timestamp, metric string, service string, "
                                       "instance string, reading double")


def test_runs_gaps_and_durations(spark):
    spill = "spark_shuffle_spill_memory"
    drift = "data_drift_score"
    every15 = lambda a, b, v: [(s, v) for s in range(a, b + 1, 15)]
    series = [
        # 0..600 s above: exactly 10 minutes -> alert
        ("i1", spill, every15(0, 600, 2e9) + [(615, 1.0)]),
        # above for 585 s only -> no alert
        ("i2", spill, every15(0, 585, 2e9)),
        # a 90 s gap breaks the run into two short runs
        ("i3", drift, every15(0, 180, 0.5) + every15(270, 450, 0.5)),
        # NULL and NaN readings break runs; the second run lasts 300 s
        ("i4", drift, [(0, 0.5), (15, None), (30, 0.5), (45, float("nan"))] + every15(60, 360, 0.3)),
    ]
    out = alerts.sustained_alerts(_samples(spark, series)).orderBy("instance").collect()
    assert [(r.alert, r.instance, r.samples) for r in out] == [("HighShuffleSpill", "i1", 41), ("HighDataDrift", "i4", 21)]
    assert out[0].severity == "warning" and out[0].peak_reading == 2e9
    assert (out[1].started_at - out[1].ended_at) == dt.timedelta(seconds=-300)


def test_capacity_signal_labels(spark):
    samples = spark.createDataFrame(
        [(1, T0, "cpu_percent", "a", "a-1", 90.0), (2, T0, "cpu_percent", "b", "b-1", 20.0),
         (3, T0, "cpu_percent", "c", "c-1", 50.0), (4, T0, "cpu_percent", "d", "d-1", None)],
        "sample_id long, event_time timestamp, metric string, service string, instance string, reading double")
    reqs = spark.createDataFrame(
        [(i, T0 + dt.timedelta(seconds=i), s, "h", lat, True, 200, 1)
         for i, (s, lat) in enumerate([("a", 10.0), ("b", 10.0), ("c", 40.0), ("d", 10.0)])],
        "request_id long, event_time timestamp, service string, host string, latency_ms double, ok boolean, "
        "status_code int, n_transactions int")
    got = {r.service: r.action for r in alerts.capacity_signal(samples, reqs).collect()}
    assert got == {"a": "scale_out", "b": "scale_in", "c": "hold"}
