"""The bucketed series helpers against sorting each key in plain Python."""

# Series built in these tests are made up for the test.

import random

import pytest
from pyspark.sql import functions as F

from carelens.operators import series


def _rows(seed=9, n=2500):
    rnd = random.Random(seed)
    return [(i, "hot" if rnd.random() < 0.45 else rnd.choice("abcd"), rnd.randint(0, 5000), rnd.randint(0, 3))
            for i in range(n)]


@pytest.mark.parametrize("width", [1, 37, 100_000])
def test_position_previous_and_running_sum(spark, width):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k string, t long, v int").withColumn(
        "b", F.floor(F.col("t") / F.lit(width)).cast("long"))
    pos = {r.id: r.pos for r in series.position(df, ["k"], ["t", "id"], "b", "pos").collect()}
    prev = {r.id: (r.prev_id, r.prev_t) for r in series.previous(df, ["k"], ["t", "id"], "b", ["id", "t"]).collect()}
    run = {r.id: r.run for r in series.running_sum(df, ["k"], ["t", "id"], "b", "v", "run").collect()}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    for items in by_key.values():
        items.sort(key=lambda r: (r[2], r[0]))
        total = 0
        for i, (rid, _, t, v) in enumerate(items):
            total += v
            assert pos[rid] == i
            assert prev[rid] == ((None, None) if i == 0 else (items[i - 1][0], items[i - 1][2]))
            assert run[rid] == total
