"""Scoring payments as they arrive, with the account's real one-hour count.

The count of a payment needs its account's payments of the last hour, so these are kept as
streaming state. Payments are dealt by account and hour to a number of shards, and
each also enters the following hour, where it can still count. A very busy account
so moves from shard to shard, and a backlog of it is spread over all of them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from carelens.functions.common import epoch_micros
from carelens.operators import fraud
from carelens.operators.activity import HOUR_US
from carelens.operators.series import bucket_of
from carelens.streaming.runner import append_to_parquet

SHARDS = 64
#: A shard's payments of one batch are in memory together, so a shard gets about so many of a backlog at most.
SHARD_PAYMENTS = 50_000

_STATE = "newest long, keys array<long>, times array<long>"
_CARRIED = ["transaction_id", "account_id", "amount", "ip_region"]


def shards_for(backlog: int) -> int:
    """How many shards a stream needs that begins with so many payments. A checkpoint must keep its number."""
    return max(SHARDS, -(-backlog // SHARD_PAYMENTS))


def _count(shard: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The payments of a shard with their counts, in order of arrival.

    A payment that arrives in time is at most an hour old, and counts those of the hour before
    it. So what is two hours older than the newest arrival can be forgotten.
    """
    newest, *kept = state.get if state.exists else (0, [], [])
    seen = defaultdict(list)
    for key, time in zip(*kept):  # sorted by time
        seen[key].append(time)
    rows = pd.concat(list(frames)).sort_values("ingest_us", kind="stable")
    counts = pd.Series(0, index=range(len(rows)))
    together = rows["ingest_us"].ne(rows["ingest_us"].shift(-1)).to_numpy()
    waiting = []
    for k, (key, time, late, scored) in enumerate(zip(rows["key"], rows["event_us"], rows["late"], rows["scored"])):
        if key and not late:
            insort(seen[key], time)
            if scored:
                waiting.append((k, key, time))
        if together[k]:  # all that arrive at the same moment count for each other
            for at, its, t in waiting:
                counts[at] = bisect_left(seen[its], t) - bisect_left(seen[its], t - HOUR_US)
            waiting.clear()
    newest = max(newest, int(rows["ingest_us"].iloc[-1]))
    left = sorted((time, key) for key, times in seen.items() for time in times[bisect_left(times, newest - 2 * HOUR_US):])
    state.update((newest, [key for _, key in left], [time for time, _ in left]))
    rows["transactions_last_hour"] = counts.to_numpy()
    yield rows.loc[rows["scored"], [*_CARRIED, "event_us", "ingest_us", "late", "transactions_last_hour"]]


def counted_stream(transactions: DataFrame, shards: int = SHARDS, copy_horizon: str | None = None) -> DataFrame:
    """Distinct transactions with ``late`` and ``transactions_last_hour`` as known on arrival.

    A transaction is late when it arrives more than an hour after its event. The count covers the account's
    other transactions of the hour before the event that are not late and have arrived by then; it is 0
    for late ones and without an account. Batches must follow each other in order of arrival;
    within a batch any order will do. ``copy_horizon`` bounds the state of copies as in
    ``streaming.scoring.scored_stream``.
    """
    if copy_horizon is None:
        distinct = transactions.dropDuplicates(["transaction_id"])
    else:
        distinct = transactions.withWatermark("ingest_time", copy_horizon).dropDuplicatesWithinWatermark(["transaction_id"])
    rows = distinct.select(*[F.col(c).cast("string").alias(c) for c in _CARRIED], epoch_micros("event_time").alias("event_us"),
                           epoch_micros("ingest_time").alias("ingest_us"))
    rows = rows.withColumn("late", F.col("ingest_us") - F.col("event_us") > HOUR_US)
    counts = F.col("account_id").isNotNull() & ~F.col("late")
    rows = rows.withColumn("hours_on", F.explode(F.when(counts, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    key = F.when(counts, F.xxhash64("account_id", bucket_of(F.col("event_us"), HOUR_US) + F.col("hours_on"))).otherwise(0)
    rows = rows.withColumns({"key": key, "scored": F.col("hours_on") == 0}).drop("hours_on")
    shard = F.pmod(F.when(counts, F.col("key")).otherwise(F.xxhash64("transaction_id")), F.lit(shards))
    schema = (", ".join(f"{c} string" for c in _CARRIED) + ", event_us long, ingest_us long, late boolean, transactions_last_hour long")
    found = (rows.withColumn("shard", shard).groupBy("shard")
             .applyInPandasWithState(_count, schema, _STATE, "append", GroupStateTimeout.NoTimeout))
    types = {"account_id": "long", "amount": "double"}
    return found.select(*[F.col(c).cast(types.get(c, "string")).alias(c) for c in _CARRIED], F.timestamp_micros("event_us").alias("event_time"),
                        F.timestamp_micros("ingest_us").alias("ingest_time"), "late", "transactions_last_hour")


def scored_stream(transactions: DataFrame, accounts: DataFrame, shards: int = SHARDS, copy_horizon: str | None = None,
                  busy: list[int] | None = None) -> DataFrame:
    """One scored row per distinct transaction, bursts of its account included.

    ``busy`` accounts are spread as in ``streaming.scoring.scored_stream``.
    """
    counted = counted_stream(transactions, shards, copy_horizon)
    return fraud.score(fraud.account_scoring_input(counted, accounts, busy, ["ingest_time", "late"])).select(
        "transaction_id", "account_id", "event_time", "ingest_time", "late", "transactions_last_hour", "risk_score", "is_fraud")


def start_scoring(transactions: DataFrame, accounts: DataFrame, output_path: str, checkpoint: str, available_now: bool = True,
                  copy_horizon: str | None = None, busy: list[int] | None = None, shards: int = SHARDS) -> StreamingQuery:
    return append_to_parquet(scored_stream(transactions, accounts, shards, copy_horizon, busy), output_path, checkpoint,
                             available_now=available_now)
