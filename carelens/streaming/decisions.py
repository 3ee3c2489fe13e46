"""Fraud detection quality while payments and scoring calls arrive.

Two streaming queries write what has happened: every payment once with its score, and every
scoring call once with the payment it decided on. A call without a payment is a stray one; it is
written, to a folder of its own, when its payment can't arrive any more. The quality of each day
is worked out from both tables whenever it is asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from carelens.functions.common import epoch_micros, pct, utc_date
from carelens.streaming.runner import append_to_parquet
from carelens.streaming.scoring import scored_stream
from carelens.streaming.velocity import SHARDS

#: A payment's calls come so soon after its arrival.
DECISION_TIME = "10 minutes"
#: Rows of either stream may be so much older than the newest one before them.
DISORDER = "1 hour"

PAYMENTS = "transaction_id string, ingest_time timestamp, is_fraud boolean, is_fraud_actual boolean"
CALLS = "call_id long, transaction_id string, called_at timestamp, ok boolean, stray boolean"

# Payments and calls share the columns of a shard; ``given`` marks calls that were already judged.
_KEPT = {"transaction_id": "object", "call_id": "object", "time": "int64", "ok": "bool", "is_call": "bool", "given": "bool"}
_STATE = ("newest_call long, newest_payment long, transaction_ids array<string>, call_ids array<string>, times array<long>, "
          "oks array<boolean>, are_calls array<boolean>, given array<boolean>")
_JUDGED = "call_id string, transaction_id string, time long, ok boolean, stray boolean"


def _micros(duration: str) -> int:
    return pd.Timedelta(duration) // pd.Timedelta("1us")


def _judge(frames: Iterator[pd.DataFrame], state: GroupState, disorder: int) -> pd.DataFrame:
    """The calls of a shard that can be judged now. What may still meet later rows stays in the state."""
    newest_call, newest_payment, *kept = state.get if state.exists else (0, 0, *[[] for _ in _KEPT])
    before = pd.DataFrame(dict(zip(_KEPT, kept))).astype(_KEPT)
    rows = pd.concat([before, *[frame[list(_KEPT)].astype(_KEPT) for frame in frames]], ignore_index=True)
    calls = rows[rows["is_call"]].drop_duplicates("call_id")
    payments = rows[~rows["is_call"]].drop_duplicates("transaction_id")
    newest_call = max([newest_call, *calls["time"].nlargest(1)])
    newest_payment = max([newest_payment, *payments["time"].nlargest(1)])
    # No row of either stream up to this time comes any more. Watermarks are in whole milliseconds.
    past = max(state.getCurrentWatermarkMs() * 1000, min(newest_call, newest_payment) // 1000 * 1000 - disorder)

    waited = calls["time"] - calls["transaction_id"].map(payments.set_index("transaction_id")["time"])
    paid = waited.between(0, _micros(DECISION_TIME))
    now = ~calls["given"] & (paid | (calls["time"] <= past))
    judged = calls[now].assign(stray=~paid[now])

    calls = calls.assign(given=calls["given"] | now)
    rows = pd.concat([calls, payments])
    rows = rows[rows["time"] > past - max(disorder, _micros(DECISION_TIME))]
    if rows.empty:
        state.remove()
    else:
        state.update((newest_call, newest_payment, *[rows[c].tolist() for c in _KEPT]))
        waiting = calls.loc[~calls["given"], "time"]
        due = waiting.min() if len(waiting) else rows["time"].max() + max(disorder, _micros(DECISION_TIME))
        state.setTimeoutTimestamp(int(due) // 1000 + 1)
    return judged[["call_id", "transaction_id", "time", "ok", "stray"]]


def judged_calls(calls: DataFrame, transactions: DataFrame, disorder: str = DISORDER, shards: int = SHARDS) -> DataFrame:
    """Each scoring call once, with ``stray`` telling whether it belongs to no transaction.

    A call belongs to the transaction of its id that arrived at most ten minutes before it. Calls
    that do are given at once, stray ones when both streams are past that time. So the result is the
    same whichever stream is ahead, and the state holds about two hours of both. Both are dealt by
    transaction to ``shards``, whose rows are compared together; a checkpoint must keep their number.
    """
    sent = calls.withWatermark("called_at", disorder).select(
        F.col("called_at").alias("at"), "transaction_id", F.coalesce(F.col("call_id").cast("string"), F.lit("")).alias("call_id"),
        F.coalesce("ok", F.lit(False)).alias("ok"), F.lit(True).alias("is_call"))
    paid = transactions.withWatermark("ingest_time", disorder).select(
        F.col("ingest_time").alias("at"), "transaction_id", F.lit("").alias("call_id"), F.lit(False).alias("ok"), F.lit(False).alias("is_call"))
    both = sent.union(paid.where(F.col("transaction_id").isNotNull())).where(F.col("at").isNotNull())
    late = _micros(disorder)

    def judge(shard: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        yield _judge(frames, state, late)

    found = (both.withColumns({"time": epoch_micros("at"), "given": F.lit(False), "shard": F.pmod(F.xxhash64("transaction_id"), F.lit(shards))})
             .groupBy("shard").applyInPandasWithState(judge, _JUDGED, _STATE, "append", GroupStateTimeout.EventTimeTimeout))
    return found.select(F.col("call_id").try_cast("long").alias("call_id"), "transaction_id", F.timestamp_micros("time").alias("called_at"), "ok", "stray")


def start_quality(transactions: DataFrame, calls: DataFrame, accounts: DataFrame, output_path: str, checkpoints: str,
                  available_now: bool = True, busy: list[int] | None = None, shards: int = SHARDS) -> list[StreamingQuery]:
    """Append payments to ``<output_path>/payments`` and calls to ``<output_path>/calls``.

    Stray calls are in the latter's folder ``stray=true``. Both queries restart where they stopped.
    ``busy`` accounts are spread as in ``streaming.scoring.scored_stream``, and ``shards`` are those of :func:`judged_calls`.
    """
    payments = scored_stream(transactions, accounts, keep=["ingest_time", "is_fraud_actual"], busy=busy)
    return [append_to_parquet(payments.select("transaction_id", "ingest_time", "is_fraud", "is_fraud_actual"),
                              f"{output_path}/payments", f"{checkpoints}/payments", available_now=available_now),
            append_to_parquet(judged_calls(calls, transactions, shards=shards), f"{output_path}/calls", f"{checkpoints}/calls",
                              available_now=available_now, partition_by=["stray"])]


def daily_quality(payments: DataFrame, calls: DataFrame) -> DataFrame:
    """Detection quality per UTC day of arrival from the two tables.

    A payment without a successful call was never decided and counts as not flagged.
    """
    decided = calls.where(~F.col("stray") & F.col("ok")).select("transaction_id", F.lit(True).alias("decided")).distinct()
    rows = payments.join(decided, "transaction_id", "left").select(
        utc_date("ingest_time").alias("day"), F.coalesce("decided", F.lit(False)).alias("decided"), "is_fraud", "is_fraud_actual")
    flagged, fraud = F.col("decided") & F.col("is_fraud"), F.col("is_fraud_actual")
    counts = rows.groupBy("day").agg(
        F.count("*").alias("transactions"), F.count_if("decided").alias("decided"), F.count_if(flagged & fraud).alias("tp"),
        F.count_if(flagged & ~fraud).alias("fp"), F.count_if(~flagged & fraud).alias("fn"), F.count_if(~flagged & ~fraud).alias("tn"))
    return counts.withColumns({"precision_pct": pct(F.col("tp"), F.col("tp") + F.col("fp")),
                               "fp_share_pct": pct(F.col("fp"), F.col("transactions"))})
