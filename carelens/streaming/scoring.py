"""Scoring payment transactions as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelens.functions import scoring as fs
from carelens.operators import fraud
from carelens.streaming.runner import append_to_parquet


def scored_stream(transactions: DataFrame, accounts: DataFrame, copy_horizon: str | None = None,
                  keep: list[str] | None = None, busy: list[int] | None = None) -> DataFrame:
    """One scored row per distinct transaction_id, late events included.

    A stream-static left join attaches the account's profile (the static side is
    re-read per micro-batch, so account updates are picked up). The one-hour count
    is the fixed proxy on account_id, which needs no state.

    By default the state holds every transaction_id for good, so any order of arrival
    gives every transaction, backfills and replays included. With ``copy_horizon`` (for
    example ``"7 days"``) an id is kept that long in arrival time (``ingest_time``), which
    bounds the state; a transaction that arrives further behind the newest one is then
    dropped as late. ``keep`` names further columns of the transactions to pass on, and ``busy``
    accounts with very many transactions (``operators.fraud.busy_accounts`` of past ones),
    which are then spread over several tasks.
    """
    if copy_horizon is None:
        distinct = transactions.dropDuplicates(["transaction_id"])
    else:
        distinct = (transactions.withWatermark("ingest_time", copy_horizon)
                    .dropDuplicatesWithinWatermark(["transaction_id"]))
    with_velocity = distinct.withColumn(
        "transactions_last_hour",
        F.when(F.col("account_id").isNull(), F.lit(3)).otherwise(fs.velocity_proxy("account_id")))
    inputs = fraud.account_scoring_input(with_velocity, accounts, busy, keep)
    return fraud.score(inputs).select(
        "transaction_id", "account_id", "event_time", "amount", "avg_transaction",
        F.col("transactions_last_hour").cast("int").alias("transactions_last_hour"),
        "location_mismatch", "unusual_time", "risk_category", "risk_score", "is_fraud", *(keep or []))


def start_scoring(transactions: DataFrame, accounts: DataFrame, output_path: str, checkpoint: str,
                  available_now: bool = True, copy_horizon: str | None = None, busy: list[int] | None = None) -> StreamingQuery:
    return append_to_parquet(scored_stream(transactions, accounts, copy_horizon, busy=busy), output_path, checkpoint,
                             available_now=available_now)
