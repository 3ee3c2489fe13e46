"""Per-account activity over payment transactions: one-hour velocity and the time
since the previous transaction.

Repeated rows (same transaction_id) are one transaction. One clearing account may
send a large share of all transactions, so neither operator windows a whole
account in one task: both window over (account, time bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.common import MICROS_PER_SECOND, epoch_micros
from carelens.operators.percentiles import rank_percentiles
from carelens.operators.series import bucket_of, previous

HOUR_US = 3600 * MICROS_PER_SECOND
BUCKET_US = 60 * MICROS_PER_SECOND


def distinct_transactions(transactions: DataFrame) -> DataFrame:
    return transactions.dropDuplicates(["transaction_id"])


def with_last_hour(transactions: DataFrame, window_us: int = HOUR_US, bucket_us: int = HOUR_US) -> DataFrame:
    """Distinct transactions with transactions_last_hour (0 without an account).

    The count covers [t - window, t). Every transaction is placed in its own time bucket and,
    without its other columns, in the following ones that its window reaches; one range
    window per (account, bucket) then sees all it needs. A narrower ``bucket_us`` splits a
    very busy account further, for more copies of the times. Columns stay apart, so those that
    nobody reads afterwards are not shuffled either.
    """
    reach = -(-window_us // bucket_us)
    distinct = distinct_transactions(transactions)
    later = F.when(F.col("account_id").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(reach)))
    own = F.col("_later") == 0
    placed = (distinct.withColumn("_t", epoch_micros("event_time")).withColumn("_later", F.explode(later))
              .select(*[c if c == "account_id" else F.when(own, F.col(c)).alias(c) for c in distinct.columns], "_t", own.alias("_own"),
                      # Transactions without an account or a time are not counted, only spread.
                      F.coalesce(bucket_of(F.col("_t"), bucket_us) + F.col("_later"), F.lit(0)).alias("_b"),
                      F.when(F.col("account_id").isNull(), F.xxhash64("transaction_id")).alias("_spread")))
    before = Window.partitionBy("account_id", "_b", "_spread").orderBy("_t").rangeBetween(-window_us, -1)
    count = F.when(F.col("account_id").isNull() | F.col("_t").isNull(), F.lit(0)).otherwise(F.count("_t").over(before))
    return (placed.withColumn("transactions_last_hour", count.cast("long")).where("_own")
            .drop("_t", "_own", "_b", "_spread"))


def time_since_last(transactions: DataFrame, bucket_us: int = BUCKET_US) -> DataFrame:
    """Seconds since the account's previous distinct transaction (event_time, then id)."""
    tx = distinct_transactions(transactions).select("transaction_id", "account_id", "event_time")
    keyed = tx.where(F.col("account_id").isNotNull()).withColumn("_t", epoch_micros("event_time"))
    keyed = keyed.withColumn("_b", bucket_of(F.col("_t"), bucket_us))
    prev = previous(keyed, ["account_id"], ["_t", "transaction_id"], "_b", ["_t"])
    with_gap = prev.select("transaction_id", "account_id", "event_time",
                           ((F.col("_t") - F.col("prev__t")).cast("double") / F.lit(float(MICROS_PER_SECOND)))
                           .alias("seconds_since_last"))
    no_account = tx.where(F.col("account_id").isNull()).withColumn("seconds_since_last", F.lit(None).cast("double"))
    return with_gap.unionByName(no_account)


def velocity_profile(counted: DataFrame, frequent_above: int = 8) -> DataFrame:
    """Per account: how many transactions it makes within an hour (median, p99, maximum),
    and how many of its transactions come after more than ``frequent_above`` others."""
    own = counted.where(F.col("account_id").isNotNull())
    # The percentiles start from the same counts, so Spark works them out once.
    counts = own.groupBy("account_id", "transactions_last_hour").agg(F.count("*").alias("n"))
    frequent = F.when(F.col("transactions_last_hour") > frequent_above, F.col("n")).otherwise(0)
    figures = counts.groupBy("account_id").agg(
        F.sum("n").alias("transactions"), F.max("transactions_last_hour").alias("max_last_hour"), F.sum(frequent).alias("frequent"))
    ranks = rank_percentiles(own, ["account_id"], "transactions_last_hour", {"median_last_hour": 0.5, "p99_last_hour": 0.99})
    return figures.join(ranks, "account_id").select(
        "account_id", "transactions", F.col("median_last_hour").cast("long").alias("median_last_hour"),
        F.col("p99_last_hour").cast("long").alias("p99_last_hour"), "max_last_hour", "frequent")
