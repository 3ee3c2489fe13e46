"""Payments and scoring calls next to what they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.admissions import BED_COST_PER_DAY
from carelens.functions.common import utc_date
from carelens.operators.activity import distinct_transactions
from carelens.operators.percentiles import rank_percentiles
from carelens.operators.service import TAIL_PROBS
from carelens.session import checkpoint_base

DECISION_LIMIT_MS = 50.0


def stay_payments(admissions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Payments made for the patient during each stay, both end days included.

    Payments are first added up per patient and day, and stays with equal dates are looked up
    once, so a patient with very many stays and payments costs at most one row per pair of
    dates. Stays are followed only over the days that the transactions cover. The joins are merge
    joins, as Spark takes a stay's days for no more data than the stay and would broadcast them.
    """
    paid = (distinct_transactions(transactions.where("patient_id is not null")
                                  .select("transaction_id", "patient_id", "event_time", "amount"))
            .groupBy("patient_id", utc_date("event_time").alias("_day"))
            .agg(F.count("*").alias("_payments"), F.sum("amount").alias("_amount")))
    stays = admissions.dropDuplicates(["admission_id"]).select(
        "admission_id", "patient_id", "admission_date", "discharge_date",
        (F.col("length_of_stay") * BED_COST_PER_DAY).alias("bed_cost"))
    period = ["patient_id", "admission_date", "discharge_date"]
    covered = transactions.agg(F.struct(utc_date(F.min("event_time")).alias("first"), utc_date(F.max("event_time")).alias("last"))).scalar()
    periods = (admissions.select(*period).distinct()
               .withColumn("_from", F.greatest("admission_date", covered["first"]))
               .withColumn("_to", F.least("discharge_date", covered["last"]))
               .where("admission_date is not null and discharge_date is not null and _from <= _to")
               .withColumn("_day", F.explode(F.sequence("_from", "_to"))))
    totals = (periods.join(paid.hint("merge"), ["patient_id", "_day"]).groupBy(*period)
              .agg(F.sum("_payments").alias("_payments"), F.sum("_amount").alias("_amount")))
    dated = F.col("admission_date").isNotNull() & F.col("discharge_date").isNotNull()
    return stays.join(totals.hint("merge"), period, "left").select(
        "admission_id", *period, F.when(dated, F.coalesce("_payments", F.lit(0))).alias("payments"),
        F.when(dated, F.coalesce("_amount", F.lit(0.0))).alias("paid_amount"), "bed_cost")


def scoring_latency(calls: DataFrame, scored: DataFrame, limit_ms: float = DECISION_LIMIT_MS) -> DataFrame:
    """Latency of scoring calls per risk category and flag of their transaction.

    Calls for unknown transactions form one group with both NULL. The joined calls are
    written once, as figures and percentiles both read them.
    """
    checkpoint_base(calls.sparkSession)
    judged = (calls.dropDuplicates(["call_id"]).select("transaction_id", "latency_ms", "ok")
              .join(scored.select("transaction_id", "risk_category", "is_fraud"), "transaction_id", "left")
              .select(F.struct("risk_category", "is_fraud").alias("_group"), "latency_ms", "ok").checkpoint())
    figures = judged.groupBy("_group").agg(
        F.count("*").alias("calls"), F.count_if(~F.col("ok")).alias("failed"), F.count("latency_ms").alias("measured"),
        F.avg("latency_ms").alias("avg_latency_ms"), F.max("latency_ms").alias("max_latency_ms"),
        F.count_if(F.col("latency_ms") >= limit_ms).alias("over_limit"))
    tails = rank_percentiles(judged, ["_group"], "latency_ms", TAIL_PROBS).drop("measured")
    return figures.join(tails, "_group", "left").select(
        "_group.risk_category", "_group.is_fraud", "calls", "failed", "measured",
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("avg_latency_ms", *TAIL_PROBS, "max_latency_ms")], "over_limit")
