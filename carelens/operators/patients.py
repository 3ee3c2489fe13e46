"""One record per patient from stays, feed events and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens import schemas
from carelens.operators.activity import distinct_transactions

STAY_FIELDS = ["admission_id", "hospital_code", "admission_date", "discharge_date", "length_of_stay",
               "discharge_destination", "readmitted_30_days"]


def _fields(topic: str) -> list[str]:
    return [name for name, _ in schemas.FEED_FIELDS[topic][2:]]


def patient_history(admissions: DataFrame, events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each patient's stays in order, latest vital signs and lab results, and payments.

    ``events`` are assembled feed events (see ``feed.patient_events``). The values of a latest
    event are taken together, missing ones included. Payments without an amount count, and
    reversals lower the sum. Each source is reduced to one row per patient before the sources
    are joined; a record holds all stays of its patient.
    """
    in_order = F.struct(F.col("admission_date").isNull().alias("undated"), "admission_date", "admission_id",
                        F.struct(*STAY_FIELDS).alias("stay"))
    stays = (admissions.where("patient_id is not null").select("patient_id", *STAY_FIELDS).dropDuplicates(["admission_id"])
             .groupBy("patient_id").agg(F.array_sort(F.collect_list(in_order))["stay"].alias("stays")))

    parts = {"vitals": _fields(schemas.VITALS_TOPIC), "labs": _fields(schemas.LABS_TOPIC)}
    latest = events.groupBy("patient_id").agg(*[
        F.max_by(F.struct(F.col("event_time").alias(f"{part}_at"), *fields), F.when(F.col(f"has_{part}"), F.col("event_time"))).alias(part)
        for part, fields in parts.items()])

    paid = (distinct_transactions(transactions.where("patient_id is not null")
                                  .select("transaction_id", "patient_id", "event_time", "amount"))
            .groupBy("patient_id").agg(F.count("*").alias("payments"), F.sum("amount").alias("paid_amount")))

    return stays.join(latest, "patient_id", "full").join(paid, "patient_id", "full").select(
        "patient_id", F.coalesce("stays", F.array().cast(stays.schema["stays"].dataType)).alias("stays"),
        *[f"{part}.{name}" for part, fields in parts.items() for name in (f"{part}_at", *fields)],
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"), F.coalesce("paid_amount", F.lit(0.0)).alias("paid_amount"))
