"""Seeded synthetic patients and payment transactions, generated on executors.

Generators take a DataFrame of keys (patient ids, accounts) and derive every
field from hashed draws, so output grows with the keys and is reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions import admissions as fa
from carelens.functions import draws as d
from carelens.functions.common import MICROS_PER_SECOND, epoch_micros
from carelens.operators import activity
from carelens.operators.series import position

SEED = 42
GENDERS = ["Male", "Female", "Other"]
DESTINATIONS = ["Home", "Nursing_Facility", "Rehab", "Hospice"]
DIABETES_SHARE = 0.25
HYPERTENSION_SHARE = 0.35
# Probability that a transaction is fraud, by the account's risk level; other levels 0.01.
FRAUD_PROBABILITY = {"LOW": 0.001, "MEDIUM": 0.01, "HIGH": 0.1, "CRITICAL": 0.5}
DEFAULT_FRAUD_PROBABILITY = 0.01
FRAUD_AMOUNT_FACTORS = [0.1, 5.0, 10.0, 100.0]
NORMAL_SPREAD = 0.3          # standard deviation as a share of the usual amount
MIN_AMOUNT = 1.0
MERCHANT_CATEGORIES = ["pharmacy", "laboratory", "imaging", "consultation", "surgery", "emergency",
                       "dental", "equipment"]
# First octet of generated addresses per home region (an illustrative address plan).
REGION_OCTET = {"north": 10, "south": 20, "east": 30, "west": 40, "central": 50}
_ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _iso(ts: Column) -> Column:
    """ISO-8601 text without zone, in UTC."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz")), _ISO_MICROS)


def send_slots(ids: DataFrame, key: str, start, rate_per_second: float, bucket: int = 100_000) -> DataFrame:
    """Give each key a send time: the k-th key in key order is sent at start + k / rate."""
    b = F.floor(F.col(key) / F.lit(bucket)).cast("long")
    ranked = position(ids.withColumn("_b", b), [], [key], "_b", "_k")
    offset_us = F.floor(F.col("_k") * F.lit(MICROS_PER_SECOND / rate_per_second)).cast("long")
    return ranked.withColumn("send_time", F.timestamp_micros(F.lit(start) + offset_us)).drop("_b", "_k")


def patients(ids: DataFrame, seed: int = SEED) -> DataFrame:
    """Admission records for the keys in ``ids`` (column patient_id, with send_time)."""
    k = F.col("patient_id")
    base = ids.select(
        "patient_id", "send_time",
        d.randint(seed, k, "age", 18, 90).alias("age"),
        d.choice(seed, k, "gender", GENDERS).alias("gender"),
        F.concat(d.randint(seed, k, "systolic", 90, 180).cast("string"), F.lit("/"),
                 d.randint(seed, k, "diastolic", 60, 120).cast("string")).alias("blood_pressure"),
        d.randint(seed, k, "cholesterol", 150, 300).alias("cholesterol"),
        d.uniform(seed, k, "bmi", 18.5, 40.0, 1).alias("bmi"),
        F.when(d.bernoulli(seed, k, "diabetes", DIABETES_SHARE), "Yes").otherwise("No").alias("diabetes"),
        F.when(d.bernoulli(seed, k, "hypertension", HYPERTENSION_SHARE), "Yes").otherwise("No").alias("hypertension"),
        d.randint(seed, k, "medication_count", 0, 10).alias("medication_count"),
        d.randint(seed, k, "length_of_stay", 1, 21).alias("length_of_stay"),
        d.choice(seed, k, "destination", DESTINATIONS).alias("discharge_destination"),
        d.randint(seed, k, "days_ago", 0, 30).alias("_days_ago"),
    )
    admitted = F.col("send_time") - F.make_dt_interval(F.col("_days_ago"))
    return base.withColumns({
        "admission_date": admitted,
        "discharge_date": admitted + F.make_dt_interval(F.col("length_of_stay")),
        "readmitted_30_days": F.when(d.uniform01(seed, k, "readmitted") < fa.readmission_risk(), "Yes").otherwise("No"),
    }).drop("_days_ago")


def vitals(ids: DataFrame, seed: int = SEED) -> DataFrame:
    k = F.col("patient_id")
    return ids.select(
        "patient_id", "send_time",
        d.randint(seed, k, "heart_rate", 60, 120).alias("heart_rate"),
        d.randint(seed, k, "respiratory_rate", 12, 20).alias("respiratory_rate"),
        d.uniform(seed, k, "temperature", 36.0, 39.0, 1).alias("temperature"),
        d.randint(seed, k, "spo2", 92, 100).alias("spo2"),
        d.randint(seed, k, "blood_glucose", 70, 200).alias("blood_glucose"))


def labs(ids: DataFrame, seed: int = SEED) -> DataFrame:
    k = F.col("patient_id")
    return ids.select(
        "patient_id", "send_time",
        d.uniform(seed, k, "wbc", 4.0, 12.0, 1).alias("wbc"),
        d.uniform(seed, k, "rbc", 3.5, 5.5, 2).alias("rbc"),
        d.uniform(seed, k, "hemoglobin", 12.0, 18.0, 1).alias("hemoglobin"),
        d.uniform(seed, k, "hematocrit", 36.0, 50.0, 1).alias("hematocrit"),
        d.randint(seed, k, "platelets", 150, 450).alias("platelets"),
        d.randint(seed, k, "sodium", 135, 145).alias("sodium"),
        d.uniform(seed, k, "potassium", 3.5, 5.0, 1).alias("potassium"),
        d.uniform(seed, k, "creatinine", 0.6, 1.2, 2).alias("creatinine"))


def feed_messages(ids: DataFrame, seed: int = SEED) -> DataFrame:
    """(topic, patient_id, send_time, value) for the three topics of every patient.

    Dates and times are ISO-8601 text without zone (UTC); the three messages of a
    patient carry the same timestamp.
    """
    ts = _iso(F.col("send_time")).alias("timestamp")
    adm = patients(ids, seed)
    adm_value = F.to_json(F.struct(
        "patient_id", "age", "gender", "blood_pressure", "cholesterol", "bmi", "diabetes", "hypertension",
        "medication_count", _iso(F.col("admission_date")).alias("admission_date"),
        _iso(F.col("discharge_date")).alias("discharge_date"), "length_of_stay", "discharge_destination",
        "readmitted_30_days", ts))
    vit = vitals(ids, seed)
    vit_value = F.to_json(F.struct(*[c for c in vit.columns if c != "send_time"], ts))
    lab = labs(ids, seed)
    lab_value = F.to_json(F.struct(*[c for c in lab.columns if c != "send_time"], ts))
    return (adm.select(F.lit("hospital_admissions").alias("topic"), "patient_id", "send_time", adm_value.alias("value"))
            .unionByName(vit.select(F.lit("patient_vitals").alias("topic"), "patient_id", "send_time",
                                    vit_value.alias("value")))
            .unionByName(lab.select(F.lit("lab_results").alias("topic"), "patient_id", "send_time",
                                    lab_value.alias("value"))))


def transactions(accounts: DataFrame, per_account: int, start, span_seconds: int, seed: int = SEED,
                 bucket: int = 100_000) -> DataFrame:
    """``per_account`` labelled transactions for every account.

    Fraud is drawn with the account's risk-level probability; a fraudulent amount
    is the usual amount times 0.1, 5, 10 or 100, a normal one is drawn around the
    usual amount (spread 30 %, at least 1). Times spread uniformly over
    ``span_seconds`` after ``start``; the one-hour count and the gap since the
    previous transaction are then computed from those times, per account. Both are merged by
    id: Spark takes generated rows for no more data than the accounts and would broadcast them.
    """
    ranked = position(accounts.withColumn("_b", F.floor(F.col("account_id") / F.lit(bucket)).cast("long")),
                      [], ["account_id"], "_b", "_acc_pos")
    rows = ranked.withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(per_account - 1))))
    seq = F.col("_acc_pos") * F.lit(per_account) + F.col("_j")
    k = seq
    level_p = F.lit(DEFAULT_FRAUD_PROBABILITY)
    for level, p in FRAUD_PROBABILITY.items():
        level_p = F.when(F.col("risk_level") == level, F.lit(p)).otherwise(level_p)
    is_fraud = d.bernoulli(seed, k, "fraud", level_p)
    avg = F.col("avg_transaction_amount")
    fraud_amount = avg * d.choice(seed, k, "factor", FRAUD_AMOUNT_FACTORS)
    normal_amount = F.greatest(F.lit(MIN_AMOUNT), d.normal(seed, k, "amount", avg, avg * F.lit(NORMAL_SPREAD)))
    octet = F.lit(60)
    for region, o in REGION_OCTET.items():
        octet = F.when(F.col("home_region") == region, F.lit(o)).otherwise(octet)
    ip = F.concat_ws(".", octet.cast("string"), d.randint(seed, k, "ip2", 0, 255).cast("string"),
                     d.randint(seed, k, "ip3", 0, 255).cast("string"), d.randint(seed, k, "ip4", 1, 254).cast("string"))
    offset_us = F.floor(d.uniform01(seed, k, "time") * F.lit(float(span_seconds * MICROS_PER_SECOND))).cast("long")
    out = rows.select(
        F.format_string("TXN_%012d", seq).alias("transaction_id"),
        F.timestamp_micros(F.lit(start) + offset_us).alias("event_time"),
        "account_id",
        F.bround(F.when(is_fraud, fraud_amount).otherwise(normal_amount), 2).alias("amount"),
        d.choice(seed, k, "merchant", MERCHANT_CATEGORIES).alias("merchant_category"),
        d.choice_from(seed, k, "device", F.col("device_types")).alias("device_type"),
        ip.alias("ip_address"),
        is_fraud.alias("is_fraud_actual"))
    gaps = activity.time_since_last(out).select("transaction_id", "seconds_since_last")
    return (activity.with_last_hour(out).join(gaps.hint("merge"), "transaction_id", "left")
            .withColumnRenamed("seconds_since_last", "time_since_last_transaction"))
