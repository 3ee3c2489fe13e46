"""Payment features, weighted rule scoring and detection summaries.

Two kinds of input are scored with the same rule (``functions.scoring``):

* admissions lines treated as payments, with features derived from the line and a
  table-wide baseline amount, and
* real payment transactions, with their account's usual amount, risk level and
  home region, and a real one-hour velocity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions import admissions as fa
from carelens.functions import scoring as fs
from carelens.functions.common import pct, trim_space, utc_hour, utc_month
from carelens.operators.activity import distinct_transactions
from carelens.operators.admissions import means_with_defaults

RISK_CATEGORIES = ["HIGH", "MEDIUM", "LOW"]

#: An account is busy with more than this share of all transactions, and is joined in so many copies.
BUSY_SHARE = 0.005
BUSY_COPIES = 16


def baseline_amount(admissions: DataFrame):
    """The table-wide usual amount, as a scalar-subquery ``Column``.

    Means of stay, BMI and cholesterol (with their defaults) weighted like the
    amount, without the id term. Spark evaluates the subquery once and inlines it.
    """
    m = means_with_defaults(admissions)
    return m.select(
        F.col("avg_length_of_stay") * fs.AMOUNT_PER_DAY + F.col("avg_bmi") * fs.AMOUNT_PER_BMI
        + F.col("avg_cholesterol") * fs.AMOUNT_PER_CHOLESTEROL).scalar()


def admission_features(admissions: DataFrame) -> DataFrame:
    """Payment features of every admissions line (repeated lines included)."""
    return admissions.select(
        F.col("admission_id").alias("transaction_id"),
        "patient_id",
        fs.admission_amount().alias("transaction_amount"),
        baseline_amount(admissions).cast("double").alias("avg_transaction"),
        fs.velocity_proxy("patient_id").alias("transactions_last_hour"),
        ((F.col("patient_id") % 50) == 0).alias("location_mismatch"),
        fs.unusual_stay_time("length_of_stay").alias("unusual_time"),
        fs.stay_risk_category("length_of_stay").alias("risk_category"),
        ((F.col("age") > 70) | (F.col("cholesterol") > 240) | (fa.systolic_bp() > 140))
        .alias("is_high_risk_patient"),
    )


def score(df: DataFrame, threshold: float = fs.FRAUD_THRESHOLD) -> DataFrame:
    """Add is_high_amount, is_frequent, risk_score and is_fraud to filled scorer inputs.

    Expects amount, avg_transaction, transactions_last_hour, location_mismatch,
    unusual_time and risk_category without NULLs.
    """
    amount, avg = F.col("amount"), F.col("avg_transaction")
    s = fs.risk_score(amount, avg, F.col("transactions_last_hour"), F.col("location_mismatch"),
                      F.col("unusual_time"), F.col("risk_category"))
    return df.withColumns({
        "is_high_amount": fs.is_high_amount(amount, avg),
        "is_frequent": fs.is_frequent(F.col("transactions_last_hour")),
        "risk_score": s,
    }).withColumn("is_fraud", fs.is_fraud(F.col("risk_score"), threshold))


def scoring_input(features: DataFrame) -> DataFrame:
    """Fill absent scorer inputs: amount 0, baseline 10000, count 0, LOW, flags false."""
    return features.select(
        "transaction_id",
        F.coalesce(F.col("risk_category"), F.lit(fs.DEFAULT_RISK_CATEGORY)).alias("risk_category"),
        F.coalesce(F.col("transaction_amount"), F.lit(0.0)).alias("amount"),
        F.coalesce(F.col("avg_transaction"), F.lit(fs.DEFAULT_AVG_TRANSACTION)).alias("avg_transaction"),
        F.coalesce(F.col("transactions_last_hour"), F.lit(0)).alias("transactions_last_hour"),
        F.coalesce(F.col("location_mismatch"), F.lit(False)).alias("location_mismatch"),
        F.coalesce(F.col("unusual_time"), F.lit(False)).alias("unusual_time"),
    )


def score_admissions(admissions: DataFrame, threshold: float = fs.FRAUD_THRESHOLD) -> DataFrame:
    """Every admissions line scored as a payment."""
    scored = score(scoring_input(admission_features(admissions)), threshold)
    return scored.select("transaction_id", "risk_category", "amount", "is_high_amount",
                         "is_frequent", "risk_score", "is_fraud")


def fraud_summary(scored: DataFrame) -> DataFrame:
    """Rows, flagged rows, flagged percent and mean score (0 with no rows)."""
    return scored.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("is_fraud")).alias("fraud_detected"),
        F.avg("risk_score").alias("_avg"),
    ).select("total_transactions", "fraud_detected",
             pct(F.col("fraud_detected"), F.col("total_transactions")).alias("fraud_rate_pct"),
             F.coalesce(F.col("_avg"), F.lit(0.0)).alias("avg_risk_score"))


def fraud_by_category(scored: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Per risk category: rows, flagged, flagged percent and mean score.

    Every listed category gets a row, in list order, zeros when empty. The list is a
    parameter, so the figures are conditional aggregates of one global aggregate
    (one partial row per task, no grouped shuffle, no join), unfolded into rows.
    """
    categories = categories or RISK_CATEGORIES
    aggs = []
    for i, c in enumerate(categories):
        in_c = F.col("risk_category") == c
        aggs += [F.count_if(in_c).alias(f"_n{i}"),
                 F.count_if(in_c & F.col("is_fraud")).alias(f"_f{i}"),
                 F.avg(F.when(in_c, F.col("risk_score"))).alias(f"_m{i}")]
    rows = F.array(*[F.struct(F.lit(c).alias("risk_category"), F.col(f"_n{i}").alias("transactions"),
                              F.col(f"_f{i}").alias("fraud_detected"), F.col(f"_m{i}").alias("_mean"))
                     for i, c in enumerate(categories)])
    return scored.agg(*aggs).select(F.inline(rows)).select(
        "risk_category",
        F.col("transactions").cast("bigint").alias("transactions"),
        F.col("fraud_detected").cast("bigint").alias("fraud_detected"),
        pct(F.col("fraud_detected"), F.col("transactions")).alias("fraud_rate_pct"),
        F.coalesce(F.col("_mean"), F.lit(0.0)).alias("avg_risk_score"))


def busy_accounts(transactions: DataFrame, share: float = BUSY_SHARE) -> list[int]:
    """Accounts with more than ``share`` of all transactions, so fewer than ``1 / share`` however many there are."""
    counts = transactions.groupBy("account_id").agg(F.count("*").alias("n"))
    total = F.lit(transactions.count())
    busy = counts.where(F.col("account_id").isNotNull() & (F.col("n") > F.lit(share) * total))
    return sorted(row["account_id"] for row in busy.collect())


def account_scoring_input(transactions: DataFrame, accounts: DataFrame, busy: list[int] | None = None,
                          keep: list[str] | None = None) -> DataFrame:
    """Join transactions to their account and fill the scorer inputs.

    ``transactions`` must carry transactions_last_hour. Accounts grow with the
    data, so the join is a regular equi-join: AQE broadcasts the accounts side
    when it is small at run time and splits the hot clearing account's partition
    when it is skewed. Streams run without AQE, so they name their ``busy`` accounts, which
    are joined in several copies over which their transactions are spread by id. With ``keep``, these
    columns of the transactions stand in place of the label and the merchant category.
    """
    acc = accounts.select(
        F.col("account_id").alias("_acc_id"),
        F.col("avg_transaction_amount").alias("_acc_avg"),
        F.col("risk_level").alias("_acc_risk"),
        F.col("home_region").alias("_acc_region"))
    own = transactions["account_id"] == acc["_acc_id"]
    if busy:
        last = F.when(F.col("_acc_id").isin(busy), BUSY_COPIES - 1).otherwise(0)
        acc = acc.withColumn("_copy", F.explode(F.sequence(F.lit(0), last)))
        place = F.pmod(F.xxhash64(transactions["transaction_id"]), F.lit(BUSY_COPIES))
        own &= F.when(transactions["account_id"].isin(busy), place).otherwise(0) == acc["_copy"]
    joined = transactions.join(acc, own, "left")
    return joined.select(
        "transaction_id", "account_id", "event_time",
        F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"),
        F.coalesce(F.col("_acc_avg"), F.lit(fs.DEFAULT_AVG_TRANSACTION)).alias("avg_transaction"),
        "transactions_last_hour",
        F.coalesce(F.col("ip_region").isNotNull() & F.col("_acc_region").isNotNull()
                   & (F.col("ip_region") != F.col("_acc_region")), F.lit(False)).alias("location_mismatch"),
        ((utc_hour("event_time") > 22) | (utc_hour("event_time") < 6)).alias("unusual_time"),
        F.coalesce(F.col("_acc_risk"), F.lit(fs.DEFAULT_RISK_CATEGORY)).alias("risk_category"),
        *(keep or ["is_fraud_actual", "merchant_category"]))


def detection_quality(scored: DataFrame, predicted: str = "is_fraud", actual: str = "is_fraud_actual") -> DataFrame:
    """Confusion counts, precision, the false-positive share and the false-positive rate."""
    p, a = F.col(predicted), F.col(actual)
    return scored.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(p & a).alias("tp"),
        F.count_if(p & ~a).alias("fp"),
        F.count_if(~p & a).alias("fn"),
        F.count_if(~p & ~a).alias("tn"),
    ).select("transactions", "tp", "fp", "fn", "tn",
             pct(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision_pct"),
             pct(F.col("fp"), F.col("transactions")).alias("fp_share_pct"),
             pct(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr_pct"))


def account_profile(scored: DataFrame) -> DataFrame:
    """Per account and UTC month: transactions, flagged, labelled fraud, true positives,
    precision and recall of the rule score. Combined map-side, so the clearing
    account costs one partial row per task."""
    g = scored.groupBy("account_id", utc_month("event_time").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("is_fraud")).alias("flagged"),
        F.count_if(F.col("is_fraud_actual")).alias("labelled_fraud"),
        F.count_if(F.col("is_fraud") & F.col("is_fraud_actual")).alias("true_positives"),
        F.avg("risk_score").alias("avg_risk_score"))
    return g.withColumns({
        "precision_pct": pct(F.col("true_positives"), F.col("flagged"), None),
        "recall_pct": pct(F.col("true_positives"), F.col("labelled_fraud"), None),
    })


def category_profile(scored: DataFrame) -> DataFrame:
    """Per merchant category (lower-cased, surrounding white space removed; NULL kept as a
    group) and UTC month: scored, flagged and labelled transactions, precision and recall."""
    category = F.lower(trim_space("merchant_category"))
    g = scored.groupBy(category.alias("merchant_category"), utc_month("event_time").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("is_fraud")).alias("flagged"),
        F.count_if(F.col("is_fraud_actual")).alias("labelled_fraud"),
        F.count_if(F.col("is_fraud") & F.col("is_fraud_actual")).alias("true_positives"),
        F.avg("amount").alias("avg_amount"))
    return g.withColumns({
        "precision_pct": pct(F.col("true_positives"), F.col("flagged"), None),
        "recall_pct": pct(F.col("true_positives"), F.col("labelled_fraud"), None),
    })


def region_mismatch_profile(scored: DataFrame) -> DataFrame:
    """Per risk category and UTC month: transactions, those whose IP region differs from
    the account's home region, their share, and the flagged and labelled fraud rates of
    the mismatched and matched transactions."""
    mism, fraud_actual, flagged = F.col("location_mismatch"), F.col("is_fraud_actual"), F.col("is_fraud")
    g = scored.groupBy("risk_category", utc_month("event_time").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(mism).alias("mismatched"),
        F.count_if(mism & fraud_actual).alias("_mf"), F.count_if(~mism & fraud_actual).alias("_nf"),
        F.count_if(mism & flagged).alias("_mflag"))
    return g.select(
        "risk_category", "month", "transactions", "mismatched",
        pct(F.col("mismatched"), F.col("transactions")).alias("mismatch_pct"),
        pct(F.col("_mf"), F.col("mismatched"), None).alias("fraud_pct_mismatched"),
        pct(F.col("_nf"), F.col("transactions") - F.col("mismatched"), None).alias("fraud_pct_matched"),
        pct(F.col("_mflag"), F.col("mismatched"), None).alias("flagged_pct_mismatched"))


def threshold_sweep(scored: DataFrame, steps: int = 20) -> DataFrame:
    """Flags against labels for every threshold from 0 to 1 in ``steps`` steps.

    Transactions are counted once, by the number of thresholds their score exceeds; a score
    within 1e-9 of a threshold does not exceed it.
    """
    passed = F.greatest(F.lit(0), F.least(F.lit(steps + 1), F.ceil((F.col("risk_score") - 1e-9) * steps)))
    counts = (scored.groupBy(F.coalesce(passed, F.lit(0)).alias("_passed"))
              .agg(F.count("*").alias("_n"), F.count_if("is_fraud_actual").alias("_fraud")))
    # One row per threshold with what lies above it; at most steps + 2 counts are paired with it.
    grid = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("_k"))
    above = F.col("_passed") > F.col("_k")
    rows = grid.groupBy("_k").agg(F.coalesce(F.sum(F.when(above, F.col("_n"))), F.lit(0)).alias("flagged"),
                                  F.coalesce(F.sum(F.when(above, F.col("_fraud"))), F.lit(0)).alias("tp"),
                                  F.sum("_n").alias("_all"), F.sum("_fraud").alias("_true"))
    rows = rows.withColumn("fp", F.col("flagged") - F.col("tp"))
    return rows.select((F.col("_k") / steps).cast("decimal(3,2)").alias("threshold"), "flagged", "tp", "fp",
                       pct(F.col("tp"), F.col("flagged")).alias("precision_pct"), pct(F.col("tp"), F.col("_true")).alias("recall_pct"),
                       pct(F.col("fp"), F.col("_all")).alias("fp_share_pct"))


def refresh_baselines(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Accounts with their usual amount taken from their own history.

    The mean covers distinct transactions that are not fraud and whose amount is a finite
    number above 0; an account without any keeps its stored amount.
    """
    regular = transactions.where(~F.col("is_fraud_actual") & (F.col("amount") > 0) & (F.col("amount") < float("inf")))
    usual = (distinct_transactions(regular.select("transaction_id", "account_id", "amount")).groupBy("account_id")
             .agg(F.avg("amount").alias("_usual"), F.count("*").alias("_used")))
    return accounts.join(usual, "account_id", "left").select(
        "account_id", "risk_level", F.coalesce("_usual", "avg_transaction_amount").alias("avg_transaction_amount"),
        F.col("avg_transaction_amount").alias("previous_amount"), F.coalesce("_used", F.lit(0)).alias("transactions_used"),
        "home_region", "device_types", "opened_at")
