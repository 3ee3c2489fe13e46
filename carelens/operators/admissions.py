"""Admissions enrichment, cohort statistics and bed-cost figures.

Every operator takes the admissions lines as they are -- repeated lines and
dirty values included -- and is a lazy plan: nothing runs until an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions import admissions as fa
from carelens.functions.common import pct, ratio
from carelens.functions.scoring import DEFAULT_MEANS
from carelens.operators.joins import bounded
from carelens.operators.series import previous

PROFILE_COLUMNS = ["age", "cholesterol", "bmi", "length_of_stay"]


def split_blood_pressure(df: DataFrame, fixed_offsets: bool = False) -> DataFrame:
    """Add systolic_bp and diastolic_bp.

    By default the text is split at its first '/', each side trimmed and read as an
    integer. ``fixed_offsets`` reproduces the legacy export reader instead
    (characters 1-3 and 5-6), which misreads three-digit diastolic values.
    """
    if fixed_offsets:
        s, d = fa.fixed_offset_bp("blood_pressure")
    else:
        s, d = fa.systolic_bp("blood_pressure"), fa.diastolic_bp("blood_pressure")
    return df.withColumns({"systolic_bp": s, "diastolic_bp": d})


def encode_flags(df: DataFrame) -> DataFrame:
    """diabetes_encoded, hypertension_encoded, readmitted_encoded: 1 only for exactly 'Yes'."""
    return df.withColumns({
        "diabetes_encoded": fa.yes_flag("diabetes"),
        "hypertension_encoded": fa.yes_flag("hypertension"),
        "readmitted_encoded": fa.yes_flag("readmitted_30_days"),
    })


def index_by_frequency(df: DataFrame, column: str, output: str) -> DataFrame:
    """Number the non-NULL values of ``column`` 0.0, 1.0, ... by falling line count.

    Ties go in ascending code-point order; NULL keeps a NULL index. The value
    counts are aggregated with a map-side partial aggregate, numbered over that
    small table (one row per distinct value), and joined back -- broadcast when
    the label table is proven small, so the lines themselves are not shuffled.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy(F.col("_n").desc(), F.col(column).asc())
    labels = counts.select(column, (F.row_number().over(order) - 1).cast("double").alias(output))
    return df.join(bounded(labels), on=column, how="left")


def add_bands(df: DataFrame) -> DataFrame:
    return df.withColumns({"age_group": fa.age_group("age"), "bmi_category": fa.bmi_category("bmi")})


def enrich(df: DataFrame, fixed_offsets: bool = False) -> DataFrame:
    """The eight derived columns of an admissions line, source columns unchanged."""
    cols = df.columns
    out = add_bands(index_by_frequency(
        encode_flags(split_blood_pressure(df, fixed_offsets)),
        "discharge_destination", "destination_encoded"))
    derived = ["systolic_bp", "diastolic_bp", "diabetes_encoded", "hypertension_encoded",
               "readmitted_encoded", "destination_encoded", "age_group", "bmi_category"]
    return out.select(*cols, *derived)


def with_readmission_risk(df: DataFrame) -> DataFrame:
    return df.withColumn("readmission_risk", fa.readmission_risk())


def table_shape(df: DataFrame) -> DataFrame:
    """Line count, column count and column names (in table order) in one row."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"))


def numeric_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, stddev (sample), min and max per column, as five numeric rows.

    One aggregate pass computes all statistics; the rows are then unfolded from
    that single row.
    """
    columns = columns or PROFILE_COLUMNS
    stats = {"count": F.count, "mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
    aggs = [fn(c).cast("double").alias(f"{name}__{c}") for name, fn in stats.items() for c in columns]
    row = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("summary"),
                              *[F.col(f"{name}__{c}").alias(c) for c in columns])
                     for name in stats])
    return row.select(F.inline(rows))


def readmission_stats(df: DataFrame) -> DataFrame:
    return df.groupBy("readmitted_30_days").agg(
        F.count(F.lit(1)).alias("patient_count"),
        F.avg("age").alias("avg_age"),
        F.avg("length_of_stay").alias("avg_los"),
        F.avg("medication_count").alias("avg_medications"))


def age_readmission_counts(df: DataFrame) -> DataFrame:
    return (df.groupBy(fa.age_group("age").alias("age_group"), "readmitted_30_days")
            .agg(F.count(F.lit(1)).alias("count")))


def chronic_condition_stats(df: DataFrame) -> DataFrame:
    return df.groupBy("diabetes", "hypertension", "readmitted_30_days").agg(
        F.count(F.lit(1)).alias("patient_count"),
        F.avg("length_of_stay").alias("avg_los"))


def _readmitted() -> F.Column:
    return F.col("readmitted_30_days") == "Yes"


def readmission_rate(df: DataFrame) -> DataFrame:
    """Share of lines readmitted within 30 days; NULL for an empty table."""
    return df.agg(F.count_if(_readmitted()).alias("_r"), F.count(F.lit(1)).alias("total_patients")) \
        .select(ratio(F.col("_r"), F.col("total_patients")).alias("readmission_rate"), "total_patients")


def _cost_columns() -> list:
    stay = F.col("length_of_stay")
    return [
        (F.lit(fa.BED_COST_PER_DAY) * F.coalesce(F.sum(stay), F.lit(0))).alias("total_cost"),
        (F.lit(fa.BED_COST_PER_DAY) * F.coalesce(F.sum(F.when(_readmitted(), stay)), F.lit(0)))
        .alias("readmission_cost"),
    ]


def hospital_costs(df: DataFrame) -> DataFrame:
    """Bed costs of all stays and of readmitted stays, and the avoidable share."""
    return df.agg(*_cost_columns()).withColumn(
        "cost_savings_potential", F.lit(fa.AVOIDABLE_READMISSION_SHARE) * F.col("readmission_cost"))


def readmission_by_hospital_month(df: DataFrame) -> DataFrame:
    """Readmission rate and bed costs per hospital and admission month.

    Hospitals are skewed; the grouped aggregate is combined map-side before the
    shuffle, so a hot hospital costs one partial row per task.
    """
    return (df.groupBy("hospital_code", F.trunc("admission_date", "month").alias("admission_month"))
            .agg(F.count(F.lit(1)).alias("admissions"),
                 F.count_if(_readmitted()).alias("readmitted"),
                 *_cost_columns())
            .select("hospital_code", "admission_month", "admissions", "readmitted",
                    ratio(F.col("readmitted"), F.col("admissions")).alias("readmission_rate"),
                    "total_cost", "readmission_cost"))


def means_with_defaults(df: DataFrame) -> DataFrame:
    """Means of stay, BMI, cholesterol and systolic pressure; NULL or zero means default."""
    def mean_or_default(c, name):
        return F.coalesce(F.nullif(F.avg(c).cast("double"), F.lit(0.0)), F.lit(DEFAULT_MEANS[name]))
    return df.agg(
        mean_or_default(F.col("length_of_stay"), "length_of_stay").alias("avg_length_of_stay"),
        mean_or_default(F.col("bmi"), "bmi").alias("avg_bmi"),
        mean_or_default(F.col("cholesterol"), "cholesterol").alias("avg_cholesterol"),
        mean_or_default(fa.systolic_bp("blood_pressure"), "systolic_bp").alias("avg_systolic_bp"))


def head_sample(df: DataFrame, n: int = 1000, key: str = "admission_id") -> DataFrame:
    """The first ``n`` lines in key order (a top-k: each task keeps its own first n)."""
    return df.orderBy(F.col(key).asc()).limit(n)


def readmitted_only(df: DataFrame) -> DataFrame:
    """Lines whose readmission label is exactly 'Yes'."""
    return df.where(_readmitted())


# Stays are ordered per patient in buckets of this many days of admission date.
STAY_BUCKET_DAYS = 31
READMISSION_WINDOW_DAYS = 30
_NO_DATE = -1_000_000_000


def readmission_intervals(df: DataFrame, bucket_days: int = STAY_BUCKET_DAYS) -> DataFrame:
    """Per distinct stay: days from its discharge to the same patient's next admission,
    and whether that next admission falls within 30 days.

    Stays of a patient are ordered by admission date (missing dates first), then
    admission_id. One patient may hold very many stays, so the "next stay" is found
    with the bucketed helper (in reverse order) rather than one window per patient.
    """
    stays = df.dropDuplicates(["admission_id"]).select(
        "admission_id", "patient_id", "hospital_code", "admission_date", "discharge_date", "readmitted_30_days")
    day = F.coalesce(F.unix_date("admission_date"), F.lit(_NO_DATE))
    rev = stays.withColumns({"_r": -day, "_rid": -F.col("admission_id")})
    rev = rev.withColumn("_b", F.floor(F.col("_r") / F.lit(bucket_days)).cast("long"))
    nxt = previous(rev, ["patient_id"], ["_r", "_rid"], "_b", ["admission_id", "admission_date"], prefix="next_")
    days = F.datediff(F.col("next_admission_date"), F.col("discharge_date"))
    return nxt.select(
        "admission_id", "patient_id", "admission_date", "discharge_date",
        F.col("next_admission_id"), F.col("next_admission_date"),
        days.alias("days_to_next_admission"),
        F.coalesce(days.between(0, READMISSION_WINDOW_DAYS), F.lit(False)).alias("readmitted_within_30_days"),
        "readmitted_30_days", "hospital_code")


def readmission_label_agreement(intervals: DataFrame) -> DataFrame:
    """Per hospital and admission month: stays, stays labelled readmitted (exactly 'Yes'),
    stays followed by a readmission within 30 days, both, and the percent of stays where
    label and stays agree."""
    label = F.col("readmitted_30_days") == "Yes"
    label = F.coalesce(label, F.lit(False))
    derived = F.col("readmitted_within_30_days")
    g = intervals.groupBy("hospital_code", F.trunc("admission_date", "month").alias("admission_month")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(label).alias("labelled"),
        F.count_if(derived).alias("derived"),
        F.count_if(label & derived).alias("both"),
        F.count_if(label == derived).alias("_agree"))
    return g.withColumn("agreement_pct", pct(F.col("_agree"), F.col("stays"))).drop("_agree")


# Canonical discharge destinations; stored values are matched case-insensitively, with
# surrounding space removed and inner spaces or underscores treated alike.
DESTINATIONS = ["Home", "Nursing_Facility", "Rehab", "Hospice"]


def canonical_destination(c: str = "discharge_destination") -> F.Column:
    """The canonical name of a stored destination, 'other' when it matches none, NULL for NULL."""
    key = F.lower(F.regexp_replace(F.trim(F.col(c)), r"[\s_]+", "_"))
    out = F.when(F.col(c).isNull(), F.lit(None).cast("string"))
    for d in DESTINATIONS:
        out = out.when(key == d.lower(), F.lit(d))
    return out.otherwise(F.lit("other"))


def destination_outcomes(df: DataFrame) -> DataFrame:
    """Per canonical discharge destination: lines, readmitted lines, the readmission rate,
    mean stay and bed cost (combined map-side)."""
    return (df.groupBy(canonical_destination().alias("destination"))
            .agg(F.count(F.lit(1)).alias("stays"),
                 F.count_if(_readmitted()).alias("readmitted"),
                 F.avg("length_of_stay").alias("avg_los"),
                 *_cost_columns()[:1])
            .select("destination", "stays", "readmitted",
                    ratio(F.col("readmitted"), F.col("stays")).alias("readmission_rate"), "avg_los", "total_cost"))
