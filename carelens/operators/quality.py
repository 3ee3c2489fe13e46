"""Data-quality measures: completeness, distribution drift (PSI) and verdicts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.common import pct
from carelens.session import checkpoint_base

DRIFT_COLUMNS = ["age", "cholesterol", "bmi", "length_of_stay", "medication_count"]
DRIFT_BINS = 10          # equal-width bins between the baseline minimum and maximum
SHARE_FLOOR = 1e-6       # bin shares are floored so that empty bins stay finite
DRIFT_LIMIT = 0.2
COMPLIANCE_MIN_PCT = 99.5
COMPLETENESS_MIN_PCT = 99.0


def completeness(df: DataFrame) -> DataFrame:
    """Percent of non-NULL cells per column and over all cells ('all'); 100 when empty."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_lines"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
    filled = sum((F.col(f"_nn{i}") for i in range(len(cols))), F.lit(0))
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), pct(F.col(f"_nn{i}"), F.col("_lines"), 100.0).alias("completeness_pct"))
          for i, c in enumerate(cols)],
        F.struct(F.lit("all").alias("column_name"),
                 pct(filled, F.col("_lines") * F.lit(len(cols)), 100.0).alias("completeness_pct")))
    return agg.select(F.inline(rows))


def _long_measures(admissions: DataFrame, columns: list[str]) -> DataFrame:
    """(month, column_name, x) for every non-NULL measure of a line with a date."""
    measures = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"))
                         for c in columns])
    return (admissions.where(F.col("admission_date").isNotNull())
            .select(F.trunc("admission_date", "month").alias("month"), F.inline(measures))
            .where(F.col("x").isNotNull()))


def _month_ranges(admissions: DataFrame, columns: list[str]) -> DataFrame:
    """The smallest and largest value of each measure per month, written once.

    One row per calendar month that has a dated line, whether or not any measure is filled in.
    """
    checkpoint_base(admissions.sparkSession)
    measures = [F.struct(F.lit(c).alias("column_name"), F.min(F.col(c).cast("double")).alias("_a"),
                         F.max(F.col(c).cast("double")).alias("_b")) for c in columns]
    return (admissions.where(F.col("admission_date").isNotNull())
            .groupBy(F.trunc("admission_date", "month").alias("month")).agg(F.array(*measures).alias("measures")).checkpoint())


def _in_month(month: dt.date | None) -> F.Column:
    """Dates in ``month``, stated as a range that Parquet files can be skipped by."""
    start = F.lit(month).cast("date")
    return (F.col("admission_date") >= start) & (F.col("admission_date") < F.add_months(start, 1))


def _bin(x, a, b, w) -> F.Column:
    inner = F.least(F.lit(1) + F.floor((x - a) / w), F.lit(DRIFT_BINS)).cast("int")
    return (F.when(x < a, F.lit(0)).when(x > b, F.lit(DRIFT_BINS + 1))
            .when(w == 0, F.lit(1)).when(x == b, F.lit(DRIFT_BINS)).otherwise(inner))


def _psi(admissions: DataFrame, ranges: DataFrame, first: dt.date | None, columns: list[str]) -> DataFrame:
    """PSI of every month in ``ranges`` against the ``first``, per measure.

    Returns (month, column_name, psi, baseline_values, current_values). Bins are
    fixed by the baseline month's range; counts per (month, column, bin) come from
    one aggregate, and the bin grid per (month, column) is a literal 12-entry
    explode, so no data is paired with data.
    """
    stats = F.broadcast(ranges.where(F.col("month") == F.lit(first)).select(F.inline("measures"))
                        .withColumn("_w", (F.col("_b") - F.col("_a")) / F.lit(float(DRIFT_BINS))))
    binned = _long_measures(admissions, columns).join(stats, "column_name").withColumn(
        "bin", _bin(F.col("x"), F.col("_a"), F.col("_b"), F.col("_w")))
    counts = binned.groupBy("month", "column_name", "bin").agg(F.count(F.lit(1)).alias("_n"))
    bins = F.sequence(F.lit(0), F.lit(DRIFT_BINS + 1))
    grid = ranges.select("month", F.explode("measures.column_name").alias("column_name")).withColumn("bin", F.explode(bins))
    own = Window.partitionBy("month", "column_name")  # twelve rows
    shares = (grid.join(counts, ["month", "column_name", "bin"], "left")
              .withColumn("_total", F.sum("_n").over(own))
              .withColumn("_share", F.greatest(
                  F.coalesce(F.try_divide(F.col("_n").cast("double"), F.col("_total").cast("double")), F.lit(0.0)),
                  F.lit(SHARE_FLOOR))))
    in_first = F.col("month") == F.lit(first)
    base = Window.partitionBy("column_name", "bin")  # one row per month
    cur = shares.withColumns({"_p": F.max(F.when(in_first, F.col("_share"))).over(base),
                              "_base_total": F.max(F.when(in_first, F.col("_total"))).over(base)})
    term = (F.col("_share") - F.col("_p")) * F.log(F.col("_share") / F.col("_p"))
    return cur.groupBy("month", "column_name").agg(
        F.sum(term).alias("psi"),
        F.coalesce(F.max("_base_total"), F.lit(0)).cast("bigint").alias("baseline_values"),
        F.coalesce(F.max("_total"), F.lit(0)).cast("bigint").alias("current_values"))


def data_drift(admissions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """PSI of the latest admission month against the earliest, per measure.

    The whole table is read once, for its months, and after that these two months only.
    """
    columns = columns or DRIFT_COLUMNS
    ranges = _month_ranges(admissions, columns)
    first, last = ranges.agg(F.min("month"), F.max("month")).first()
    ends = ranges.where(F.col("month").isin(first, last))
    return (_psi(admissions.where(_in_month(first) | _in_month(last)), ends, first, columns)
            .where(F.col("month") == F.lit(last)).select("column_name", "psi", "baseline_values", "current_values"))


def drift_by_month(admissions: DataFrame, columns: list[str] | None = None, limit: float = DRIFT_LIMIT) -> DataFrame:
    """PSI of each later month against the first, flagged when at least ``limit``."""
    columns = columns or DRIFT_COLUMNS
    ranges = _month_ranges(admissions, columns)
    first = ranges.agg(F.min("month")).first()[0]
    return _psi(admissions, ranges, first, columns).where(F.col("month") > F.lit(first)).select(
        "month", "column_name", "psi", (F.col("psi") >= F.lit(limit)).alias("drifted"))


def quality_verdicts(drift: DataFrame, compliance: DataFrame, complete: DataFrame) -> DataFrame:
    """Three verdict rows: largest PSI below 0.2, compliance and completeness minimums."""
    d = drift.agg(F.max("psi").alias("value")).select(
        F.lit("data_drift").alias("check"), "value", F.lit(DRIFT_LIMIT).alias("limit"),
        (F.col("value") < F.lit(DRIFT_LIMIT)).alias("passed"))
    c = compliance.where(F.col("topic") == "all").select(
        F.lit("schema_compliance_pct").alias("check"), F.col("compliance_pct").alias("value"),
        F.lit(COMPLIANCE_MIN_PCT).alias("limit"), (F.col("compliance_pct") >= F.lit(COMPLIANCE_MIN_PCT)).alias("passed"))
    k = complete.where(F.col("column_name") == "all").select(
        F.lit("completeness_pct").alias("check"), F.col("completeness_pct").alias("value"),
        F.lit(COMPLETENESS_MIN_PCT).alias("limit"),
        (F.col("completeness_pct") >= F.lit(COMPLETENESS_MIN_PCT)).alias("passed"))
    return d.unionByName(c).unionByName(k)
