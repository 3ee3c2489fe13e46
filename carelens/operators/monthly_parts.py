"""The enriched admissions as a table of monthly parts that is kept up to date.

A table is a folder with ``parts``, whose files never change once written, and ``versions``,
with one row per refresh that lists the parts making up the table. That row is written last and
as one file, so readers see the whole old or the whole new table, and a refresh that fails
leaves the old one. One refresh may run at a time. Parts that no version needs any more stay
until their owner deletes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelens.operators.admissions import add_bands, encode_flags, split_blood_pressure
from carelens.sources import sinks

MONTH = "admission_month"
PARTS = f"array<struct<{MONTH}: date, lines: bigint, digest: string, folder: string, written_in_run: int>>"
VERSIONS = f"run int, columns string, parts {PARTS}"


def enrich_lines(admissions: DataFrame) -> DataFrame:
    """The derived columns that depend on a line alone."""
    return add_bands(encode_flags(split_blood_pressure(admissions)))


def month_digests(admissions: DataFrame) -> DataFrame:
    """Lines per month and a digest of them that doesn't depend on their order.

    Two 64-bit hashes of each line are added up, so that repeated lines count as often as they
    occur. Whether a value is missing is hashed too, as hashes skip missing values.
    """
    values = [c for name in admissions.columns for c in (F.col(name), F.col(name).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return admissions.groupBy(F.trunc("admission_date", "month").alias(MONTH)).agg(
        F.count("*").alias("lines"), F.concat_ws(":", *sums).alias("digest"))


def newest_version(spark: SparkSession, table: str) -> Row | None:
    """The run, columns and parts of the table as it stands; None before its first refresh."""
    try:
        return spark.read.schema(VERSIONS).parquet(f"{table}/versions").orderBy(F.desc("run")).first()
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def refresh(admissions: DataFrame, table: str) -> DataFrame:
    """Bring the table in line with ``admissions``, writing only months whose lines changed.

    Returns the parts: month (NULL for lines without a date), lines and the run that last wrote
    it. Only this list, one entry per calendar month, passes through the driver. ``admissions``
    must not change while this runs, as it is read for the digests and again for changed months.
    """
    spark = admissions.sparkSession
    before = newest_version(spark, table)
    run = before.run + 1 if before else 1
    columns = enrich_lines(admissions).schema.json()
    kept = {p[MONTH]: p for p in before.parts} if before and before.columns == columns else {}
    folder = f"parts/{uuid.uuid4().hex}"

    parts, changed = [], []
    for month in month_digests(admissions).collect():
        old = kept.get(month[MONTH])
        if old and (old.lines, old.digest) == (month.lines, month.digest):
            parts.append(tuple(old))
        else:
            changed.append(month[MONTH])
            parts.append((*month, f"{folder}/{MONTH}={month[MONTH] or '__HIVE_DEFAULT_PARTITION__'}", run))

    if changed:
        month = F.trunc("admission_date", "month")
        wanted = month.isin([m for m in changed if m]) | (month.isNull() if None in changed else F.lit(False))
        # Rebalancing gives few files per month, and several tasks to a month with very many lines.
        lines = enrich_lines(admissions.where(wanted)).withColumn(MONTH, month).hint("rebalance", MONTH)
        sinks.write_parquet(lines, f"{table}/{folder}", partition_by=[MONTH])
    version = spark.createDataFrame([(run, columns, parts)], VERSIONS)
    sinks.write_parquet(version.coalesce(1), f"{table}/versions", mode="append")
    return version.select(F.inline("parts")).select(MONTH, "lines", "written_in_run")


def read_enriched(spark: SparkSession, table: str) -> DataFrame:
    """The whole table as of its newest version."""
    version = newest_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"{table} has not been written yet")
    schema = StructType.fromJson(json.loads(version.columns))
    if not version.parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/{p.folder}" for p in version.parts])
