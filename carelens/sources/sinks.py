"""Sinks: Parquet tables, CSV exports, JSON documents and run metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Sinks never delete what is already at a path: writing to an existing folder is an
# error unless the caller appends. Jobs write each run into a fresh folder.
ERROR_IF_EXISTS = "errorifexists"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = ERROR_IF_EXISTS) -> None:
    """Write a Parquet table to ``path`` (a new folder unless ``mode='append'``)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


CSV_FILE_ROWS = 500_000


def write_csv(df: DataFrame, path: str, mode: str = ERROR_IF_EXISTS) -> None:
    """Write a CSV export with a header; text is written exactly (no trimming) and an
    empty text stays distinguishable from NULL. Files have a bounded number of rows, as one
    task reads a whole file where text may hold line breaks."""
    (df.write.mode(mode).option("header", True).option("maxRecordsPerFile", CSV_FILE_ROWS)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd").csv(path))


def write_json(df: DataFrame, path: str, mode: str = ERROR_IF_EXISTS) -> None:
    """Write a JSON-lines document; NULL fields are kept as JSON null and
    timestamps keep their microseconds."""
    (df.write.mode(mode).option("ignoreNullFields", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))


def append_run_metrics(spark: SparkSession, path: str, run_id: str, stage: str,
                       metrics: dict[str, float | int | str | None]) -> None:
    """Append (run_id, stage, name, value, recorded_at) rows to the run-metrics table.

    Values are stored as text with a numeric copy where they are numbers, so
    parameters and measures share one long table.
    """
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(run_id, stage, k, None if v is None else str(v),
             float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None, now)
            for k, v in metrics.items()]
    df = spark.createDataFrame(rows, "run_id string, stage string, name string, value string, "
                                     "numeric_value double, recorded_at timestamp")
    df.write.mode("append").parquet(path)
