"""Reading the warehouse tables and the admissions export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens import schemas

# A nullValue that never occurs in text: only unquoted empty fields read as NULL.
NO_NULL_MARKER = "\u0000"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``; Spark prunes and pushes down."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_admissions_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The admissions export: CSV with a header, bound to the fixed schema.

    Fields that do not parse as their column's type become NULL (PERMISSIVE mode),
    and text keeps its surrounding white space. An unquoted empty field is NULL and
    a quoted empty field ("") is empty text, so the two stay apart. With ``multi_line``
    quoted text may hold line breaks; each file is then read by one task.
    """
    return (spark.read.schema(schemas.ADMISSIONS)
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("multiLine", multi_line)
            .option("nullValue", NO_NULL_MARKER)
            .option("dateFormat", "yyyy-MM-dd")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A CSV file with a header and inferred types (an extra pass over the data);
    ``multi_line`` as in :func:`read_admissions_csv`."""
    return (spark.read.option("header", True).option("inferSchema", True).option("dateFormat", "yyyy-MM-dd")
            .option("multiLine", multi_line).csv(path))
