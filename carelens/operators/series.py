"""Order-dependent operators over long series, split into time buckets.

A plain window ``partitionBy(key).orderBy(time)`` sends a whole key to one task,
which fails when one key (a clearing account, a busy service) holds a large share
of the rows. These helpers window over ``(key, time bucket)`` instead -- a group is
bounded by the key's rate times the bucket width -- and carry what crosses a
bucket boundary through a small per-bucket summary table (one row per key and
non-empty bucket). The summary is a grouped aggregate of the input, combined
map-side, so its shuffle carries one row per (key, bucket) per task, not the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_of(micros: Column, width_us: int) -> Column:
    return F.floor(micros / F.lit(width_us)).cast("long")


def position(df: DataFrame, keys: list[str], order: list[str], bucket: str, out: str) -> DataFrame:
    """Zero-based position of each row within its key in ``order`` (the first column
    of ``order`` determines ``bucket``); an exact global row number."""
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order)
    local = df.withColumn("_rn_local", F.row_number().over(in_bucket) - 1)
    summary = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_in_bucket"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(*keys, bucket, F.coalesce(F.sum("_in_bucket").over(earlier), F.lit(0))
                             .alias("_offset"))
    return (local.join(offsets, on=[*keys, bucket], how="inner")
            .withColumn(out, (F.col("_offset") + F.col("_rn_local")).cast("long"))
            .drop("_offset", "_rn_local"))


def previous(df: DataFrame, keys: list[str], order: list[str], bucket: str,
             carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each column of ``carry``: its value on the previous row
    of the same key in ``order`` (NULL on the key's first row).

    With sparse rows the summary is nearly as long as ``df``, so it is never broadcast."""
    payload = F.struct(*[F.col(c).alias(c) for c in carry])
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order)
    local = df.withColumn("_prev_local", F.lag(payload).over(in_bucket))
    last = df.groupBy(*keys, bucket).agg(
        F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], payload.alias("_p")))
        .alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy(bucket)
    carried = last.select(*keys, bucket, F.lag(F.col("_last._p")).over(earlier).alias("_prev_bucket"))
    joined = local.join(carried.hint("merge"), on=[*keys, bucket], how="inner")
    prev = F.coalesce(F.col("_prev_local"), F.col("_prev_bucket"))
    return joined.withColumns({prefix + c: prev[c] for c in carry}).drop("_prev_local", "_prev_bucket")


def running_sum(df: DataFrame, keys: list[str], order: list[str], bucket: str, value: str,
                out: str) -> DataFrame:
    """Sum of ``value`` over the key's rows up to and including this one in ``order``."""
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("_sum_local", F.sum(value).over(in_bucket))
    summary = df.groupBy(*keys, bucket).agg(F.sum(value).alias("_in_bucket"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(*keys, bucket, F.coalesce(F.sum("_in_bucket").over(earlier), F.lit(0))
                             .alias("_offset"))
    return (local.join(offsets, on=[*keys, bucket], how="inner")
            .withColumn(out, F.col("_offset") + F.col("_sum_local"))
            .drop("_offset", "_sum_local"))
