"""Exact rank percentiles per group, computed without sorting any group in one task.

The rank rule: sort the n values ascending (equal values kept) and take the value
at zero-based position ``min(floor(n * p), n - 1)``; never interpolated.

Plan (all steps are shuffles of aggregated rows, never of a whole group):

1. count each distinct value per group (combined map-side, so a value repeated a
   billion times is one row);
2. map each value to an order-preserving bucket (about 0.02 % wide on a log scale) and
   total the counts per (group, bucket) -- some 10,000 rows for each factor of ten;
3. a running sum over that small table finds, per percentile, the bucket holding
   the target position and how many values lie below the bucket;
4. only the distinct values of those target buckets are ranked, to pick the value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per factor e of the value. One bucket is ranked in one task: of a billion different
# values within a factor of ten it holds about 100,000.
BUCKETS_PER_E = 4096
_OFFSET = 10_000_000   # keeps the negative, zero and positive bucket ranges apart
_TOP = 10 * _OFFSET   # +infinity and NaN (Spark orders NaN above every number)


def value_bucket(v: Column) -> Column:
    """A LONG that never decreases as ``v`` increases (Spark's double ordering).

    It is never NULL, and declared so: joins on it then add no filter of their own, and both
    sides can share one computation of the values.
    """
    scaled = F.floor(F.log(F.abs(v)) * F.lit(float(BUCKETS_PER_E)))
    bucket = (F.when(F.isnan(v), F.lit(_TOP + 1))
              .when(v == F.lit(math.inf), F.lit(_TOP))
              .when(v == F.lit(-math.inf), F.lit(-_TOP))
              .when(v > 0, F.lit(_OFFSET) + scaled)
              .when(v < 0, F.lit(-_OFFSET) - scaled))
    return F.coalesce(bucket, F.lit(0)).cast("long")


def rank_percentiles(df: DataFrame, keys: list[str], value: str,
                     probs: dict[str, float]) -> DataFrame:
    """Per group of ``keys``: ``measured`` (non-NULL values) and one column per entry
    of ``probs`` holding the exact rank percentile. Groups with no non-NULL value
    are absent; callers supply their own default."""
    v = F.col(value)
    counts = (df.where(v.isNotNull()).groupBy(*keys, value)
              .agg(F.count(F.lit(1)).alias("_cnt"))
              .withColumn("_bucket", value_bucket(F.col(value))))
    per_bucket = counts.groupBy(*keys, "_bucket").agg(F.sum("_cnt").alias("_bcnt"))
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = per_bucket.withColumns({
        "_n": F.sum("_bcnt").over(by_group),
        "_upto": F.sum("_bcnt").over(running),
    })
    targets = per_bucket.select(
        *keys, "_bucket", "_n", (F.col("_upto") - F.col("_bcnt")).alias("_below"), "_upto",
        F.explode(F.array(*[F.struct(F.lit(name).alias("_name"),
                                     F.least(F.floor(F.col("_n") * F.lit(float(p))), F.col("_n") - 1)
                                     .alias("_idx"))
                            for name, p in probs.items()])).alias("_t"),
    ).where((F.col("_t._idx") >= F.col("_below")) & (F.col("_t._idx") < F.col("_upto"))) \
     .select(*keys, "_bucket", "_n", "_below", F.col("_t._name").alias("_name"), F.col("_t._idx").alias("_idx"))
    cand = counts.join(targets, on=[*keys, "_bucket"], how="inner")
    within = Window.partitionBy(*keys, "_name").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cand = cand.withColumn("_pos_end", F.col("_below") + F.sum("_cnt").over(within))
    picked = cand.where((F.col("_pos_end") > F.col("_idx"))
                        & (F.col("_pos_end") - F.col("_cnt") <= F.col("_idx")))
    return picked.groupBy(*keys).agg(
        F.max("_n").alias("measured"),
        *[F.max(F.when(F.col("_name") == name, F.col(value))).cast("double").alias(name) for name in probs])
