"""Mixing sources to target weights with hash thresholds.

Every document has a fixed place on a hash line. Sizes are summed by source and slice of
that line, the slice in which a source's budget runs out is found from the running sums, and
only that slice is cut into finer ones. What remains is one threshold per source, so documents
are chosen by a filter; they are never sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.graphs import stored

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3

_LINE_BITS = 60
_LEVEL_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: ``source_size`` and its ``target``, a share of the total size.

    Sources take ``weights`` in turn, in code point order with NULL last. A target stops at
    ``max_repeats`` times its source's size, and the excess goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))  # one row per source
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1))
               .withColumn("most", F.col("source_size") * max_repeats))
    # In order of what stops them first, a source is full if the level that the rest of the
    # total gives to it and all later ones exceeds its stop; the first that isn't sets the level.
    before = everything.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    return (sources.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
            .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("full"), F.col("most").cast("double"))
                    .otherwise(F.col("level") * F.col("weight")).alias("target")))


def _join_source(rows: DataFrame, told: DataFrame) -> DataFrame:
    """Rows with what is told of their source; NULL is a source like others."""
    return rows.join(told.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _slice(level: int) -> Column:
    return F.shiftright("place", _LINE_BITS - _LEVEL_BITS * (level + 1))


def _thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source: the last slice of the hash line that its budget reaches (``edge`` to ``end``).

    ``left`` of the budget remains for the documents in it, which are ``held`` words long.
    """
    told = budgets
    for level in range(_LINE_BITS // _LEVEL_BITS):
        rows = _join_source(sizes, told)
        if level:
            rows = rows.where(_slice(level - 1) == F.col("edge"))
        sums = (rows.groupBy("source", _slice(level).alias("slice"))
                .agg(F.sum("size").alias("held"), F.count_if(F.col("size") > 0).alias("rows"), F.max("left").alias("left")))
        upto = F.sum("held").over(Window.partitionBy("source").orderBy("slice"))
        cut = F.struct("slice", (F.col("left") - F.col("upto") + F.col("held")).alias("left"), "held", "rows")
        told = stored(sums.withColumn("upto", upto).where("upto > left").groupBy("source").agg(F.min(cut).alias("cut"))
                      .select("source", "cut.left", F.col("cut.slice").alias("edge"), "cut.held", "cut.rows"), "thresholds")
        if not told.where("rows > 1").head(1):
            break
    width = 1 << (_LINE_BITS - _LEVEL_BITS * (level + 1))
    return told.select("source", "left", "held", (F.col("edge") * width).alias("edge"), ((F.col("edge") + 1) * width).alias("end"))


def mix_sources(documents: DataFrame, id_column: str = "doc_id", source_column: str = "source",
                size_column: str = "size", weights: tuple[int, ...] = WEIGHTS,
                max_repeats: int = MAX_REPEATS, keep: list[str] | None = None) -> DataFrame:
    """Per row: the id, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.

    With ``keep``, those columns of the documents stand in place of the first two.
    ``taken`` words of the document go into the mix, read from its first word and over again
    after the last, at most ``max_repeats`` times. A source gives whole repeats of all its
    documents and once more those on the first part of the hash line; the document at the
    threshold gives what is missing, so a source's words sum up to its ``target``, rounded
    down. Ids and sizes alone decide, and reruns agree. A NULL size counts as 0, NULL
    sources are one source, and rows that repeat an id at the threshold share what is left.
    """
    place = F.shiftrightunsigned(F.xxhash64(id_column), 64 - _LINE_BITS)
    rows = documents.select(*[F.col(c).alias(f"kept_{c}") for c in keep or []], F.col(id_column).alias("id"),
                            F.col(source_column).alias("source"),
                            F.coalesce(F.col(size_column).cast("long"), F.lit(0)).alias("size"), place.alias("place"))
    sizes = stored(rows.select("id", "source", "size", "place"), "sizes")
    targets = stored(source_targets(sizes, weights, max_repeats)
                     .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))), "targets")
    budgets = targets.select("source", F.floor(F.col("target") - F.col("whole") * F.col("source_size")).alias("left"))
    # Written, so that its size is known before the join: documents stay where they are.
    told = stored(targets.join(_thresholds(sizes, budgets).withColumnRenamed("source", "_source"),
                               F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"), "thresholds")
    once_more = (F.when(F.col("place") < F.col("edge"), F.col("size"))
                 .when(F.col("place") < F.col("end"), F.floor(F.col("left") * F.col("size") / F.col("held"))).otherwise(0))
    named = [F.col(f"kept_{c}").alias(c) for c in keep] if keep else [F.col("id").alias(id_column), F.col("source")]
    return _join_source(rows if keep else sizes, told).select(
        *named, "size", "source_size", "target", (F.col("whole") * F.col("size") + once_more).alias("taken"))
