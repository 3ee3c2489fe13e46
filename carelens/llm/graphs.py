"""Tables written on the way, and connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read from there.

    Later steps neither repeat the work nor depend on the executors that did it.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` that isn't its component's smallest.

    ``links`` has two columns of one ordered type; directions, repeated links, links of a
    node to itself and NULLs don't matter. Each round points all larger neighbours of a node
    to its smallest one, then all smaller neighbours too, until only stars are left; the
    number of rounds grows with the logarithm of the longest path. A node with very many links is
    reduced before it is shuffled, and its rows can be split in the joins.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    edges, before = stored(edges.distinct(), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.withColumnRenamed("to", "component")
        before = now
        # Larger neighbours go to the smallest of a node's neighbourhood.
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        large = (both.where("to > node").join(least, "node")
                 .select(F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct())
        # Smaller neighbours and the node itself go to the smallest.
        large = stored(large, "links")
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to"))
        edges = stored(small.where("node != to").distinct(), "links")
