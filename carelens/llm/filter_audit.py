"""What each of several filters removes, in every order they can be applied in.

A document fails a set of filters, whatever their order. So documents are counted once per set,
and orders are paths through the lattice of filter subsets: a state is what has been applied
so far, an edge applies one more. An edge removes the documents that fail its filter and none
of its state. Counting the paths from the start to a state and from there to the end tells how
many orders use an edge; its removals times that number add up to the filter's Shapley
value. Single orders read their steps from the same edges.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Counts of an edge, and what they count.
COUNTS = {"kept": "failed & (state | bit) = 0", "removed": "failed & state = 0 and failed & bit > 0",
          "redundant": "failed & state > 0 and failed & bit > 0", "unique_fails": "failed = bit"}


def path_counts(filters: int) -> list[list[int]]:
    """How many orders of all filters leave each state (a bit set) by each filter.

    The paths that reach a state are counted forwards and those that leave it backwards.
    """
    states = range(1 << filters)
    to, on = [1] + [0] * (len(states) - 1), [0] * (len(states) - 1) + [1]
    for state in states:
        for k in range(filters):
            if state >> k & 1:
                to[state] += to[state ^ 1 << k]
    for state in reversed(states):
        for k in range(filters):
            if not state >> k & 1:
                on[state] += on[state | 1 << k]
    return [[to[state] * on[state | 1 << k] if not state >> k & 1 else 0 for k in range(filters)] for state in states]


def audit_orders(failed: DataFrame, names: str, marks: list[str]) -> DataFrame:
    """Per part, order of the filters and step: what the step's filter removes, and its part in all.

    ``failed`` has a ``part``, the bit set ``failed`` of the filters that the documents fail, their number
    ``n`` and numbers of documents to watch in the columns ``marks``. ``names`` has one letter
    per filter, the first for bit 0. Returns ``part``, ``filter_order``, ``step``, ``kept``, ``removed``,
    ``redundant``, ``unique_fails``, ``<mark>_lost`` for each mark, and ``shapley``.
    """
    spark, orders = failed.sparkSession, path_counts(len(names))
    edges = F.array(*[F.struct(F.lit(state).alias("state"), F.lit(1 << k).alias("bit"), F.lit(orders[state][k]).cast("long").alias("orders"))
                      for state in range(1 << len(names)) for k in range(len(names)) if not state >> k & 1])
    sums = [F.sum(F.when(F.expr(rule), F.col("n")).otherwise(0)).alias(name) for name, rule in COUNTS.items()]
    lost = [F.sum(F.when(F.expr(COUNTS["removed"]), F.col(m)).otherwise(0)).alias(f"{m}_lost") for m in marks]
    # At most one row per part and set of filters, whatever the number of documents.
    sets = failed.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ["n", *marks]])
    found = sets.select("*", F.explode(edges).alias("edge")).select("*", "edge.*").groupBy("part", "state", "bit", "orders").agg(*sums, *lost)
    shapley = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "bit"))
    steps = [("".join(names[k] for k in order), i + 1, sum(1 << k for k in order[:i]), 1 << order[i])
             for order in permutations(range(len(names))) for i in range(len(names))]
    listed = spark.createDataFrame(steps, "filter_order string, step int, state int, bit int")
    return (found.withColumn("shapley", shapley).join(F.broadcast(listed), ["state", "bit"])
            .select("part", "filter_order", "step", *COUNTS, *[f"{m}_lost" for m in marks], "shapley"))


def failed_filters(rules: list[Column]) -> Column:
    """The bit set of the rules that hold."""
    return reduce(Column.__add__, [F.when(rule, 1 << k).otherwise(0) for k, rule in enumerate(rules)], F.lit(0))


def count_failures(documents: DataFrame, rules: list[Column], labels: DataFrame, part_column: str = "lang",
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents per ``part`` and set of failed filters, the input of :func:`audit_orders`.

    The rules depend on the text alone. One more filter follows them: a text fails it when a row
    with a smaller id has the same text, NULL counting as empty. Rows without an id count as
    the largest. ``labels`` has ids and BOOLEAN marks to watch; NULL and missing labels
    count as false, and one of several labels of an id is enough. A NULL part becomes empty text.
    Rows of equal texts are counted together before they meet, so a text may be
    repeated in any share of the documents.
    """
    marks = [c for c in labels.columns if c != id_column]
    marked = labels.groupBy(F.col(id_column).alias("_id")).agg(*[F.max(m).alias(m) for m in marks])
    rows = documents.select(F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"), F.col(id_column).alias("id"),
                            F.unhex(F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256)).alias("digest"),
                            failed_filters(rules).alias("failed"))
    rows = rows.join(marked, F.col("id") == F.col("_id"), "left").select(
        "part", "digest", "failed", F.struct(F.col("id").isNull().alias("no_id"), "id").alias("id"),
        *[F.coalesce(m, F.lit(False)).alias(m) for m in marks])
    keys = ["digest", "part", "failed", *marks]
    by_id = rows.groupBy(*keys, "id").agg(F.count("*").alias("n"))
    groups = by_id.groupBy(*keys).agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("least"))
    is_first = F.col("least.id") == F.min("least.id").over(Window.partitionBy("digest"))
    groups = groups.select("part", "failed", *marks, "n", F.when(is_first, F.col("least.n")).otherwise(0).alias("first"))
    kinds = F.array(F.struct("failed", F.col("first").alias("n")),
                    F.struct((F.col("failed") + (1 << len(rules))).alias("failed"), (F.col("n") - F.col("first")).alias("n")))
    return (groups.select("part", *marks, F.explode(kinds).alias("kind")).select("part", "kind.*", *marks)
            .groupBy("part", "failed").agg(F.sum("n").alias("n"), *[F.sum(F.when(F.col(m), F.col("n")).otherwise(0)).alias(m) for m in marks]))
