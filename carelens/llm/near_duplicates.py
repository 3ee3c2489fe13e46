"""Near-duplicate documents from bottom-k sketches of one hash function.

A document is its set of word shingles, and its sketch the k smallest shingle hashes. Inverted
lists of retained values show which sketches overlap, the union of two sketches estimates
their similarity, and full sets confirm every link. Work stays linear in large groups:

* documents with equal sets are one node from the start;
* a document enters only the lists of its rarest retained values, of which similar documents
  must share one, so passages that many documents quote bring nobody together;
* in each list, all are compared with the member that has most in common with the others.
  What that leaves apart is compared further only where shingles that occur nowhere else
  don't rule a link out. Large lists are dealt into blocks for that, each pair of which can
  be another task's, and only links leave that step.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.llm.graphs import components, stored
from carelens.llm.ragged import NOT_SPACE, Texts, hashes, mix, runs, text_slices, windows

SKETCH_VALUES = 32
# Of two sketches of documents at the threshold, so many standard deviations fewer values
# than expected may agree; it happens once in several million such pairs.
_DEVIATIONS = 5.5
# Members of one hub that are compared with each other in blocks of about this size.
_BLOCK_ROWS = 100


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """The sorted different hashes of ``size`` consecutive words of each text.

    Words are runs of anything but white space, and A-Z count as a-z. A text of fewer words
    is one shingle; one without words has none.
    """
    found = runs(texts, NOT_SPACE)
    words = hashes(texts.data, found.starts, found.ends, ignore_case=True)
    shingles, starts = windows(words, found.first, size)
    first = np.searchsorted(starts, found.first)
    out = []
    for a, b, begin, end in zip(first[:-1], first[1:], found.first[:-1], found.first[1:]):
        if b == a and end > begin:
            some = np.array([end - begin], np.uint64)
            for k in range(begin, end):
                some = mix(some + words[k:k + 1])
            out.append(some)
        else:
            out.append(np.unique(shingles[a:b]))
    return out


def _sets(documents: DataFrame, id_column: str, text_column: str, size: int, sketch_only: bool) -> DataFrame:
    """Per row: ``id``, ``n`` shingles, a digest of the set, and the set or its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                sets = shingle_sets(texts, size)
                values = [s[:SKETCH_VALUES] if sketch_only else s for s in sets]
                ends = np.cumsum([0, *map(len, values)])
                # With the top bit flipped, signed numbers have the order of the unsigned hashes.
                signed = (np.concatenate(values) ^ np.uint64(1 << 63)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(signed))],
                    ["id", "n", "digest", "shingles"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("n", T.LongType()), T.StructField("digest", T.BinaryType()),
                           T.StructField("shingles", T.ArrayType(T.LongType()))])
    return rows.mapInArrow(run, schema)


def _shared_lists(nodes: DataFrame, least: float) -> DataFrame:
    """Inverted lists (``value``, ``id``, ``weight``) of the rarest retained values of each node.

    Nodes of which at least the share ``least`` of retained values agrees meet in a list.
    ``weight`` says how common a node's values are.
    """
    values = nodes.select("id", F.size("shingles").alias("kept"), F.explode("shingles").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("held")).where("held > 1")
    own = Window.partitionBy("id")
    return (values.join(common, "value")
            .withColumn("rank", F.row_number().over(own.orderBy("held", "value")) + F.col("kept") - F.count("*").over(own))
            .withColumn("weight", F.sum("held").over(own))
            .where(F.col("rank") <= F.col("kept") - F.ceil(F.col("kept") * least) + 1)
            .select("value", "id", "weight"))


def _hub_members(lists: DataFrame) -> DataFrame:
    """Different pairs of a list's most typical node (``hub``) and another of its nodes (``id``)."""
    hubs = lists.groupBy("value").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("hub"))
    return lists.join(hubs, "value").where("id != hub").select("hub", "id").distinct()


def _named(nodes: DataFrame, name: str, *columns: str) -> DataFrame:
    return nodes.select(F.col("id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])


def _maybe_similar(a: Column, b: Column, least: float) -> Column:
    """Whether enough of the smallest values of both sketches together are in each of them."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH_VALUES)
    return F.size(F.array_intersect(F.array_intersect(union, a), b)) >= least * F.size(union)


def _similar(a: Column, b: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    # 100 * shared >= percent * (n_a + n_b - shared), with the costly part stated once
    return (100 + percent) * F.size(F.array_intersect(a, b)) >= percent * (n_a + n_b)


def _links(documents: DataFrame, nodes: DataFrame, id_column: str, text_column: str, size: int, percent: int) -> DataFrame:
    share = percent / 100
    least = max(0.0, share - _DEVIATIONS * math.sqrt(share * (1 - share) / SKETCH_VALUES))
    members = stored(_hub_members(stored(_shared_lists(nodes, least), "lists")), "hub-members")

    wanted = members.select("id").union(members.select("hub")).distinct().withColumnRenamed("id", "_wanted")
    sets = stored(_sets(documents.join(stored(wanted, "wanted"), F.col(id_column) == F.col("_wanted"), "left_semi"),
                        id_column, text_column, size, sketch_only=False).drop("digest"), "sets")

    # Every member with its hub: sizes and sketches first, full sets for what they leave.
    near = (members.join(_named(nodes, "hub", "n", "shingles"), "hub").join(nodes.drop("digest"), "id")
            .where((100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n"))
                   & _maybe_similar(F.col("shingles"), F.col("hub_shingles"), least)).select("hub", "id"))
    first = stored(near.join(sets, "id").join(_named(sets, "hub", "n", "shingles"), "hub")
                   .where(_similar(F.col("shingles"), F.col("hub_shingles"), F.col("n"), F.col("hub_n"), percent))
                   .select("hub", "id"), "links")

    # Members of one hub that are still apart. A node can only be similar to nodes up to a
    # size that falls with the number of shingles it shares with no other node here.
    part = components(first).withColumnRenamed("node", "id")
    placed = members.join(part, "id", "left").select("hub", "id", F.coalesce("component", "id").alias("part"))
    apart = placed.groupBy("hub").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high").select("hub")
    placed = stored(placed.join(apart, "hub"), "apart")
    open_sets = sets.join(placed.select("id").distinct(), "id", "left_semi")
    alone = (open_sets.select("id", F.explode("shingles").alias("value")).groupBy("value")
             .agg(F.min("id").alias("id"), F.count("*").alias("held")).where("held = 1").groupBy("id").agg(F.count("*").alias("alone")))
    largest = (F.col("n") - F.coalesce("alone", F.lit(0))) * (100 + percent) / percent - F.col("n")
    rows = (placed.join(open_sets, "id").join(alone, "id", "left").withColumn("largest", largest))
    smallest = rows.groupBy("hub").agg(F.min("n").alias("smallest"))
    rows = stored(rows.join(smallest, "hub").where("largest >= smallest").select("hub", "id", "part", "n", "largest", "shingles"), "open")
    blocks = rows.groupBy("hub").agg(F.ceil(F.count("*") / _BLOCK_ROWS).alias("blocks"))
    dealt = (rows.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    a, b = dealt.alias("a"), dealt.alias("b")
    meet = (F.col("a.hub") == F.col("b.hub")) & (F.col("a.block") == F.col("b.other")) & (F.col("a.other") == F.col("b.block"))
    second = a.join(b, meet & (F.col("a.id") < F.col("b.id")) & (F.col("a.part") != F.col("b.part"))
                    & (F.col("a.n") <= F.col("b.largest")) & (F.col("b.n") <= F.col("a.largest"))
                    & _similar(F.col("a.shingles"), F.col("b.shingles"), F.col("a.n"), F.col("b.n"), percent))
    return first.union(second.select("a.id", "b.id"))


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          size: int = 5, percent: int = 80) -> DataFrame:
    """Per row: the id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``size``-word shingles have a Jaccard similarity
    of ``percent`` or more. ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks the document that has it. NULL and empty texts are linked with nothing.
    Rows are neither merged nor dropped: rows that repeat an id count as one document, and
    rows without an id join the group of their text but are never kept.
    """
    rows = stored(_sets(documents, id_column, text_column, size, sketch_only=True), "sketches")
    classes = stored(rows.where("n > 0 and id is not null").groupBy("digest")
                     .agg(F.min(F.struct("id", "n", "shingles")).alias("first")).select("digest", "first.*"), "classes")
    groups = components(_links(documents, classes, id_column, text_column, size, percent))
    named = (classes.select("digest", F.col("id").alias("first")).join(groups, F.col("first") == F.col("node"), "left")
             .select(F.col("digest").alias("_digest"), F.coalesce("component", "first").alias("component_id")))
    return (rows.join(named, F.col("digest") == F.col("_digest"), "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(False))))
