"""Near-duplicate documents from 64-bit fingerprints that differ in a few bits.

Each bit of a fingerprint is the majority of that bit over the hashes of a text's word
shingles. Fingerprints are compared by how many bits are set in each of their 16 segments:
a changed bit moves one of these counts by one, so the Manhattan distance of the counts is
never more than the number of different bits. The counts are the cells of a grid. Every
fingerprint enters its own cell and those one step away, and two that are at most two
steps apart meet in one. There, exact comparison goes by the values between them: fingerprints
that reach the same value by changing at most one bit differ in at most two.

A value can be reached from 65 fingerprints only, and a fingerprint reaches 65 values. So no
group grows with the data, however many near copies there are, and no pairs are formed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.llm.graphs import components, stored

SHINGLE_WORDS = 3
SEED = 42
SEGMENTS, SEGMENT_BITS = 16, 4

# A-Z to a-z, and all white space to spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))
_GAPS = re.compile(b"  +")
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None) -> int:
    """The unsigned 64-bit fingerprint of a text: 0 without words.

    Words are runs of anything but white space, and A-Z count as a-z. Shingles are runs of three
    words joined by single spaces, repeated ones included; a text of fewer words is one.
    """
    data = _GAPS.sub(b" ", (text or "").encode().translate(_PLAIN)).strip(b" ")
    if not data:
        return 0
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))[:max(1, len(gaps) + 2 - SHINGLE_WORDS)]
    ends = np.concatenate((gaps, [len(data)]))[-len(starts):]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), _HASHES_AT_ONCE):
        spans = zip(starts[at:at + _HASHES_AT_ONCE].tolist(), ends[at:at + _HASHES_AT_ONCE].tolist())
        values = np.array([xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py()) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, T.StructType([rows.schema["id"], T.StructField("fingerprint", T.LongType())]))


def segment_counts(value: Column) -> Column:
    """The number of bits set in each segment of four bits, packed in the segment's place."""
    lowest = F.lit(int("1" * SEGMENTS, 16)).cast("long")
    return reduce(Column.__add__, [F.shiftrightunsigned(value, k).bitwiseAND(lowest) for k in range(SEGMENT_BITS)])


def _near_cells(classes: DataFrame) -> DataFrame:
    """Each fingerprint in its own cell (``step`` 0) and in those that one more (1) or one
    fewer (-1) set bit in ``segment`` leads to."""
    steps = [(0, 0), *((k, step) for k in range(SEGMENTS) for step in (1, -1))]
    moves = F.array(*[F.struct(F.lit(k).alias("segment"), F.lit(step).alias("step"), F.lit(step << SEGMENT_BITS * k).cast("long").alias("move"))
                      for k, step in steps])
    rows = (classes.select("id", "fingerprint", segment_counts(F.col("fingerprint")).alias("own"), F.explode(moves).alias("to"))
            .select("id", "fingerprint", "own", "to.*"))
    left = F.call_function("shiftright", F.col("own"), SEGMENT_BITS * F.col("segment")).bitwiseAND(F.lit(15).cast("long"))
    return (rows.where((left + F.col("step")).between(0, SEGMENT_BITS))
            .select("id", "fingerprint", "segment", "step", (F.col("own") + F.col("move")).alias("cell")))


def _values_between(placed: DataFrame) -> DataFrame:
    """The values in its cells that each fingerprint reaches by changing one bit, or none."""
    bits = placed.select("id", "fingerprint", "segment", "step", F.explode(F.array(*map(F.lit, range(SEGMENT_BITS)))).alias("place"))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), SEGMENT_BITS * F.col("segment") + F.col("place"))
    is_set = F.col("fingerprint").bitwiseAND(one) != 0
    fits = F.when(F.col("step") == 0, F.col("place") == 0).otherwise(is_set == (F.col("step") < 0))
    return bits.where(fits).select("id", F.when(F.col("step") == 0, F.col("fingerprint"))
                                   .otherwise(F.col("fingerprint").bitwiseXOR(one)).alias("value"))


def _links(classes: DataFrame) -> DataFrame:
    """Links (``id``, ``to``) that join all fingerprints with at most two different bits."""
    placed = _near_cells(classes)
    shared = placed.groupBy("cell").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low != high")
    met = placed.join(stored(shared.select("cell"), "shared-cells"), "cell", "left_semi")
    return (_values_between(met).select("id", F.min("id").over(Window.partitionBy("value")).alias("to"))
            .where("id != to").distinct())


def fingerprint_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: the id, ``fingerprint`` as 16 hexadecimal digits, and ``component_id``.

    Documents are linked when their fingerprints differ in at most two bits, and
    ``component_id`` is the smallest id that links lead to, its own included. NULL, empty and
    blank texts have fingerprint 0 and are linked like any other. Rows are neither merged nor
    dropped: rows that repeat an id each have the group of their own text, and rows without an
    id join a group but never name it.
    """
    rows = stored(_fingerprints(documents, id_column, text_column), "fingerprints")
    classes = stored(rows.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")), "classes")
    # An id that is repeated with other texts may stand for several fingerprints; they stay apart.
    nodes = classes.select("fingerprint", F.struct("id", "fingerprint").alias("id"))
    groups = components(_links(nodes))
    named = (nodes.join(groups, F.col("id") == F.col("node"), "left")
             .select(F.col("fingerprint").alias("_fingerprint"), F.coalesce("component", "id")["id"].alias("component_id")))
    return (rows.join(named, F.col("fingerprint") == F.col("_fingerprint"), "left")
            .select(F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
