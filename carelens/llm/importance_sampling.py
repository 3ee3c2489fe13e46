"""Sampling documents by how much their words resemble a target text collection.

Words and word pairs are counted in hashed buckets, over all documents and over the target.
A bucket's gain is the logarithm of how much more often the target has it, and a
document's weight the mean gain of its features. Random Gumbel noise turns the highest
scores into a sample without replacement. The score that the last drawn document has is found
without sorting all: the median of each partition, weighted by how many candidates it still has,
is close enough to the overall median that every step discards at least a quarter of them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.graphs import stored

BUCKETS = 10_000
NOISE_SEED = 7
SCALE = 1000
#: So few candidates are sorted at once instead of being halved further.
FEW = 10_000
_WORDS_AT_ONCE = 1 << 16

# A-Z to a-z, and every ASCII character but letters and digits to a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def feature_buckets(text: str | None) -> Iterator[np.ndarray]:
    """The buckets of all words and pairs of consecutive words, in arrays of bounded size.

    Words are runs of ASCII letters and digits and all characters beyond ASCII; A-Z count as
    a-z. A pair is joined by one space. The bucket is the CRC-32 of the bytes, modulo 10,000.
    """
    words = (text or "").encode().translate(_PLAIN).split()
    before = []
    for at in range(0, len(words), _WORDS_AT_ONCE):
        part = words[at:at + _WORDS_AT_ONCE]
        single = list(map(crc32, part))
        pairs = [crc32(word, crc32(b" ", first)) for word, first in zip(part if before else part[1:], before + single)]
        before = single[-1:]
        yield np.array(single + pairs, np.uint32) % BUCKETS


def _counts(texts: DataFrame, text_column: str) -> np.ndarray:
    """How many features of all texts fall in each bucket; each task sends its sums only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for buckets in feature_buckets(text.as_py()):
                    total += np.bincount(buckets, minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    found = texts.select(text_column).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.collect():  # one row per bucket at most
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of target share over source share, one added to each count."""
    s_all, t_all = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(SCALE * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(name: str) -> int:
    """Gumbel noise in thousandths, the same for a name in every run."""
    h = int(hashlib.sha256(f"{NOISE_SEED}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-SCALE * math.log(-math.log((h + 0.5) / 2**32)))


def _scored(documents: DataFrame, gains: np.ndarray, id_column: str, text_column: str) -> DataFrame:
    """Per row: ``id``, ``n_words``, ``n_features``, ``weight`` and ``score``."""

    def score(name: str | None, text: str | None) -> tuple[int, int, int, int]:
        n = total = 0
        for buckets in feature_buckets(text):
            n += len(buckets)
            total += int(gains[buckets].sum())
        weight = total // n if n else 0
        return (n + 1) // 2, n, weight, weight + noise("" if name is None else name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [score(name.as_py(), text.as_py()) for name, text in zip(batch.column(1), batch.column(2))]
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["id", "n_words", "n_features", "weight", "score"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(id_column).cast("string").alias("name"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long, score long")


def nth_smallest(rows: DataFrame, column: str, n: int):
    """The ``n``-th smallest value of ``column`` (from 1), which holds numbers, text or dates and no NULL.

    Every step sends the driver the median of each partition's candidates and their number.
    The weighted median of these has at least a quarter of all candidates on either side,
    so the side without the wanted value is dropped. Candidates are written again
    whenever only an eighth is left, so all steps together read the rows a few times.
    """
    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [b.column(0) for b in batches if len(b)]
        if columns:
            values = pa.concat_arrays(columns).sort()
            yield pa.RecordBatch.from_arrays([values.slice((len(values) - 1) // 2, 1), pa.array([len(values)])], ["middle", "n"])

    left = rows.select(F.col(column).alias("v"))
    schema = f"middle {left.schema['v'].dataType.simpleString()}, n long"
    written = None
    while True:
        parts = left.mapInArrow(medians, schema).orderBy("middle").collect()  # one row per partition
        total = sum(p["n"] for p in parts)
        if total <= FEW:
            return left.orderBy("v").collect()[n - 1]["v"]
        if written and total * 8 <= written:
            left, written = stored(left, "candidates"), total
        written = written or total
        half = np.cumsum([p["n"] for p in parts])
        pivot = parts[int(np.searchsorted(half, total / 2))]["middle"]
        below, equal = left.agg(F.count_if(F.col("v") < F.lit(pivot)), F.count_if(F.col("v") == F.lit(pivot))).first()
        if below < n <= below + equal:
            return pivot
        left = left.where(F.col("v") < F.lit(pivot) if n <= below else F.col("v") > F.lit(pivot))
        n = n if n <= below else n - below - equal


def _ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their place in ``order`` as ``rank`` (from 1), sorted in parts."""
    place = F.monotonically_increasing_id()  # the partition, and 33 bits for the row in it
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place), "winners")
    part = F.shiftright("_place", 33)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    return (rows.join(F.broadcast(starts), part == F.col("_part"))
            .withColumn("rank", F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
            .drop("_place", "_part", "_start"))


def importance_sample(documents: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: the id, ``n_features``, ``weight``, ``score`` and ``rank`` in the sample.

    ``target`` has the texts to resemble in a column of the same name. Of the N rows with
    at least ``min_words`` words, those with the highest scores are drawn, ``percent`` of N
    rounded down; equal scores go to the smaller id, and rows without an id come last. ``rank``
    counts them from 1 and is NULL for all others. NULL and empty texts have weight 0. Rows are
    neither merged nor dropped; rows that repeat an id have equal noise.
    """
    gains = bucket_gains(_counts(documents, text_column), _counts(target, text_column))
    scored = stored(_scored(documents, gains, id_column, text_column), "scores")
    fits = F.col("n_words") >= min_words
    wanted = scored.where(fits).count() * percent // 100
    columns = [F.col("id").alias(id_column), "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    # Scores first, then the ids of those that share the last score.
    last = -nth_smallest(scored.where(fits).select((-F.col("score")).alias("v")), "v", wanted)
    drawn = fits & (F.col("score") > last)
    ties = scored.where(fits & (F.col("score") == last) & F.col("id").isNotNull())
    open_places = wanted - scored.where(drawn).count()
    tied = F.col("score") == last
    if open_places <= ties.count():
        tied &= F.coalesce(F.col("id") <= F.lit(nth_smallest(ties, "id", open_places)), F.lit(False))
    drawn = fits & ((F.col("score") > last) | tied)
    # Repeated rows can share the last place; those beyond it are not drawn.
    ranked = _ranked(scored.where(drawn), F.desc("score"), F.asc_nulls_last("id"), F.asc("weight"), F.asc("n_features"))
    ranked = ranked.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
    return ranked.union(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
