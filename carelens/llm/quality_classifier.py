"""Document grades by ordinal regression: one score for a text, ordered thresholds for grades.

Texts are sets of hashed words and punctuation runs. All grades share one weight per bucket;
the chance of at least a grade is the logistic function of the score minus that grade's
threshold, so the chances of higher grades never exceed those of lower ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.llm.ragged import ALPHANUMERIC, NOT_SPACE, Texts, hashes, runs, text_slices

BITS = 18
#: Bytes of a word's beginnings, which inflected and compound forms share.
BEGINNINGS = (7,)
#: Rated texts, and characters in them, that the model is fitted on.
SAMPLE_TEXTS = 12_000
SAMPLE_CHARS = 100_000_000
EPOCHS = 6

_ALPHA, _BETA, _L1, _L2 = 1.0, 1.0, 8.0, 1.0
_THRESHOLD_STEP = 0.02


class Model(NamedTuple):
    """``weights`` per bucket; grade k + 1 or better has the threshold ``thresholds[k]``."""

    weights: np.ndarray
    thresholds: np.ndarray


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _buckets(texts: Texts) -> list[np.ndarray]:
    """The different buckets of each text; a word has several, for itself and its beginnings."""
    words, marks = runs(texts, ALPHANUMERIC), runs(texts, NOT_SPACE & ~ALPHANUMERIC)
    bucket = lambda starts, ends: (hashes(texts.data, starts, ends, True) >> np.uint64(64 - BITS)).astype(np.int32)
    a = np.stack([bucket(words.starts, words.ends)] + [bucket(words.starts, np.minimum(words.ends, words.starts + n)) ^ n
                                                       for n in BEGINNINGS], 1)
    b = bucket(marks.starts, marks.ends)
    return [np.unique(np.concatenate([a[i:j].ravel(), b[k:m]]))
            for i, j, k, m in zip(words.first[:-1], words.first[1:], marks.first[:-1], marks.first[1:])]


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            found = pa.array([b.tobytes() for b in _buckets(texts)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first_row, len(texts)), found],
                                             ["grade", "buckets"])


def fit(rows: list[tuple[int, np.ndarray]], grades: int) -> Model:
    """A model from (grade, different buckets); grades count from 0."""
    lead, squares = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at):
        z, n = lead[at], squares[at]
        return -np.sign(z) * np.maximum(np.abs(z) - _L1, 0) / ((_BETA + np.sqrt(n)) / _ALPHA + _L2)

    held = np.bincount([g for g, _ in rows], minlength=grades) + 1.0
    above = held[::-1].cumsum()[::-1][1:] / held.sum()
    edges = np.log((1 - above) / above)
    order = np.random.default_rng(11)
    for _ in range(EPOCHS):
        for k in order.permutation(len(rows)):
            grade, at = rows[k]
            w = weights(at)
            below = np.concatenate([[0.0], _sigmoid(edges - w.sum()), [1.0]])
            low, high = below[grade], below[grade + 1]
            error = 1 - low - high
            grown = squares[at] + error ** 2
            lead[at] += error - (np.sqrt(grown) - np.sqrt(squares[at])) / _ALPHA * w
            squares[at] = grown
            own = max(high - low, 1e-6)
            if grade < grades - 1:
                edges[grade] += _THRESHOLD_STEP * high * (1 - high) / own
            if grade:
                edges[grade - 1] -= _THRESHOLD_STEP * low * (1 - low) / own
            edges = np.maximum.accumulate(edges)
    return Model(weights(slice(None)).astype(np.float32), edges)


def train(rated: DataFrame, grades: int, id_column: str = "doc_id", text_column: str = "text",
          grade_column: str = "grade", sample: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS,
          length_column: str | None = None) -> Model:
    """A model of ``grade`` (0 to ``grades - 1``), fitted on a bounded sample of rated texts.

    The sample holds at most about ``sample`` texts and ``sample_chars`` characters. It is
    chosen by a hash of the id, so it is the same in every run. Rows without text or grade are
    left out; without any rows every text gets the same grade. Where ``rated`` comes from a join, a
    ``length_column`` with the characters of each text spares it the texts outside the sample.
    """
    rows = rated.select(F.xxhash64(id_column).alias("draw"), F.col(grade_column).cast("int").alias("grade"),
                        F.col(text_column).alias("text"), (F.col(length_column) if length_column else F.length(text_column)).alias("chars")
                        ).where(F.col("grade").isNotNull() & F.col("text").isNotNull())
    rated_texts = rows.agg(F.count("*").alias("texts"), F.sum("chars").alias("chars")).first()
    share = min(1.0, sample / max(1, rated_texts["texts"]), sample_chars / max(1, rated_texts["chars"] or 0))
    some = rows.where(F.pmod("draw", F.lit(1_000_003)) < int(share * 1_000_003))
    got = some.select("grade", "text").mapInArrow(_vectors, "grade int, buckets binary").collect()
    return fit(sorted(((r["grade"], np.frombuffer(r["buckets"], np.int32)) for r in got),
                      key=lambda v: (v[0], v[1].tobytes())), grades)


def grade_documents(documents: DataFrame, model: Model, keep: list[str] | None = None,
                    text_column: str = "text") -> DataFrame:
    """The ``keep`` columns (``doc_id`` by default) with ``expected_grade`` and ``at_least``.

    ``at_least[k]`` is the chance of grade k + 1 or better. Whole texts are read; a NULL
    text is graded as an empty one. Rows are neither merged nor dropped.
    """
    keep = keep or ["doc_id"]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        for batch in batches:
            for texts in text_slices(batch.column(len(keep))):
                score = np.array([weights[b].sum(dtype=np.float64) for b in _buckets(texts)])
                chance = _sigmoid(score[:, None] - thresholds)
                ends = pa.array(np.arange(len(texts) + 1) * len(thresholds), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(texts.first_row, len(texts)).columns[:-1], pa.array(chance.sum(1)),
                     pa.ListArray.from_arrays(ends, pa.array(chance.ravel()))],
                    [*batch.schema.names[:-1], "expected_grade", "at_least"])

    rows = documents.select(*keep, F.col(text_column).alias("_text"))
    schema = T.StructType([*rows.schema[:-1], T.StructField("expected_grade", T.DoubleType()),
                           T.StructField("at_least", T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(run, schema)
