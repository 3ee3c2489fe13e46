"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed n-grams of one to three letters. Document frequencies
cover all training texts. The weights are fitted on a bounded sample by the follow-the-
regularised-leader rule with L1 and L2 penalties, which leaves most of them zero, and a
temperature fitted on texts kept out of that makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.llm.ragged import Texts, text_slices

UNDETERMINED = "und"
BITS = 15
#: Labelled texts, and characters in them, that the weights and the temperature are fitted on, over all languages.
SAMPLE_TEXTS = 3000
SAMPLE_CHARS = 100_000_000
EPOCHS = 4
#: Bytes of text looked at together; each takes up to a few hundred bytes of memory for its n-grams.
SLICE_BYTES = 1 << 18

_SCALE = 8.0  # lengthens the vectors of relative frequencies to suit the learning rate
_ALPHA, _BETA, _L1, _L2 = 0.5, 1.0, 0.02, 0.01
_FACTORS = [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D]


class Model(NamedTuple):
    """``weights`` is (n-gram buckets, languages), with IDF and temperature multiplied in."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each character its lower-case letter, or 0 for what is no letter."""
    small = (c.lower() if c.isalpha() else "\0" for c in map(chr, range(0x110000)))
    return np.fromiter((ord(s) if len(s) == 1 else ord(s[0]) for s in small), np.uint32, 0x110000)


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams in the order of their texts, and where each text begins.

    A run of other characters counts as one gap, which n-grams may begin or end with.
    """
    points = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=begins[1:])
    first = begins[texts.offsets]
    letters = _letters()[points]
    edge = np.zeros(len(letters) + 1, bool)
    edge[first] = True
    used = letters > 0
    used[1:] |= letters[:-1] > 0
    used |= edge[:-1]
    letters, kept = letters[used], np.append(0, np.cumsum(used))
    first = kept[first]
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    out = np.zeros((len(letters), 3), np.uint32)
    value = np.zeros(len(letters), np.uint32)
    for n, factor in enumerate(_FACTORS):
        size = len(letters) - n
        if size <= 0:
            break
        value = (value[:size] + letters[n:]) * np.uint32(factor)
        value ^= value >> np.uint32(15)
        inside = text[n:] == text[:size]
        out[:size, n] = np.where(inside & (letters[:size] + letters[n:] > 0), (value >> np.uint32(32 - BITS)) + 1, 0)
    flat = out.ravel()
    some = flat > 0
    counts = np.append(0, np.cumsum(some))
    return (flat[some] - 1).astype(np.int64), counts[first * 3]


def _text_batches(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    for batch in batches:
        for texts in text_slices(batch.column(column), SLICE_BYTES):
            yield batch.slice(texts.first_row, len(texts)), texts


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, n = np.zeros(1 << BITS, np.int64), 0
    for _, texts in _text_batches(batches, 0):
        grams, first = _grams(texts)
        for start, end in zip(first[:-1], first[1:]):
            has = np.zeros(1 << BITS, bool)
            has[grams[start:end]] = True
            found += has
        n += len(texts)
    if n:
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(found[some], n))],
                                         ["bucket", "texts"])


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in _text_batches(batches, 1):
        grams, first = _grams(texts)
        both = [np.unique(grams[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([b.astype(np.int32).tobytes() for b, _ in both], pa.binary()),
             pa.array([(n / max(1, n.sum())).astype(np.float32).tobytes() for _, n in both], pa.binary())],
            ["language", "buckets", "shares"])


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_weights(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases from (class, buckets, values) by follow-the-regularised-leader."""
    bias = 1 << BITS
    lead, squares = np.zeros((bias + 1, classes)), np.zeros((bias + 1, classes))

    def weights(at):
        z, n = lead[at], squares[at]
        return -np.sign(z) * np.maximum(np.abs(z) - _L1, 0) / ((_BETA + np.sqrt(n)) / _ALPHA + _L2)

    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for k in order.permutation(len(rows)):
            own, at, values = rows[k]
            at, values = np.append(at, bias), np.append(values, 1.0)
            w = weights(at)
            error = _softmax(values @ w)
            error[own] -= 1
            gradient = values[:, None] * error
            grown = squares[at] + gradient ** 2
            lead[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / _ALPHA * w
            squares[at] = grown
    w = weights(slice(None))
    return w[:-1], w[-1]


def fit_temperature(scores: np.ndarray, own: np.ndarray) -> float:
    """The divisor of the scores under which the right classes are most likely."""
    tried = np.geomspace(0.25, 8, 101)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(own)), own] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def train(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          language_column: str = "lang", sample: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> Model:
    """A model of the languages in ``labelled``; rows without text or language are left out.

    All texts give document frequencies. Weights and temperature come from at most about
    ``sample`` texts and ``sample_chars`` characters, chosen by a hash of the id and spread
    evenly over the languages, so the driver's share of the work does not grow with the table.
    """
    rows = labelled.select(F.xxhash64(id_column).alias("draw"), F.col(language_column).alias("language"),
                           F.col(text_column).alias("text")).dropna()
    sizes = rows.groupBy("language").agg(F.count("*").alias("texts"), F.sum(F.length("text")).alias("chars"))
    counts = {r["language"]: r for r in sizes.collect()}
    languages = sorted(counts)
    if not languages:
        return Model([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0, np.float32))
    frequency = (rows.select("text").mapInArrow(_document_frequencies, "bucket long, texts long")
                 .groupBy("bucket").agg(F.sum("texts")).collect())
    found = np.zeros((1 << BITS) + 1)
    for bucket, texts in frequency:
        found[bucket] = texts
    idf = np.log((1 + found[-1]) / (1 + found[:-1])) + 0.1

    share = F.create_map(*[F.lit(x) for name in languages
                           for x in (name, min(1.0, sample / len(languages) / counts[name]["texts"],
                                           sample_chars / len(languages) / max(1, counts[name]["chars"])))])
    some = rows.where(F.pmod("draw", F.lit(1_000_003)) < share[F.col("language")] * 1_000_003)
    got = some.select("language", "text").mapInArrow(_vectors, "language string, buckets binary, shares binary").collect()
    number = {name: k for k, name in enumerate(languages)}
    vectors = sorted(((number[r["language"]], np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["shares"], np.float32))
                      for r in got), key=lambda v: (v[0], v[1].tobytes(), v[2].tobytes()))
    vectors = [(own, at, _SCALE * values * idf[at]) for own, at, values in vectors]
    apart = [k for k in range(len(vectors)) if k % 5 == 4]
    weights, bias = fit_weights([v for k, v in enumerate(vectors) if k % 5 != 4], len(languages))
    temperature = 1.0
    if apart:
        scores = np.array([vectors[k][2] @ weights[vectors[k][1]] + bias for k in apart])
        temperature = fit_temperature(scores, np.array([vectors[k][0] for k in apart]))
    weights = weights * (_SCALE * idf / temperature)[:, None]
    return Model(languages, weights.astype(np.float32), (bias / temperature).astype(np.float32))


def predict(model: Model, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The index of the likeliest language of each text (-1 without letters) and its probability."""
    grams, first = _grams(texts)
    total = np.diff(first)
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    some = np.flatnonzero(total)
    if len(some) and model.languages:
        sums = np.add.reduceat(model.weights[grams], first[:-1][some], axis=0, dtype=np.float64)
        chance = _softmax(sums / total[some, None] + model.bias)
        best[some], score[some] = chance.argmax(1), chance.max(1)
    return best, score


def identify_languages(documents: DataFrame, model: Model, keep: list[str] | None = None,
                       text_column: str = "text") -> DataFrame:
    """The ``keep`` columns (``doc_id`` by default) with ``language`` and ``score`` (0 to 1).

    Whole texts are read. NULL texts and texts without any letter are ``und`` with score 0.
    Rows are neither merged nor dropped.
    """
    keep = keep or ["doc_id"]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for batch, texts in _text_batches(batches, len(keep)):
            best, score = predict(shared.value, texts)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names[best], pa.string()), pa.array(score)],
                                             [*batch.schema.names[:-1], "language", "score"])

    rows = documents.select(*keep, F.col(text_column).alias("_text"))
    schema = T.StructType([*rows.schema[:-1], T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(run, schema)
