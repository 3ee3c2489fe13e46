"""Exact token counts of a byte-level BPE vocabulary, without making tokens.

A text is split into pre-tokens by the vocabulary's pattern. The different pre-tokens of a
slice of texts are held as one ragged numpy array of byte symbols, and in each step every
pre-token merges all places of its own lowest-ranked pair at once. What remains of a
pre-token is its token count, which the task remembers for later texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import batched, chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Pre-tokens of the byte-level vocabularies: contractions, words, numbers, other signs, white space.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Pre-tokens handled at once, and pre-token counts remembered, by one task.
_BATCH = 100_000
_REMEMBERED = 400_000
_NO_RANK = np.iinfo(np.int64).max


def _byte_signs() -> list[str]:
    """The printable sign that stands for each byte in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    signs = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [signs[b] for b in range(256)]


class Vocabulary:
    """The merges of a tokenizer file as sorted arrays; about 2 MB for 50,000 merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        model, before = told["model"], told["pre_tokenizer"] or {}
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or told["normalizer"]:
            raise ValueError(f"{path} is no byte-level BPE vocabulary")
        if before.get("add_prefix_space") or any(t["lstrip"] or t["rstrip"] or t["single_word"]
                                                 for t in told["added_tokens"]):
            raise ValueError(f"{path} changes white space around tokens, which is not supported")
        ids = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.size = max(ids.values()) + 1
        self.byte_ids = np.array([ids[s] for s in _byte_signs()], np.int64)
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)[order]
        self.special = sorted((t["content"] for t in told["added_tokens"]), key=len, reverse=True)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each pre-token (not empty)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        counts = np.ones(len(words), np.int64)
        while len(symbols):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            pair = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[at] == pair) & (owner[1:] == owner[:-1])
            rank = np.append(np.where(known, self.ranks[at], _NO_RANK), _NO_RANK)
            held = np.diff(np.append(first, len(symbols)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), held)
            place = np.flatnonzero((rank == lowest) & (rank != _NO_RANK))
            # In a run such as "aaa" places overlap: every second one counts, from the left.
            new_run = np.flatnonzero(np.append(True, np.diff(place) != 1))
            in_run = np.arange(len(place)) - np.repeat(new_run, np.diff(np.append(new_run, len(place))))
            place = place[in_run % 2 == 0]
            symbols[place] = self.merged[at[place]]
            counts[owner[first]] = held
            left = lowest != _NO_RANK
            left[place + 1] = False
            symbols, owner = symbols[left], owner[left]
        return counts


def _counter(vocabulary: Vocabulary):
    """A function from a text to its number of tokens, which remembers pre-tokens."""
    find = regex.compile(PRE_TOKENS)
    special = re.compile("|".join(map(re.escape, vocabulary.special))) if vocabulary.special else None
    known: dict[str, int] = {}

    def parts(text: str) -> Iterator[list[str]]:
        if len(text) <= 4 * _BATCH:
            yield find.findall(text)
        else:
            yield from batched(map(itemgetter(0), find.finditer(text)), _BATCH)

    def learn(words: set[str]) -> None:
        if new := [w for w in words if w not in known]:
            if len(known) > _REMEMBERED:
                known.clear()
                new = list(words)
            for some in batched(new, _BATCH):
                known.update(zip(some, vocabulary.count([w.encode() for w in some]).tolist()))

    def count(texts: list[str]) -> list[int]:
        pieces = [special.split(t) if special else [t] for t in texts]
        if sum(map(len, texts)) <= 4 * _BATCH:
            found = [[find.findall(p) for p in some] for some in pieces]
            learn(set(chain.from_iterable(chain.from_iterable(found))))
            return [len(some) - 1 + sum(sum(map(known.__getitem__, words)) for words in some) for some in found]
        out = []
        for some in pieces:
            total = len(some) - 1
            for words in chain.from_iterable(map(parts, some)):
                learn(set(words))
                total += sum(map(known.__getitem__, words))
            out.append(total)
        return out

    return count


def count_tokens(documents: DataFrame, vocabulary_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per row: the id, ``n_bytes`` of the text in UTF-8 and ``n_tokens``, both LONG.

    Whole texts are counted, as ``vocabulary_file`` (a tokenizer file in JSON) splits them,
    without added begin or end tokens; a special token's own string inside a text is one
    token. NULL and empty texts have 0 of both. Rows are neither merged nor dropped, so
    repeated rows and NULL ids stay; other columns are ignored.
    """
    session = documents.sparkSession
    shared = session.sparkContext.broadcast(Vocabulary(vocabulary_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared.value)
        for batch in batches:
            sizes = batch.column(1).to_numpy(zero_copy_only=False)
            # Texts are taken in groups of bounded size; a long text is a group by itself.
            group = np.cumsum(sizes) // (3 * _BATCH)
            edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
            tokens: list[int] = []
            for start, end in zip(edges[:-1], edges[1:]):
                tokens += count(batch.column(2).slice(start, end - start).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                            text.alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)
