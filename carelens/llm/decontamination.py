"""Finding benchmark passages in documents by Wu-Manber multi-pattern search over words.

The test strings are all windows of ten consecutive words of the benchmark items. A table
tells for every block of two words how far the search may move on before a window can end
there, so most of a clean text is never looked at. Where it may not move, the last words
select a bucket of windows, and comparing all words confirms an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.llm.graphs import stored
from carelens.llm.ragged import ALPHANUMERIC, Texts, hashes, mix, runs, text_slices, windows

WINDOW_WORDS = 10
#: Benchmark text held by the driver and sent to the tasks at once, in characters.
BLOCK_CHARS = 8_000_000

_NO_ID = -(1 << 63)  # stands for the missing id of an item
_TABLE_BITS = 20
_PIECE = 256  # windows that one search position walks over


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    found = runs(texts, ALPHANUMERIC)
    return hashes(texts.data, found.starts, found.ends, ignore_case=True), found.first


def _last(words: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words before each of ``ends``."""
    out = np.zeros(len(ends), np.uint64)
    for k in range(size, 0, -1):
        out = mix(out + words[ends - k]) + np.uint64(1)
    return out


class Windows:
    """Search tables for windows of one length; ``items[first[i]:first[i + 1]]`` hold window i."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, items: np.ndarray, size: int):
        self.size, self.block, self.suffix = size, min(2, size), min(4, size)
        rows = words[starts[:, None] + np.arange(size)]
        ends = np.arange(1, len(rows) + 1) * size
        key = _last(rows.ravel(), ends, self.suffix)
        order = np.lexsort((*rows.T, key))
        rows, key, items = rows[order], key[order], items[order]
        new = np.append(True, (rows[1:] != rows[:-1]).any(1))
        self.rows, self.keys = rows[new], key[new]
        self.items, self.first = items, np.append(np.flatnonzero(new), len(items))
        self.shift = np.full(1 << _TABLE_BITS, size - self.block + 1, np.uint8)
        flat = self.rows.ravel()
        for j in range(self.block, size + 1):  # the nearest place to the end is written last
            at = np.arange(len(self.rows)) * size + j
            self.shift[self._slot(flat, at)] = size - j

    def _slot(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (_last(words, ends, self.block) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences: the index of the first word in the text, and of the window."""
        # Each text is cut into pieces that move on side by side.
        count = np.maximum(np.diff(first) - self.size + 1, 0)
        pieces = -(-count // _PIECE)
        part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = np.repeat(first[:-1], pieces) + part * _PIECE
        stop = np.minimum(at + _PIECE, np.repeat(first[:-1] + count, pieces))
        may: list[np.ndarray] = []
        while len(at):
            shift = self.shift[self._slot(words, at + self.size)]
            may.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        at = np.concatenate(may) if may else np.zeros(0, np.int64)
        key = _last(words, at + self.size, self.suffix)
        low, high = np.searchsorted(self.keys, key, "left"), np.searchsorted(self.keys, key, "right")
        places, found = [], []
        while (some := low < high).any():
            at, low, high = at[some], low[some], high[some]
            same = (words[at[:, None] + np.arange(self.size)] == self.rows[low]).all(1)
            places.append(at[same])
            found.append(low[same])
            low = low + 1
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *places]), np.concatenate([none, *found])


def search_tables(items: list[tuple[int, str]], size: int = WINDOW_WORDS) -> list[Windows]:
    """Tables for (id, text) items: one for full windows, one per length of shorter items."""
    ids = np.array([i for i, _ in items], np.int64)
    by_length: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
    for texts in text_slices(pa.array([t for _, t in items], pa.string())):
        words, first = _words(texts)
        held, own = np.diff(first), ids[texts.first_row:texts.first_row + len(texts)]
        _, starts = windows(words, first, size)
        owner = np.searchsorted(first, starts, "right") - 1
        by_length.setdefault(size, []).append((words, starts, own[owner]))
        for short in range(1, size):
            if (these := held == short).any():
                by_length.setdefault(short, []).append((words, first[:-1][these], own[these]))
    tables = []
    for length, parts in by_length.items():
        shifts = np.cumsum([0] + [len(w) for w, _, _ in parts])
        starts = np.concatenate([s + d for (_, s, _), d in zip(parts, shifts)])
        if len(starts):
            tables.append(Windows(np.concatenate([w for w, _, _ in parts]), starts,
                                  np.concatenate([i for _, _, i in parts]), length))
    return tables


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[int, str]]]:
    block, held = [], 0
    ids = F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID))
    for row in benchmark.select(ids, text_column).where(F.col(text_column).isNotNull()).toLocalIterator():
        block.append((row[0], row[1]))
        held += len(row[1])
        if held > BLOCK_CHARS:
            yield block
            block, held = [], 0
    if block:
        yield block


_HITS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_ARROW_HITS = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def _search(tables: list[Windows], texts: Texts, hits: pa.Array, items: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Number of words, and hits and items with those of ``tables`` added."""
    words, first = _words(texts)
    edge = np.zeros(len(words) + 1, np.int64)
    before = first[:-1][pa.compute.list_parent_indices(hits).to_numpy()]
    old = hits.flatten()
    np.add.at(edge, before + old.field("start").to_numpy(), 1)
    np.add.at(edge, before + old.field("end").to_numpy(), -1)
    owners, ids = [pa.compute.list_parent_indices(items).to_numpy()], [items.flatten().to_numpy()]
    for table in tables:
        at, window = table.find(words, first)
        np.add.at(edge, at, 1)
        np.add.at(edge, at + table.size, -1)
        n = table.first[window + 1] - table.first[window]
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        owners.append(np.repeat(np.searchsorted(first, at, "right") - 1, n))
        ids.append(table.items[np.repeat(table.first[window], n) + inside])
    # Runs of hit words, cut where texts meet.
    hit = np.cumsum(edge)[:-1] > 0
    opens, closes = hit.copy(), hit.copy()
    opens[1:] &= ~hit[:-1]
    closes[:-1] &= ~hit[1:]
    inner = np.unique(first[(first > 0) & (first < len(hit))])
    opens[inner], closes[inner - 1] = hit[inner], hit[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    text = np.searchsorted(first, starts, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(starts - first[text]), pa.array(ends - first[text])],
                                       fields=list(_ARROW_HITS))
    found = np.unique(np.stack([np.concatenate(owners), np.concatenate(ids)]), axis=1)
    cut = lambda owner: pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
    return np.diff(first), pa.ListArray.from_arrays(cut(text), spans), pa.ListArray.from_arrays(cut(found[0]), pa.array(found[1]))


def find_contamination(documents: DataFrame, benchmark: DataFrame, keep: list[str] | None = None,
                       text_column: str = "text", item_column: str = "item_id",
                       item_text_column: str = "text") -> DataFrame:
    """The ``keep`` columns of each document with the benchmark passages found in it.

    Words are runs of letters, digits and signs beyond ASCII, without regard to the case of
    A-Z. Added are ``n_words``, ``hit_words`` (runs of words inside occurrences, as start
    and end), ``n_hit`` words in them and ``items`` (ids of the items found, ascending).
    Items of fewer than ten words are found as a whole; items without words or text are left
    out, and those without an id are found but not listed in ``items``. NULL texts have no
    words. Rows are neither merged nor dropped. ``keep`` defaults to ``doc_id`` and must not use the names added here.

    A benchmark of any size is searched in blocks of bounded size, one after the other. What was
    found is written after each block but the last, so tasks hold the tables of one block only.
    """
    keep = keep or ["doc_id"]
    rows = documents.select(*keep, F.col(text_column).alias("_text"), F.lit(0).cast("long").alias("n_words"),
                            F.array().cast(_HITS).alias("hit_words"), F.array().cast("array<long>").alias("items"))
    context = documents.sparkSession.sparkContext

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n = len(keep)
                for texts in text_slices(batch.column(n)):
                    part = batch.slice(texts.first_row, len(texts))
                    hits = part.column(n + 2).cast(pa.list_(_ARROW_HITS))
                    found = _search(shared.value, texts, hits, part.column(n + 3))
                    yield pa.RecordBatch.from_arrays([*part.columns[:n + 1], *map(pa.array, found)], part.schema.names)
        return run

    blocks = _blocks(benchmark, item_column, item_text_column)
    block = next(blocks, [])
    while block is not None:
        shared = context.broadcast(search_tables(block))
        rows = rows.mapInArrow(search(shared), rows.schema)
        block = next(blocks, None)
        if block is not None:
            rows = stored(rows, "searched")
            shared.unpersist()
    n_hit = F.aggregate("hit_words", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return rows.drop("_text").withColumns({"items": F.array_remove("items", _NO_ID), "n_hit": n_hit})
