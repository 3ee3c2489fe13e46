"""Words and lines of UTF-8 text columns as flat numpy arrays.

Operators that look at every word of a corpus run these functions inside
``mapInArrow`` tasks. A slice of an Arrow text column is taken as one byte array with
offsets; runs of word bytes become start and end positions, and every run gets a 64-bit
hash from running sums, so no Python object is made per word. Slices are bounded in bytes,
which bounds the memory of a task whatever the number and length of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_CODES = np.arange(256)
#: Bytes of words that are separated by white space (space, tab to carriage return).
NOT_SPACE = (_CODES != 32) & ~((_CODES >= 9) & (_CODES <= 13))
#: Bytes of words made of ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = ((_CODES >= 48) & (_CODES <= 57)) | ((_CODES | 32 >= 97) & (_CODES | 32 <= 122)) | (_CODES >= 128)
NOT_NEWLINE = _CODES != 10

_LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES)
_RANDOM = np.random.default_rng(20_240_501).integers(1, 2**63, 259, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES = {False: _RANDOM[:256], True: _RANDOM[:256][_LOWER]}
_STEP = int(_RANDOM[256])


class Texts(NamedTuple):
    """Consecutive rows of a text column: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Runs(NamedTuple):
    """Runs of bytes: positions in the data, and per text the index of its first run."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text(self) -> np.ndarray:
        """The text that each run belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column in slices of at most ``limit`` bytes, or of one text; NULL reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, values = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def runs(texts: Texts, inside: np.ndarray) -> Runs:
    """The maximal runs of ``inside`` bytes (256 flags) within each text."""
    mask = inside[texts.data]
    opens, closes = mask.copy(), mask.copy()
    opens[1:] &= ~mask[:-1]
    closes[:-1] &= ~mask[1:]
    edges = np.unique(texts.offsets[(texts.offsets > 0) & (texts.offsets < len(mask))])
    opens[edges] = mask[edges]
    closes[edges - 1] = mask[edges - 1]
    starts = np.flatnonzero(opens)
    return Runs(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, texts.offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that near ones are far apart (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(count: int, base: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, ignore_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``; the spans ascend and do not overlap.

    ``ignore_case`` takes A-Z as a-z. Equal bytes have equal hashes wherever they stand.
    """
    out = np.empty(len(starts), np.uint64)
    values, back = _BYTE_VALUES[ignore_case], pow(_STEP, -1, 2**64)
    at = 0
    while at < len(starts):
        low = starts[at]
        end = max(at + 1, int(np.searchsorted(ends, low + SLICE_BYTES, "right")))
        span = int(ends[end - 1] - low)
        size = max(span, SLICE_BYTES) + 1
        sums = np.zeros(span + 1, np.uint64)
        np.cumsum(values[data[low:low + span]] * _powers(size, _STEP)[:span], out=sums[1:])
        s, e = starts[at:end] - low, ends[at:end] - low
        out[at:end] = (sums[e] - sums[s]) * _powers(size, back)[s] + (e - s).astype(np.uint64)
        at = end
    return mix(out)


def windows(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words within a text, and each one's first word."""
    starts = np.arange(max(0, len(words) - size + 1))
    if len(starts):
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        starts = starts[text[starts] == text[starts + size - 1]]
    out = np.zeros(len(starts), np.uint64)
    for k in range(size):
        out = mix(out + words[starts + k]) + np.uint64(k + 1)
    return out, starts


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over ``[first[i], first[i + 1])`` for each i."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
