"""Line-first cleaning: drop bad lines, then reject documents that lose too much.

Every line is judged by itself, by its punctuation, by signs of navigation and by known
boilerplate. Lines that fail are cut from the text, and a document is rejected when the
failed lines held more than half of its words. Documents that are too short or mostly
repeat themselves are rejected whatever their lines look like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.llm.ragged import NOT_NEWLINE, NOT_SPACE, Texts, hashes, runs, sums, text_slices, windows

MIN_WORDS = 50
MAX_REPEATED_PCT = 50
MAX_LOST_PCT = 50

#: Phrases of notices and page furniture, in lower case.
BOILERPLATE = ["all rights reserved", "cookie policy", "licensed under", "privacy policy", "public license",
               "sign up for", "terms of service", "terms of use", "use of cookies"]

_CODES = np.arange(256)
_SYMBOL = np.isin(_CODES, list(b"#*$%&|<>"))
_SEPARATOR = np.isin(_CODES, list(b"|<>"))
_EXCLAIM = np.isin(_CODES, list(b"!?"))
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LETTER = _UPPER | ((_CODES >= 97) & (_CODES <= 122))
_CHARACTER = (_CODES & 0xC0) != 0x80  # bytes that begin a character
#: Last signs of a sentence; beyond ASCII by their last bytes in UTF-8.
_STOPS = np.array(sorted(b".!?:;\"')"), np.uint8)
_WIDE_STOPS = np.array([int.from_bytes(s.encode()[-2:]) for s in "…”»。！？"])

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_failed_lines",
          "n_lost_words"]


def _repeated(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of ``values`` within each text: whether a value occurs twice, and whether it did before."""
    order = np.lexsort((values, text))
    same = np.zeros(len(values) + 1, bool)
    same[1:-1] = (values[order][1:] == values[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice, before = np.empty(len(values), bool), np.empty(len(values), bool)
    twice[order], before[order] = same[1:] | same[:-1], same[:-1]
    return twice, before


def _judge(texts: Texts, phrases: re.Pattern) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The COUNTS of each text, and the data and offsets of the texts without failed lines."""
    data, offsets = texts.data, texts.offsets
    words, lines = runs(texts, NOT_SPACE), runs(texts, NOT_NEWLINE)
    is_word = NOT_SPACE[data]

    # Words in three-word windows that occur twice in the text.
    grams, begin = windows(hashes(data, words.starts, words.ends), words.first, 3)
    twice, _ = _repeated(grams, words.text()[begin])
    covered = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(covered, begin[twice], 1)
    np.add.at(covered, begin[twice] + 3, -1)
    repeated = np.cumsum(covered)[:-1] > 0

    # What each line holds. Words and lines ascend, so a line's words are one range.
    word_edges = np.append(np.searchsorted(words.starts, lines.starts), len(words.starts))
    n_words = np.diff(word_edges)
    of_line = lambda flags: _between(flags, lines.starts, lines.ends)
    symbols, letters = of_line(_SYMBOL[data]), of_line(_LETTER[data])
    some = n_words > 0
    last = words.ends[np.maximum(word_edges[1:] - 1, 0)] - 1 if len(words.ends) else np.zeros(len(some), np.int64)
    end, wide = data[last], data[np.maximum(last - 1, 0)].astype(np.int64) * 256 + data[last]
    closed = np.isin(end, _STOPS) | np.isin(wide, _WIDE_STOPS)
    _, again = _repeated(hashes(data, lines.starts, lines.ends), lines.text())

    notice = np.zeros(len(some), bool)
    # Line breaks between the texts keep phrases from running on into the next one.
    begins = offsets[:-1] + np.arange(len(texts))
    found = np.array([m.start() for m in phrases.finditer(np.insert(data, offsets[1:-1], 10).tobytes())], np.int64)
    found -= np.searchsorted(begins, found, "right") - 1
    notice[np.searchsorted(lines.starts, found, "right") - 1] = True

    failed = some & (
        (~closed & (n_words < 6))                                           # headings, buttons, fragments
        | (3 * of_line(_SEPARATOR[data]) > n_words) & (n_words > 3)         # menus and link lists
        | (2 * symbols > n_words)                                           # mark-up and damaged text
        | (2 * of_line(_EXCLAIM[data]) > n_words) & (n_words > 3)           # shouting
        | (2 * of_line(_UPPER[data]) > letters) & (letters > 20)
        | notice | again)

    cut = np.zeros(len(data) + 1, np.int64)
    np.add.at(cut, lines.starts[failed], 1)
    np.add.at(cut, np.minimum(lines.ends[failed] + 1, offsets[1:][lines.text()[failed]]), -1)
    left = np.cumsum(cut)[:-1] == 0
    kept = np.zeros(len(data) + 1, np.int64)
    np.cumsum(left, out=kept[1:])
    counts = [np.diff(words.first), _between(is_word & _CHARACTER[data], offsets[:-1], offsets[1:]),
              _between(_SYMBOL[data], offsets[:-1], offsets[1:]), sums(some & again, lines.first),
              sums(repeated, words.first), sums(some, lines.first), sums(failed, lines.first),
              sums(np.where(failed, n_words, 0), lines.first)]
    return counts, data[left], kept[offsets]


def _between(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[ends] - total[starts]


def clean_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                boilerplate: list[str] = BOILERPLATE) -> DataFrame:
    """Per row: the id, ``clean_text`` without the failed lines, counts and the verdict ``kept``.

    Words are runs of anything but white space. Counts (LONG) are of the whole text:
    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words
    in three-word windows that occur twice or more), ``n_lines`` with a word,
    ``n_failed_lines`` and ``n_lost_words`` in them. ``base_failed`` marks texts under 50
    words or with over half of the words repeated; ``kept`` is false for those and for
    texts that lose over half of their words. NULL reads as an empty text, which fails.
    Rows are neither merged nor dropped; other columns are ignored.
    """
    told = "|".join(map(re.escape, boilerplate)) or r"(?!)"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = re.compile(told.encode(), re.IGNORECASE)
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                counts, data, offsets = _judge(texts, phrases)
                clean = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)),
                                                         pa.py_buffer(data)).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)), clean,
                     *(pa.array(c, pa.int64()) for c in counts)], ["id", "clean_text", *COUNTS])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("clean_text", T.StringType()),
                           *(T.StructField(c, T.LongType()) for c in COUNTS)])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    return (rows.mapInArrow(run, schema)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (100 * F.col("n_lost_words") <= MAX_LOST_PCT * F.col("n_words")))
            .withColumnRenamed("id", id_column))
