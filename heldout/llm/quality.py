"""Quality rules: drop texts that mostly repeat themselves.

Rolling hashes over the words find every run of n words that occurs more than
once in a text, for several n, and every repeated line. The measure is
coverage: the share of a text's characters that lie inside repeated runs or
lines, each character counted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.words import Texts, column_function, repeated, slices

#: Largest share of characters inside repeated runs of so many words.
RUN_LIMITS = {3: 0.50, 5: 0.30, 6: 0.28, 8: 0.25, 10: 0.22}
#: Largest share of characters inside lines that the text already had.
LINE_LIMIT = 0.30
#: Largest number of ``#*$%&|<>`` characters per word.
SYMBOL_LIMIT = 0.30
LEAST_WORDS = 20

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SHARES = tuple(f"run{n}_share" for n in RUN_LIMITS) + ("line_share",)
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_TEXT_SALT = np.uint64(0xA24BAED4963EE407)


def _covered(texts: Texts, n: int) -> np.ndarray:
    """Which words lie in a run of ``n`` words that their text holds twice or more."""
    keys, first = texts.shingles(n)
    again = first[repeated(keys ^ (texts.text[first].astype(np.uint64) * _TEXT_SALT))]
    change = np.zeros(len(texts.hashes) + 1, np.int64)
    change[again] += 1
    change[again + n] -= 1
    return np.cumsum(change[:-1]) > 0


def _repeated_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of the lines that hold a word and equal an earlier line of their text."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(texts.data)]
    ends = np.append(starts[1:], len(texts.data))[: len(starts)]
    ends = ends - (texts.data[ends - 1] == 10)
    at = texts.spans[0]
    full = np.searchsorted(at, ends) > np.searchsorted(at, starts)
    starts, ends = starts[full], ends[full]
    text = texts.text_of(starts)
    keys = texts.hashed(starts, ends) ^ (text.astype(np.uint64) * _TEXT_SALT)
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    return starts[later], ends[later], text[later]


def _measures(texts: Texts) -> list[np.ndarray]:
    starts, ends = texts.spans
    chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    size = chars[ends] - chars[starts]
    symbols = np.flatnonzero(_SYMBOL[texts.data])
    line_starts, line_ends, line_text = _repeated_lines(texts)
    whole = texts.per_text(texts.text, size)
    covered = {n: _covered(texts, n) for n in {8, *RUN_LIMITS}}
    some = np.maximum(whole, 1)
    # Characters of words only, so that white space in a repeated line does not count.
    sizes = np.concatenate([[0], np.cumsum(size)])
    in_lines = sizes[np.searchsorted(starts, line_ends)] - sizes[np.searchsorted(starts, line_starts)]
    return [
        texts.per_text(texts.text), whole, texts.per_text(texts.text_of(symbols)),
        texts.per_text(line_text), texts.per_text(texts.text, covered[8]),
        *(texts.per_text(texts.text, size * covered[n]) / some for n in RUN_LIMITS),
        texts.per_text(line_text, in_lines) / some,
    ]


def repetition(text: str) -> Column:
    """Counts and repetition shares of each text in a column; a null text counts as empty and gives zeros."""
    fields = [f"{x}: bigint" for x in _COUNTS] + [f"{x}: double" for x in _SHARES]
    return column_function(_repetition, f"struct<{', '.join(fields)}>")(text)


def _repetition(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        parts = [_measures(x) for x in slices(column)]
        whole = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0)] * (len(_COUNTS) + len(_SHARES))
        kinds = [pa.int64()] * len(_COUNTS) + [pa.float64()] * len(_SHARES)
        yield pa.StructArray.from_arrays([pa.array(x, k) for x, k in zip(whole, kinds, strict=True)], [*_COUNTS, *_SHARES])


def base_failed(m: Column) -> Column:
    """Fewer than ``LEAST_WORDS`` words, or over 30 % of them in repeated runs of eight."""
    return (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def keeps(m: Column) -> Column:
    """The verdict on the measures ``m`` of a text."""
    good = ~base_failed(m) & (m["line_share"] <= LINE_LIMIT) & (m["n_symbols"] <= SYMBOL_LIMIT * m["n_words"])
    for n, most in RUN_LIMITS.items():
        good &= m[f"run{n}_share"] <= most
    return good


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict for each row of ``docs`` (doc_id, text).

    One row comes out for each row that goes in, whatever its id; null and
    empty texts have no words and fail. Other columns of ``docs`` are ignored.
    """
    m = F.col("m")
    return docs.select("doc_id", repetition("text").alias("m")).select(
        "doc_id", *(m[x].alias(x) for x in _COUNTS), base_failed(m).alias("base_failed"), keeps(m).alias("kept"),
        *(m[x].alias(x) for x in _SHARES))


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text passes the rules."""
    return docs.where(keeps(repetition("text")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_report(spark.read.parquet(f"{folder}/documents.parquet"))
