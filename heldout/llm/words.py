"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than the ASCII white space 0x09-0x0D and 0x20.
Each word gets a 64-bit hash: a polynomial over one random value per byte,
computed for all words with a single running sum. Working memory is about
50 bytes per byte of text, and texts are handled in slices of about a
megabyte, so only a single longer text needs more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: For words made of letters and digits only: ASCII punctuation also separates them.
PUNCTUATED = SPACE.copy()
PUNCTUATED[[x for x in range(128) if not chr(x).isalnum()]] = True
_random = np.random.default_rng(20240229)
_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _VALUES.copy()
_LOWER[65:91] = _VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        def powers(base: int) -> np.ndarray:
            out = np.full(n + n // 4, base, np.uint64)
            out[0] = 1
            return np.multiply.accumulate(out)
        _powers, _inverses = powers(_BASE), powers(pow(_BASE, -1, 2**64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Texts:
    """Some texts: their bytes end to end, and where each text begins (one more offset than texts)."""

    data: np.ndarray
    offsets: np.ndarray
    lower: bool = False
    space: np.ndarray = field(default_factory=lambda: SPACE)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Which text each byte position (ascending) lies in."""
        return np.repeat(np.arange(len(self)), np.diff(np.searchsorted(positions, self.offsets)))

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each word starts and ends."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~self.space[self.data]
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        cut = self.offsets[1:-1]
        cut = cut[(cut > 0) & (cut < len(self.data))]
        starts[cut] = inside[cut + 1]
        ends[cut - 1] = inside[cut]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    @cached_property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return self.text_of(self.spans[0])

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word; with ``lower``, A-Z count as a-z."""
        return self.hashed(*self.spans)

    def hashed(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed(self.between(starts, ends))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The polynomial of the bytes from each start to its end."""
        _grow(len(self.data) + 1)
        return (self._running[ends] - self._running[starts]) * _inverses[starts]

    @cached_property
    def _running(self) -> np.ndarray:
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_LOWER if self.lower else _VALUES)[self.data] * _powers[: len(self.data)], out=total[1:])
        return total

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words within one text, and the index of each run's first word."""
        h, text = self.hashes, self.text
        count = max(0, len(h) - n + 1)
        total = np.zeros(count, np.uint64)
        for i in range(n):
            total = total * _STEP + h[i : i + count]
        first = np.flatnonzero(text[:count] == text[n - 1 : n - 1 + count])
        return mixed(total[first]), first

    def per_text(self, texts: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Counts, or sums of ``weights``, by text."""
        out = np.bincount(texts, weights, len(self))
        return out if weights is None else np.rint(out).astype(np.int64)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def slices(column: pa.Array, lower: bool = False, space: np.ndarray = SPACE, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column (null: empty), in slices of about ``size`` bytes."""
    flat = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1]
    data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(flat):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], lower, space)
        at = to


def column_function(f: Callable[..., Iterator[pa.Array]], kind: str, **fixed: object) -> Callable[..., Column]:
    """A Spark column function that runs ``f`` over each task's Arrow batches, with ``fixed`` arguments."""
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return f(columns, **fixed)
    return F.arrow_udf(run, kind)
