"""Byte-level BPE: encode texts by a file of ranks, and decode ids.

The split pattern cuts a text into pieces, and each piece is encoded by itself:
of all neighbouring tokens, the leftmost pair of the lowest rank merges, until
no pair has a rank. A segment tree over the byte positions of a piece stores
those minima, so that a merge updates three leaves and the nodes above them.
The trees of many short pieces are rows of one array and step together; a long
piece has a tree of its own. Pieces seen before are looked up.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from heldout.llm.words import Texts, column_function, slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
_NONE = np.iinfo(np.int64).max
_KNOWN = 300_000
#: Pieces of more bytes are merged one by one.
_LONG = 1 << 10
#: So many leaves of trees are worked on at once.
_LEAVES = 1 << 18


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, end to end."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class Ranks:
    """Tokens by rank, and the rank of every pair of tokens that makes another."""

    def __init__(self, lines: list[str]):
        ranks = {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}
        self.size = max(ranks.values()) + 1
        self.lengths = np.zeros(self.size, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)
        self.single = np.array([ranks[bytes([x])] for x in range(256)])
        pairs = {ranks[t[:i]] * self.size + ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs))
        self.merged = np.array([pairs[x] for x in self.pairs.tolist()])

    @cached_property
    def after(self) -> dict[int, int]:
        """The rank of the token that each pair makes, for single look-ups."""
        return dict(zip(self.pairs.tolist(), self.merged.tolist(), strict=True))

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs, or a value beyond all ranks; -1 stands for no token."""
        key = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], self.size)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces end to end, and how many each piece has."""
        lengths = np.array([len(x) for x in pieces], np.int64)
        data, starts = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(lengths) - lengths
        ids, counts = [None] * len(pieces), np.zeros(len(pieces), np.int64)
        sizes = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        for i in np.flatnonzero(sizes > _LONG).tolist():
            ids[i] = self._merge_long(data[starts[i] : starts[i] + lengths[i]])
            counts[i] = len(ids[i])
        for width in np.unique(sizes[sizes <= _LONG]).tolist():
            rows = np.flatnonzero(sizes == width)
            for some in np.array_split(rows, -(-len(rows) * width // _LEAVES)):
                tokens = self._merge(data, starts[some], lengths[some], width)
                live = tokens >= 0
                counts[some] = live.sum(1)
                for i, x in zip(some.tolist(), np.split(tokens[live], np.cumsum(counts[some])[:-1]), strict=True):
                    ids[i] = x
        return np.concatenate(ids) if ids else np.zeros(0, np.int64), counts

    def _merge_long(self, data: np.ndarray) -> np.ndarray:
        """Merge one piece, with a tree of plain numbers: quicker than arrays for a single change at a time."""
        n = len(data)
        width = 1 << (n - 1).bit_length()
        first = self.single[data]
        leaves = np.full(width, _NONE)
        rank = self.pair(first[:-1], first[1:])
        leaves[: n - 1] = np.where(rank < self.size, rank * width + np.arange(n - 1), _NONE)
        levels = [leaves]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        tree = [_NONE, *np.concatenate(levels[::-1]).tolist()]
        tokens, after, before = [*first.tolist(), -1], list(range(1, n + 2)), list(range(-1, n))

        def change(position: int, left: int, right: int) -> None:
            rank = self.after.get(left * self.size + right) if left >= 0 and right >= 0 else None
            node, value = position + width, _NONE if rank is None else rank * width + position
            tree[node] = value
            while node > 1:
                node >>= 1
                value = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == value:
                    break
                tree[node] = value

        while tree[1] < _NONE:
            rank, left = divmod(tree[1], width)
            right = after[left]
            beyond = after[right]
            tokens[left], tokens[right] = rank, -1
            after[left], before[beyond] = beyond, left
            change(right, -1, -1)
            change(left, rank, tokens[beyond])
            if before[left] >= 0:
                change(before[left], tokens[before[left]], rank)
        return np.array([t for t in tokens if t >= 0])

    def _merge(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
        """Merge pieces of at most ``width`` bytes: a row of tokens each, -1 where a byte starts none."""
        at = np.arange(width)
        inside = at < lengths[:, None]
        # One more column, so that position -1 and the position after the last byte hold no token.
        tokens = np.full((len(starts), width + 1), -1)
        tokens[:, :width][inside] = self.single[data[_ranges(starts, lengths)]]
        after = np.tile(np.arange(1, width + 2), (len(starts), 1))
        before = after - 2
        # Nodes hold rank * width + position: their minimum is the leftmost of the lowest rank.
        tree = np.full((len(starts), 2 * width), _NONE)
        rank = self.pair(tokens[:, :-1], tokens[:, 1:])
        tree[:, width:] = np.where(rank < self.size, rank * width + at, _NONE)
        node = width
        while node > 1:
            tree[:, node // 2 : node] = np.minimum(tree[:, node : 2 * node : 2], tree[:, node + 1 : 2 * node : 2])
            node //= 2
        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            rank, left = np.divmod(tree[rows, 1], width)
            right = after[rows, left]
            beyond = np.minimum(after[rows, right], width)
            previous = before[rows, left]
            tokens[rows, left], tokens[rows, right] = rank, -1
            after[rows, left], before[rows, beyond] = beyond, left
            # The merged pair's right end has no pair left; its two neighbours have new ones.
            first = np.maximum(previous, 0)
            leaves = np.stack([right, left, np.where(previous < 0, right, first)])
            pair = np.stack([np.full(len(rows), self.size), self.pair(rank, tokens[rows, beyond]),
                             np.where(previous < 0, self.size, self.pair(tokens[rows, first], rank))])
            node = leaves + width
            tree[rows, node] = np.where(pair < self.size, pair * width + leaves, _NONE)
            while node[0, 0] > 1:
                node //= 2
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            rows = rows[tree[rows, 1] < _NONE]
        return tokens[:, :width]


class _Encoder:
    """Encodes texts in one task, and remembers the pieces it has seen."""

    def __init__(self, ranks: Ranks):
        self.ranks, self.split = ranks, regex.compile(PATTERN).findall
        self.places: dict[str, int] = defaultdict()
        self.places.default_factory = self.places.__len__
        self._forget()

    def _forget(self) -> None:
        self.places.clear()
        self.ids, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has."""
        if len(self.places) > _KNOWN:
            self._forget()
        known, whole = len(self.places), texts.data.tobytes()
        pieces = [self.split(whole[a:b].decode(errors="replace")) for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)]
        at = np.fromiter((self.places[x] for piece in pieces for x in piece), np.int64)
        if len(self.places) > known:
            more, n = self.ranks.encode([x.encode() for x in islice(self.places, known, None)])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(n) - n])
            self.ids, self.counts = np.concatenate([self.ids, more.astype(np.int32)]), np.concatenate([self.counts, n.astype(np.int32)])
        counts = self.counts[at].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[_ranges(self.starts[at], counts)], np.diff(total[np.cumsum([0, *map(len, pieces)])])


def _encoded(columns: Iterator[pa.Array], ranks) -> Iterator[pa.Array]:
    encoder = _Encoder(ranks.value)
    for column in columns:
        tokens, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for texts in slices(column):
            ids, counts = encoder.encode(texts)
            tokens.append(ids)
            sizes.append(counts)
        yield pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes)).astype(np.int32), np.concatenate(tokens))


def _bytes_of(ranks: Ranks, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ids end to end, and where each id's begin (one more offset than ids)."""
    lengths = ranks.lengths[ids]
    return ranks.bytes[_ranges(ranks.starts[ids], lengths)], np.concatenate([[0], np.cumsum(lengths)])


def _decoded(columns: Iterator[pa.Array], ranks) -> Iterator[pa.Array]:
    for column in columns:
        data, begins = _bytes_of(ranks.value, column.flatten().to_numpy(zero_copy_only=False))
        counts = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
        yield pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(begins[counts].astype(np.int32)), pa.py_buffer(data)])


def _digested(columns: Iterator[pa.Array], ranks) -> Iterator[pa.Array]:
    """Encode, decode and digest slice by slice, so that a task holds the ids of about a megabyte of text."""
    encoder = _Encoder(ranks.value)
    for column in columns:
        out: list[tuple[int, str, str]] = []
        for texts in slices(column):
            ids, counts = encoder.encode(texts)
            data, begins = _bytes_of(ranks.value, ids)
            ends = np.cumsum(counts)
            for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True):
                out.append((b - a, hashlib.sha256(",".join(map(str, ids[a:b].tolist())).encode()).hexdigest(),
                            hashlib.sha256(data[begins[a] : begins[b]]).hexdigest()))
        kinds = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
        yield pa.StructArray.from_arrays([pa.array([x[i] for x in out], k) for i, k in enumerate(kinds.values())], list(kinds))


class BytePairCodec:
    """Column functions that encode and decode by a rank file, which Spark reads once."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="ascii") as lines:
            ranks = spark.sparkContext.broadcast(Ranks(lines.read().splitlines()))
        #: Token ids of a text column; a null text gives no ids.
        self.encode = column_function(_encoded, "array<int>", ranks=ranks)
        #: The bytes that a column of ids stands for.
        self.decode = column_function(_decoded, "binary", ranks=ranks)
        #: Number of ids of a text, and digests of its ids and of the bytes they decode to.
        self.digest = column_function(_digested, "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>", ranks=ranks)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """doc_id and token_ids of every row of ``docs`` (doc_id, text); null and empty texts have no ids."""
    codec = BytePairCodec(docs.sparkSession, path)
    return docs.select("doc_id", codec.encode("text").alias("token_ids"))


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode every row of ``docs``: number of ids, and digests of the ids and of the decoded bytes."""
    digest = BytePairCodec(docs.sparkSession, path).digest
    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, by the ranks in the folder that TOKENIZER_DIR names."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), default_ranks())
