"""Language-model scores by logistic context mixing.

A text is a sequence of lower-case bytes and an end, and each byte a path of
binary decisions down a Huffman tree. For every decision, hashed tables of
counts from the training texts give one prediction for each of several context
lengths. A weighted sum of their logits is the model's prediction. The weights
depend on how often the word so far was seen. They are fitted on every decision
of the training texts, each predicted from the counts without itself, and while
a text is read they are refined by what it has shown so far. The product of all
predictions is the probability of the whole text; it sums to 1 over all texts.

Beside it stands a baseline: add-one word frequencies of the training texts.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.byte_pairs import _ranges
from heldout.llm.scratch import Scratch
from heldout.llm.words import SPACE, Texts, column_function, mixed, slices

#: Contexts: the word so far, the last two bytes, and the last four.
MODELS = 3
SLOTS = 1 << 21
#: Logits are kept in steps of 1/16 between -7.9 and 7.9.
SCALE = 16
GATES = 8
END = 256
#: The commonest words travel to every task; the counts of all others are joined.
COMMON = 1 << 17
#: To fit the weights, logits are kept in so many steps of 1/2 around 0, and equal decisions are counted.
LEVELS = 32
#: Weights are refined after so many bytes, then after twice as many, and start anew with each segment.
FIRST_BLOCK, SEGMENT = 512, 1 << 16
_CHUNK, _KIND_CHUNK = 1 << 16, 1 << 18
_KINDS = (GATES, *[LEVELS] * MODELS, 2)
#: So many counts of words are summed in a task before they are sent on.
_HELD = 3_000_000
_END_WORD = np.int64(1)
_SPACE_OR_END = np.append(SPACE, True)
#: Symbols, the end included, fit into nine bits.
_SYMBOL_BITS, _SYMBOL = np.uint64(9), np.uint64(511)


class ByteCode:
    """A Huffman code for bytes and the end: the tree nodes passed and the turns taken for each symbol."""

    def __init__(self, counts: np.ndarray):
        heap = [(int(n) + 1, i, None) for i, n in enumerate(counts)]
        heapq.heapify(heap)
        node = len(counts)
        while len(heap) > 1:
            a, b = heapq.heappop(heap), heapq.heappop(heap)
            heapq.heappush(heap, (a[0] + b[0], node, (a, b)))
            node += 1
        paths: list = [None] * len(counts)
        todo = [(heap[0], ())]
        while todo:
            (_, i, below), path = todo.pop()
            if below is None:
                paths[i] = path
            else:
                todo += [(x, (*path, (i, turn))) for turn, x in enumerate(below)]
        self.lengths = np.array([len(x) for x in paths])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.nodes = np.array([n for x in paths for n, _ in x], np.uint32) * np.uint32(0x9E3779B1)
        self.turns = np.array([t for x in paths for _, t in x], np.float32)


def _symbols(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts with their ends, a hash of each one's contexts (rows), and where texts begin."""
    counts = np.diff(texts.offsets)
    begins = texts.offsets + np.arange(len(texts) + 1)
    first = begins[:-1]
    symbols = np.full(begins[-1], END, np.int64)
    symbols[_ranges(first, counts)] = np.where((texts.data >= 65) & (texts.data <= 90), texts.data + 32, texts.data)
    last = np.zeros(len(symbols), np.uint64)
    last[1:] = symbols[:-1] + 1
    last[first] = 0
    # The word so far: all bytes since the last white space.
    place = np.arange(len(symbols)) - np.repeat(np.arange(len(texts)), counts + 1)
    opens = np.empty(len(symbols), bool)
    opens[1:] = _SPACE_OR_END[symbols[:-1]]
    opens[0] = True
    word = texts.between(np.maximum.accumulate(place * opens), place)
    # The last two bytes, and the last four; bytes before the text are 0.
    two = last.copy()
    two[1:] |= last[:-1] << np.uint64(9)
    two[first] = 0
    four = two.copy()
    four[2:] |= two[:-2] << np.uint64(18)
    four[first] = 0
    second = first[counts > 0] + 1
    two[second], four[second] = last[second], last[second]
    keys = np.empty((MODELS, len(symbols)), np.uint32)
    for key, context in zip(keys, (word, two, four), strict=True):
        key[:] = context * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return symbols, keys, begins


def _decisions(code: ByteCode, symbols: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The turns of all symbols, their table slots for each context length, and decisions per symbol."""
    counts = code.lengths[symbols]
    at = _ranges(code.starts[symbols], counts)
    nodes, slots = code.nodes[at], []
    for key in contexts:
        slots.append(((np.repeat(key, counts) ^ nodes) >> np.uint32(11)).astype(np.int64))
    return code.turns[at], slots, counts


class MixingModel:
    """Tables of logits by context, and the weights that combine them."""

    def __init__(self, code: ByteCode, logits: np.ndarray, gates: np.ndarray):
        self.code, self.logits, self.gates = code, logits, gates
        self.weights = np.full((GATES, MODELS), 1 / MODELS, np.float32)

    def inputs(self, symbols: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        turns, slots, counts = _decisions(self.code, symbols, contexts)
        x = np.empty((MODELS, len(turns)), np.float32)
        for i, s in enumerate(slots):
            np.multiply(self.logits[i].take(s), np.float32(1 / SCALE), out=x[i])
        return turns, x, self.gates.take(slots[0]).astype(np.intp), counts

    def fit(self, kinds: np.ndarray, seen: np.ndarray, steps: int = 8) -> None:
        """Newton steps of logistic regression for the weights of every gate, over ``seen`` decisions of each kind."""
        gates, *levels, turns = np.unravel_index(kinds, _KINDS)
        x = (np.array(levels) - LEVELS // 2) / 2
        for gate in range(GATES):
            own = gates == gate
            a, n, turn, w = x[:, own], seen[own], turns[own], self.weights[gate].astype(float)
            if n.sum() > 100:
                for _ in range(steps):
                    p = 1 / (1 + np.exp(-(w @ a)))
                    spread = (a * (n * p * (1 - p))) @ a.T
                    w = w + np.linalg.solve(spread + np.eye(MODELS), a @ (n * (turn - p)) - (w - 1 / MODELS))
                self.weights[gate] = w

    def score(self, texts: Texts) -> np.ndarray:
        """The log10 probability of each text."""
        symbols, contexts, begins = _symbols(texts)
        counts = np.diff(begins)
        pieces = -(-counts // SEGMENT)
        owner = np.repeat(np.arange(len(counts)), pieces)
        starts = begins[owner] + _ranges(np.zeros(len(pieces), np.int64), pieces) * SEGMENT
        ends = np.minimum(starts + SEGMENT, begins[owner + 1])
        total, at = np.zeros(len(counts)), 0
        sizes = np.cumsum(ends - starts)
        while at < len(starts):
            to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + _CHUNK, "right")))
            np.add.at(total, owner[at:to], self._segments(symbols, contexts, starts[at:to], ends[at:to]))
            at = to
        return total / math.log(10)

    def _segments(self, symbols: np.ndarray, contexts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        score, by_model = np.zeros(len(starts)), np.ascontiguousarray(self.weights.T)
        refined = np.zeros((MODELS, len(starts)), np.float32)
        weight = np.full((MODELS, len(starts)), 50.0)
        # Longest first, so that the segments that go on after a block are the first ones.
        live, at, size = np.argsort(starts - ends, kind="stable"), starts.copy(), FIRST_BLOCK
        while len(live):
            n = np.minimum(ends[live] - at[live], size)
            some = _ranges(at[live], n)
            turns, x, gates, counts = self.inputs(symbols[some], contexts[:, some])
            cuts = np.cumsum(n) - n
            decisions = np.add.reduceat(counts, cuts)
            cuts = np.cumsum(decisions) - decisions
            logit = np.zeros(len(turns), np.float32)
            for i in range(MODELS):
                weights = by_model[i].take(gates)
                if size > FIRST_BLOCK:
                    weights += np.repeat(refined[i, live], decisions)
                logit += weights * x[i]
            # The probability of the turn that was taken.
            side = 2 * turns - 1
            taken = 1 / (1 + np.exp(-np.clip(logit * side, -15, 15)))
            score[live] += np.add.reduceat(np.log(taken), cuts, dtype=np.float64)
            at[live] += n
            live = live[at[live] < ends[live]]
            if len(live):
                cuts, seen = cuts[: len(live)], decisions[: len(live)].sum()
                missed = 1 - taken[:seen]
                off, spread = missed * side[:seen], missed * taken[:seen]
                for i in range(MODELS):
                    own = x[i, :seen]
                    pull = np.add.reduceat(off * own, cuts)
                    weight[i, live] += MODELS * np.add.reduceat(spread * own * own, cuts)
                    refined[i, live] += pull / weight[i, live]
            size *= 2
        return score


def _word_and_byte_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts: words (kind 0) and symbols (kind 1)."""
    def rows(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(counts)], ["kind", "key", "n"])

    symbols, words, counts, held = np.zeros(END + 1, np.int64), [], [], 0
    for batch in batches:
        for texts in slices(batch.column(0), lower=True):
            symbols[:END] += np.bincount(texts.data, minlength=END)
            symbols[END] += len(texts)
            keys, n = np.unique(texts.hashes.view(np.int64), return_counts=True)
            words.append(keys)
            counts.append(n)
            held += len(keys)
            if held > _HELD:
                yield rows(0, *_summed(words, counts))
                words, counts, held = [], [], 0
    if words:
        yield rows(0, *_summed(words, counts))
    if symbols[END]:
        yield rows(0, np.array([_END_WORD]), symbols[END:])
    yield rows(1, np.arange(END + 1), symbols)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    own, at = np.unique(np.concatenate(keys), return_inverse=True)
    return own, np.bincount(at, np.concatenate(counts), len(own)).astype(np.int64)


def _decision_counter(code: ByteCode):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns_at = np.zeros((MODELS, 2 * SLOTS), np.int32)
        for batch in batches:
            for texts in slices(batch.column(0), lower=True):
                symbols, contexts, _ = _symbols(texts)
                for own, key in zip(turns_at, contexts, strict=True):
                    # Equal symbols in equal contexts are counted first, so that each takes its path once.
                    pairs = np.sort(key.astype(np.uint64) << _SYMBOL_BITS | symbols.astype(np.uint64))
                    ends = np.flatnonzero(np.append(pairs[1:] != pairs[:-1], True))
                    seen, pairs = np.diff(ends, prepend=-1).astype(np.int32), pairs[ends]
                    for at in range(0, len(pairs), _CHUNK):
                        some = pairs[at : at + _CHUNK]
                        turns, (slots,), lengths = _decisions(code, (some & _SYMBOL).astype(np.int64), [(some >> _SYMBOL_BITS).astype(np.uint32)])
                        np.add.at(own, slots * 2 + turns.astype(np.int64), np.repeat(seen[at : at + _CHUNK], lengths))
        for i, part in enumerate(turns_at.reshape(-1, 2 * _PART)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([part.tobytes()])], ["part", "counts"])
    return count


_PART = 1 << 16
_PARTS = MODELS * SLOTS // _PART


def _packed_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of each part of the tables; give its logits and gates, and those of a decision that is left out itself."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            total.setdefault(part, np.zeros(2 * _PART, np.int64))[:] += np.frombuffer(counts.as_buffer(), np.int32)

    def gates(n: np.ndarray) -> bytes:
        return np.where(n > 0, np.minimum(np.log2(np.maximum(n, 1)) + 1, GATES - 1), 0).astype(np.uint8).tobytes()

    for part, counts in total.items():
        zeros, ones = counts.reshape(-1, 2).T
        logits = np.clip(np.rint(np.log((ones + 0.3) / (zeros + 0.3)) * SCALE), -127, 127).astype(np.int8)
        others = np.stack([np.log((ones + 0.3) / (np.maximum(zeros - 1, 0) + 0.3)), np.log((np.maximum(ones - 1, 0) + 0.3) / (zeros + 0.3))], 1)
        levels = (np.clip(np.rint(others * 2), 1 - LEVELS // 2, LEVELS // 2 - 1) + LEVELS // 2).astype(np.uint8)
        row = {"part": part, "logits": logits.tobytes(), "gates": gates(zeros + ones), "levels": levels.tobytes(), "other_gates": gates(zeros + ones - 1)}
        yield pa.RecordBatch.from_pylist([row])


def _kind_counter(code: ByteCode, levels, gates):
    """Count the decisions of texts by gate, level of each context length, and turn."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(math.prod(_KINDS), np.int64)
        for batch in batches:
            for texts in slices(batch.column(0), lower=True):
                symbols, contexts, _ = _symbols(texts)
                # Equal symbols after the same bytes are counted first; the last four bytes include the last two.
                pairs = mixed(contexts[0].astype(np.uint64) << np.uint64(32) | contexts[2]) & ~_SYMBOL | symbols.astype(np.uint64)
                order = np.argsort(pairs)
                pairs = pairs[order]
                ends = np.flatnonzero(np.append(pairs[1:] != pairs[:-1], True))
                times, order = np.diff(ends, prepend=-1), order[ends]
                for at in range(0, len(order), _KIND_CHUNK):
                    some = order[at : at + _KIND_CHUNK]
                    turns, slots, lengths = _decisions(code, symbols[some], contexts[:, some])
                    turns, kind = turns.astype(np.int64), gates.value.take(slots[0]).astype(np.int64)
                    for table, own in zip(levels.value, slots, strict=True):
                        kind = kind * LEVELS + table.take(own * 2 + turns)
                    seen += np.bincount(kind * 2 + turns, np.repeat(times[at : at + _KIND_CHUNK], lengths), len(seen)).astype(np.int64)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["kind", "n"])
    return count


def train(texts: DataFrame, code: ByteCode) -> MixingModel:
    """Count all decisions in ``texts`` (text), then fit the weights on all of them."""
    parts = texts.mapInArrow(_decision_counter(code), "part bigint, counts binary").repartition(_PARTS, "part").mapInArrow(
        _packed_parts, "part bigint, logits binary, gates binary, levels binary, other_gates binary")
    # The tables have a fixed size, a few bytes for each slot.
    tables = {"logits": np.zeros((_PARTS, _PART), np.int8), "gates": np.zeros((_PARTS, _PART), np.uint8),
              "levels": np.zeros((_PARTS, 2 * _PART), np.uint8), "other_gates": np.zeros((_PARTS, _PART), np.uint8)}
    for r in parts.collect():
        for name, table in tables.items():
            table[r.part] = np.frombuffer(r[name], table.dtype)
    model = MixingModel(code, tables["logits"].reshape(MODELS, -1), tables["gates"].reshape(-1)[:SLOTS])
    send = texts.sparkSession.sparkContext.broadcast
    kinds = texts.mapInArrow(_kind_counter(code, send(tables["levels"].reshape(MODELS, -1)), send(tables["other_gates"].reshape(-1)[:SLOTS])), "kind bigint, n bigint")
    # There are half a million kinds at most, however many texts.
    kinds = kinds.groupBy("kind").agg(F.sum("n").alias("n")).toArrow()
    model.fit(kinds["kind"].to_numpy(), kinds["n"].to_numpy())
    return model


def _scores(columns: Iterator[pa.Array], model, common, counts) -> Iterator[pa.Array]:
    for column in columns:
        out: list[list] = [[], [], [], [], []]
        for texts in slices(column, lower=True):
            words, text = texts.hashes.view(np.int64), texts.text
            at = np.minimum(np.searchsorted(common.value, words), max(len(common.value) - 1, 0))
            known = common.value[at] == words if len(common.value) else np.zeros(len(words), bool)
            logs = np.log10(counts.value[at[known]] + 1.0)
            rare = words[~known]
            out[0] += (texts.per_text(text) + 1).tolist()
            out[1] += texts.per_text(text[known]).tolist()
            out[2] += np.bincount(text[known], logs, len(texts)).tolist()
            out[3] += np.split(rare, np.cumsum(texts.per_text(text[~known]))[:-1])
            out[4] += model.value.score(texts).tolist()
        kinds = {"n_tokens": pa.int64(), "n_known": pa.int64(), "logs": pa.float64(), "rare": pa.list_(pa.int64()), "score": pa.float64()}
        yield pa.StructArray.from_arrays([pa.array(x, k) for x, k in zip(out, kinds.values(), strict=True)], list(kinds))


def held_out(doc_id: Column) -> Column:
    """The seventh of the documents that the model doesn't learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def text_scores(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text), learning from those that are not held out.

    ``score`` is the log10 probability of the text under the mixing model, and
    ``base_score`` that of its words and end under add-one word frequencies;
    bits_per_byte is the model's for each byte and the end. A null text counts
    as empty: only its end is scored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    docs = docs.select("doc_id", "text")
    training = docs.where(~held_out(F.col("doc_id")))
    counted = scratch.keep(training.select("text").mapInArrow(_word_and_byte_counts, "kind int, key bigint, n bigint")
                           .groupBy("kind", "key").agg(F.sum("n").alias("n")).where("n > 0"), "counts")
    words = counted.where("kind = 0").select(F.col("key").alias("word"), "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    symbols = np.zeros(END + 1, np.int64)
    for r in counted.where("kind = 1").collect():
        symbols[r.key] = r.n
    model = train(training.select("text"), ByteCode(symbols))
    common = words.orderBy(F.desc("n"), "word").limit(COMMON).toArrow().sort_by("word")
    sent = {"model": model, "common": common["word"].to_numpy(), "counts": common["n"].to_numpy()}
    score = column_function(_scores, "struct<n_tokens: bigint, n_known: bigint, logs: double, rare: array<bigint>, score: double>",
                            **{k: spark.sparkContext.broadcast(v) for k, v in sent.items()})
    scored = scratch.keep(docs.select("doc_id", F.octet_length("text").alias("bytes"), F.monotonically_increasing_id().alias("row"), score("text").alias("s"))
                          .select("doc_id", "bytes", "row", "s.*"), "scored")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words, "word")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    end = words.where(F.col("word") == int(_END_WORD)).first()
    none = F.lit(0)
    return scored.join(rare, "row", "left").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", none) + (1 if end else 0)).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", none) + math.log10((end.n if end else 0) + 1)
         - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        "score", (-F.col("score") * math.log2(10) / (F.coalesce("bytes", none) + 1)).alias("bits_per_byte"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model and baseline scores of every document."""
    return text_scores(spark.read.parquet(f"{folder}/documents.parquet"))
