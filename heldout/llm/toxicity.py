"""Toxicity scores from the nearest labelled examples.

Examples and texts become TF-IDF vectors over all words of the examples;
document frequencies come from the whole corpus. Words weigh more the better
they tell the two labels apart, and none is left out, so that rare words count
too. A text's nearest examples by cosine vote on its label, each with its
similarity; faint ones count less than in proportion.

The search is exact. An inverted index adds up, for every example, what the words
of a text contribute to its cosine; the commonest words are held as full rows and
multiplied for many texts at once. The few examples that rounding leaves in
question for the k best are then scored again in full precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.byte_pairs import _ranges
from heldout.llm.words import PUNCTUATED, column_function, slices

#: At most so many labelled examples are used, chosen by a hash of their ids.
MAX_EXAMPLES = 20_000
#: The weight of a word that tells nothing about the labels, in units of chi-squared.
LEAST_TELLING = 0.1
NEIGHBOURS = 25
#: Votes of the base rate, so that faint resemblance alone decides nothing.
PRIOR_VOTES = 1.0
#: More than 32-bit sums of weights are off by.
_ROUNDING = 1e-5
#: So many examples are inverted at once.
_EXAMPLES = 1 << 10
#: So many texts are looked up together.
_TEXTS = 64
#: Bytes of text whose words are found at once; the index already fills much of a worker's memory.
_SLICE = 1 << 17
#: A list that holds more than one example in so many is kept as a full row instead.
_SPARSE = 12


class ExampleIndex:
    """Inverted index over the unit vectors of labelled examples; ``idf`` is the weight of each word.

    The vectors lie end to end: ``term`` holds the words of each example,
    ascending, ``counts`` how often it has them, and ``ends`` where it begins. The
    driver only holds these arrays; the index is made from them where it is first
    searched.
    """

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, ends: np.ndarray, term: np.ndarray, counts: np.ndarray, words: np.ndarray, idf: np.ndarray):
        self.words, self.idf, self.ids, self.toxic, self.ends = words, idf, ids, toxic, ends
        self.base_rate = float(toxic.mean()) if len(toxic) else 0.0
        self.term, self.counts = term.astype(np.int32), counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
        self.ready = False

    def _prepare(self) -> None:
        """Weigh and invert the vectors, some examples at a time to save memory."""
        n = len(self.ids)
        lists = np.bincount(self.term, minlength=len(self.words))
        common = np.flatnonzero(lists * _SPARSE > n)
        self.row = np.full(len(self.words), -1, np.int32)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), n), np.float32)
        lists[common] = 0
        self.begins = np.concatenate([[0], np.cumsum(lists)])
        self.at = np.empty(self.begins[-1], np.min_scalar_type(n))
        self.weight = np.empty(self.begins[-1], np.float32)
        self.unit_weight = np.empty(len(self.term), np.float32)
        free = self.begins[:-1].copy()
        for low in range(0, n, _EXAMPLES):
            ends = self.ends[low : low + _EXAMPLES + 1]
            some = slice(ends[0], ends[-1])
            term, own = self.term[some], np.repeat(np.arange(len(ends) - 1), np.diff(ends))
            weight = (1 + np.log(self.counts[some], dtype=np.float32)) * self.idf[term]
            weight /= np.sqrt(np.bincount(own, weight * weight, len(ends) - 1)).astype(np.float32)[own]
            self.unit_weight[some] = weight
            own += low
            full = self.row[term] >= 0
            self.rows[self.row[term[full]], own[full]] = weight[full]
            by = np.flatnonzero(~full)
            by = by[np.argsort(term[by], kind="stable")]
            words, sizes = np.unique(term[by], return_counts=True)
            to = _ranges(free[words], sizes)
            self.at[to], self.weight[to] = own[by], weight[by]
            free[words] += sizes
        self.counts = None
        self.sought = np.zeros(len(self.words))
        self.ready = True

    def unit(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = (1 + np.log(counts)) * self.idf[terms]
        return terms, weight / (np.sqrt(weight @ weight) or 1.0)

    def _cosines(self, some: np.ndarray, terms: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Cosines of some examples with the unit vector of ``terms`` (ascending)."""
        sizes = self.ends[some + 1] - self.ends[some]
        at = _ranges(self.ends[some], sizes)
        self.sought[terms] = weight
        products = self.unit_weight[at] * self.sought[self.term[at]]
        self.sought[terms] = 0
        return np.bincount(np.repeat(np.arange(len(some)), sizes), products, len(some))

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int = NEIGHBOURS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For the words (ascending) and counts of each text, the positions and cosines of its ``k`` nearest examples.

        Only cosines over 0 count, and ties go to smaller ids. What the commonest
        words add is worked out for all texts at once.
        """
        if not self.ready:
            self._prepare()
        texts = [self.unit(terms, counts) for terms, counts in texts]
        common = np.zeros((len(texts), len(self.rows)), np.float32)
        for i, (terms, weight) in enumerate(texts):
            row = self.row[terms]
            common[i, row[row >= 0]] = weight[row >= 0]
        for (terms, weight), scores in zip(texts, common @ self.rows, strict=True):
            some = self._possible(terms, weight, scores, k)
            cosines = self._cosines(some, terms, weight)
            best = np.lexsort((self.ids[some], -np.round(cosines, 9)))[:k]
            best = best[cosines[best] > 0]
            yield some[best], cosines[best]

    def _possible(self, terms: np.ndarray, weight: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """The examples that can be among the ``k`` nearest; ``scores`` holds what the commonest words add."""
        n = len(self.ids)
        if n <= k:
            return np.arange(n)
        begins = self.begins[terms]
        sizes = self.begins[terms + 1] - begins
        at = _ranges(begins, sizes)
        scores = scores + np.bincount(self.at[at], self.weight[at] * np.repeat(weight.astype(np.float32), sizes), n).astype(np.float32)
        return np.flatnonzero(scores >= max(np.partition(scores, -k)[-k] - _ROUNDING, _ROUNDING / 10))

    def votes(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """The score of each text with these words, and the examples it rests on with their cosines."""
        for near, cosines in self.nearest(texts):
            # Relative to the nearest, so that a few close examples outweigh many faint ones.
            weight = cosines**2 / cosines.max(initial=1e-9)
            votes = weight @ self.toxic[near] + PRIOR_VOTES * self.base_rate
            yield float(votes / (weight.sum() + PRIOR_VOTES)), self.ids[near], cosines


def _found(column: pa.Array, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Which of ``words`` (ascending hashes) each text holds, and how often."""
    for texts in slices(column, lower=True, space=PUNCTUATED, size=_SLICE):
        place = np.minimum(np.searchsorted(words, texts.hashes), max(len(words) - 1, 0))
        hit = np.flatnonzero(words[place] == texts.hashes) if len(words) else np.zeros(0, np.int64)
        cells, counts = np.unique(texts.text[hit] * len(words) + place[hit], return_counts=True)
        cuts = np.searchsorted(cells, np.arange(len(texts) + 1) * len(words))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield cells[a:b] % max(len(words), 1), counts[a:b]


def _word_counts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The distinct words of each text, as hashes, and how often it holds each."""
    for column in columns:
        both = []
        for texts in slices(column, lower=True, space=PUNCTUATED):
            cuts = np.searchsorted(texts.text, np.arange(len(texts) + 1))
            both += [np.unique(texts.hashes[a:b], return_counts=True) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        yield pa.StructArray.from_arrays([pa.array([x[0].view(np.int64) for x in both], pa.list_(pa.int64())),
                                          pa.array([x[1] for x in both], pa.list_(pa.int32()))], ["words", "counts"])


def _frequencies(words) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many texts of a task hold each of ``words``: one row for each word found."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words.value), np.int64)
        for batch in batches:
            found = [terms for terms, _ in _found(batch.column(0), words.value)]
            if found:
                total += np.bincount(np.concatenate(found), minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "texts"])
    return count


def _votes(columns: Iterator[pa.Array], index) -> Iterator[pa.Array]:
    known: dict[bytes, tuple] = {}
    for column in columns:
        out, texts = [], _found(column, index.value.words)
        while some := list(islice(texts, _TEXTS)):
            if len(known) >= 5_000:
                known.clear()
            keys = [blake2b(terms.tobytes() + counts.tobytes(), digest_size=16).digest() for terms, counts in some]
            new = {key: text for key, text in zip(keys, some, strict=True) if key not in known}
            known.update(zip(new, index.value.votes(list(new.values())), strict=True))
            out += [known[key] for key in keys]
        kinds = {"score": pa.float64(), "neighbours": pa.list_(pa.int64()), "cosines": pa.list_(pa.float64())}
        yield pa.StructArray.from_arrays([pa.array([x[i] for x in out], k) for i, k in enumerate(kinds.values())], list(kinds))


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, ascending, and the place of each key among them, in 32 bits."""
    words = np.unique(keys)
    term = np.empty(len(keys), np.int32)
    for at in range(0, len(keys), 1 << 20):
        term[at : at + (1 << 20)] = np.searchsorted(words, keys[at : at + (1 << 20)])
    return words, term


def build_index(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """Index the labelled examples among ``docs`` (doc_id, text); ``labels`` has doc_id and toxic (0 or 1).

    Rows without a label or id are left out, and a text counts once however
    many copies are labelled. Without any examples every score is 0.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES))
    # At most MAX_EXAMPLES ids and labels are sent to every task.
    examples = docs.join(F.broadcast(chosen), "doc_id")
    distinct = examples.groupBy(F.sha2("text", 256).alias("sha")).agg(F.min(F.struct("doc_id", "toxic")).alias("first")).select("first.*")
    ids = [(r.doc_id, r.toxic) for r in distinct.collect()]
    picked = F.broadcast(spark.createDataFrame(ids, "doc_id bigint, toxic int"))
    counts = column_function(_word_counts, "struct<words: array<bigint>, counts: array<int>>")
    # The words of at most MAX_EXAMPLES texts.
    rows = docs.join(picked, "doc_id").select("doc_id", "toxic", counts("text").alias("v")).select("doc_id", "toxic", "v.*").toArrow().sort_by("doc_id")
    ids, toxic = rows["doc_id"].to_numpy(), rows["toxic"].to_numpy().astype(float)
    sizes = pc.list_value_length(rows["words"]).to_numpy()
    words, term = _numbered(pc.list_flatten(rows["words"]).to_numpy().view(np.uint64))
    frequency = np.zeros(len(words))
    found = docs.select("text").mapInArrow(_frequencies(spark.sparkContext.broadcast(words)), "term bigint, texts bigint")
    found = found.groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    frequency[found["term"].to_numpy()] = found["texts"].to_numpy()
    # Chi-squared of the toxic texts with a word against their share of all examples; the 1 tempers words of few examples.
    share = toxic.mean() if len(toxic) else 0.0
    texts, toxic_texts = np.bincount(term, minlength=len(words)), np.bincount(term, np.repeat(toxic, sizes), len(words))
    telling = (toxic_texts - share * texts) ** 2 / (share * (1 - share) * texts + 1)
    weight = (np.log((docs.count() + 1) / (frequency + 1)) + 1e-3) * (LEAST_TELLING + telling)
    counts = pc.list_flatten(rows["counts"]).to_numpy()
    del rows, found
    return ExampleIndex(ids, toxic, np.concatenate([[0], np.cumsum(sizes)]), term, counts, words, weight.astype(np.float32))


def scorer(spark: SparkSession, index: ExampleIndex) -> Callable[[str], Column]:
    """A column function: score, neighbours and their cosines of each text; null texts count as empty."""
    return column_function(_votes, "struct<score: double, neighbours: array<bigint>, cosines: array<double>>",
                           index=spark.sparkContext.broadcast(index))


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs``, learning from the labels that are not held out.

    The score rests on the text alone; equal texts get equal scores. Null and
    empty texts, and those without a word of the examples, get the share of toxic examples.
    """
    index = build_index(docs, labels.where(~held_out(F.col("doc_id"))))
    s = F.col("s")
    return docs.select("doc_id", scorer(docs.sparkSession, index)("text").alias("s")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), s["score"].alias("score"),
        (s["score"] >= 0.5).cast("int").alias("predicted"), s["neighbours"].alias("neighbours"), s["cosines"].alias("cosines"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score under 0.5."""
    index = build_index(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(scorer(docs.sparkSession, index)("text")["score"] < 0.5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score, prediction and evidence for every document."""
    return toxicity_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
