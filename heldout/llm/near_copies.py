"""Groups of near copies: texts whose sets of five-word runs have a Jaccard similarity of 0.8 or more.

Texts with equal sets form one class at once, so thousands of exact copies
cost one row afterwards. The classes are joined through MinHash LSH: every
tree labels a text with a sequence of MinHash values, as long as pairs at the
threshold still share one with the wanted probability, and texts that share a
sequence meet.

Texts that meet are gathered in blocks of bounded size, and blocks with texts
that meet are compared pair by pair, each two blocks once, whatever the number
of trees that brought them together. So every link is found and counted once,
also where thousands of texts meet. A comparison returns one row for each
linked text, not one for each link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.scratch import Scratch
from heldout.llm.words import Texts, column_function, mixed, repeated, slices
from heldout.plans.workspace import broadcast_if_small

RUN_WORDS, SIMILARITY = 5, 0.8
TREES, DEPTH, RECALL = 16, 8, 0.995
#: The size of a block in runs, where each text counts as so many more: bounds the run sets and the table of similarities.
BLOCK_RUNS, TEXT_COST = 1 << 17, 64
#: So many runs are compared at once.
_COLUMNS = 4096

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, TREES * DEPTH, dtype=np.uint32)


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix under which pairs of this similarity meet in some tree often enough."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def _runs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word runs and the text of each; a text of one to four words is one run."""
    runs, first = texts.shingles(RUN_WORDS)
    text = texts.text[first]
    counts = texts.per_text(texts.text)
    short = np.flatnonzero((counts > 0) & (counts < RUN_WORDS))
    ends = np.cumsum(counts)
    whole = texts.hashed(texts.spans[0][(ends - counts)[short]], texts.spans[1][ends[short] - 1])
    text = np.concatenate([text, short])
    order = np.argsort(text, kind="stable")
    return np.concatenate([runs, whole])[order], text[order]


def _once(runs: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each run once per text, sorted by text."""
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    once = np.ones(len(runs), bool)
    once[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    return runs[once], text[once]


def _signatures(columns: Iterator[pa.Array], length: int) -> Iterator[pa.Array]:
    for column in columns:
        sets, sizes, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, TREES), np.int64)]
        for texts in slices(column):
            runs, text = _runs(texts)
            full, begins = np.unique(text, return_index=True)
            ident = np.zeros(len(texts), np.uint64)
            key = np.zeros((len(texts), TREES), np.uint64)
            distinct, own = _once(runs, text)
            if len(full):
                # The sum over distinct runs names the set.
                ident[full] = mixed(np.add.reduceat(mixed(distinct), np.searchsorted(own, full))) | np.uint64(1)
                small = (runs >> np.uint64(32)).astype(np.uint32)
                for tree in range(TREES):
                    label = np.full(len(full), tree + 1, np.uint64)
                    for i in range(tree * DEPTH, tree * DEPTH + length):
                        least = np.minimum.reduceat(small * _FACTORS[i] + _SHIFTS[i], begins)
                        label = mixed(label * np.uint64(31) + least)
                    key[full, tree] = label
            sets.append(ident.view(np.int64))
            sizes.append(np.bincount(own, minlength=len(texts)))
            keys.append(key.view(np.int64))
        flat = np.concatenate(keys).ravel()
        lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, TREES, dtype=np.int32), flat)
        yield pa.StructArray.from_arrays([pa.array(np.concatenate(sets)), pa.array(np.concatenate(sizes)), lists], ["runs", "size", "keys"])


def _run_sets(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The distinct runs of each text, as bytes."""
    for column in columns:
        out = []
        for texts in slices(column):
            runs, text = _once(*_runs(texts))
            cuts = np.searchsorted(text, np.arange(len(texts) + 1))
            out += [runs[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        yield pa.array(out, pa.binary())


def _unpacked(block: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and set sizes of a block's texts, all their runs, and the place of each run's text; repeated ids count once."""
    sets = {x["id"]: x["runs"] for x in block}
    sizes = np.array([len(x) // 8 for x in sets.values()], np.int64)
    return np.array(list(sets), np.int64), sizes, np.frombuffer(b"".join(sets.values()), np.uint64), np.repeat(np.arange(len(sets)), sizes)


def alike(one: tuple[np.ndarray, ...], other: tuple[np.ndarray, ...], same: bool) -> np.ndarray:
    """Which texts of one block are near copies of which of the other; in the ``same`` block, each also of itself."""
    (_, sizes, runs, text), (_, other_sizes, other_runs, other_text) = one, other
    # Only runs that can be common to two texts are looked up.
    common = np.unique(runs[repeated(runs)]) if same else np.intersect1d(runs, other_runs)
    shared = np.zeros((len(sizes), len(other_sizes)), np.float32)
    for at in range(0, len(common), _COLUMNS):
        some = common[at : at + _COLUMNS]
        tables = []
        for r, t, n in ((runs, text, len(sizes)), (other_runs, other_text, len(other_sizes))):
            place = np.minimum(np.searchsorted(some, r), len(some) - 1)
            hit = some[place] == r
            table = np.zeros((n, len(some)), np.float32)
            table[t[hit], place[hit]] = 1
            tables.append(table)
        shared += tables[0] @ tables[1].T
    links = shared / np.maximum(sizes[:, None] + other_sizes - shared.astype(np.float64), 1) >= SIMILARITY
    if same:
        np.fill_diagonal(links, True)
    return links


def _groups(links: np.ndarray, ids: np.ndarray, other_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each text of both blocks is connected with through their links."""
    part, other_part = ids.copy(), other_ids.copy()
    todo = links.any(1)
    while todo.any():
        rows, columns = np.zeros(len(ids), bool), np.zeros(len(other_ids), bool)
        new = np.array([np.argmax(todo)])
        while len(new):
            rows[new] = True
            reached = links[new].any(0) & ~columns
            columns |= reached
            new = np.flatnonzero(links[:, reached].any(1) & ~rows)
        part[rows] = other_part[columns] = min(ids[rows].min(), other_ids[columns].min())
        todo &= ~rows
    return part, other_part


def _compared(one: pa.Array, other: pa.Array) -> pa.Array:
    """For each two blocks, their linked texts: id, the smallest id each is connected with, and its number of links."""
    out = []
    for a, b in zip(one, other, strict=True):
        a, b = _unpacked(a.as_py()), _unpacked(b.as_py())
        same = np.array_equal(np.sort(a[0]), np.sort(b[0]))
        if same:
            b = a
        links = alike(a, b, same)
        part, other_part = _groups(links, a[0], b[0])
        sides = [(a[0], part, links.sum(1) - same)] + ([] if same else [(b[0], other_part, links.sum(0))])
        out.append([{"id": i, "part": p, "n": n} for ids, parts, counts in sides
                    for i, p, n in zip(ids.tolist(), parts.tolist(), counts.tolist(), strict=True) if n])
    return pa.array(out, pa.list_(pa.struct({"id": pa.int64(), "part": pa.int64(), "n": pa.int64()})))


def _links(members: DataFrame, docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Links among ``members`` (id, size, key) with a common key: id, part (an id it is connected with) and n (links)."""
    places = scratch.keep(members.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.col("size") + TEXT_COST).alias("weight"))
                          .where("n > 1").select("key", "weight"), "places")
    met = scratch.keep(members.join(places, "key").select("id", "key", "weight"), "met")
    # A text's block is a share of the largest crowd it is in, so that crowds which overlap use the same blocks.
    home = F.max(F.struct("weight", "key"))
    share = F.pmod(F.xxhash64("id"), F.ceil(F.col("home.weight") / BLOCK_RUNS))
    placed = scratch.keep(met.groupBy("id").agg(home.alias("home")).select("id", F.xxhash64("home.key", share).alias("block")), "placed")
    meeting = met.join(placed, "id").select("key", "block").distinct().groupBy("key").agg(F.collect_list("block").alias("blocks"))
    pairs = scratch.keep(meeting.select("blocks", F.explode("blocks").alias("x")).select("x", F.explode("blocks").alias("y")).where("x <= y").distinct()
                         # Either may come first, so that the last block of a crowd does not meet all others in one task.
                         .select(*(F.when(F.xxhash64("x", "y") % 2 == 0, F.col(a)).otherwise(F.col(b)).alias(c)
                                   for a, b, c in (("x", "y", "one"), ("y", "x", "other")))), "pairs")
    # Few texts meet others: where their ids are few enough to send to all tasks, no text is shuffled.
    sets = docs.join(broadcast_if_small(placed), docs["doc_id"] == placed["id"]).select("block", "id", column_function(_run_sets, "binary")("text").alias("runs"))
    blocks = scratch.keep(sets.groupBy("block").agg(F.collect_list(F.struct("id", "runs")).alias("texts")), "blocks")
    # Shuffled, not broadcast, so that few pairs of blocks spread over the tasks too.
    one, other = (blocks.select(F.col("block").alias(x), F.col("texts").alias(f"{x}_texts")).hint("merge") for x in ("one", "other"))
    compared = F.arrow_udf(_compared, "array<struct<id: bigint, part: bigint, n: bigint>>")
    # From a plain explode Spark infers a filter on the lists, and would compare all blocks a second time for it.
    links = scratch.keep(pairs.join(one, "one").join(other, "other").select(compared("one_texts", "other_texts").alias("found"))
                         .select(F.explode_outer("found").alias("f")).where("f is not null").select("f.*"), "links")
    scratch.drop(places, met, placed, pairs, blocks)
    return links


def connected(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest id that each id of ``links`` (a, b) is connected with: (id, part).

    Alternates two steps that both replace links by links to smaller ids,
    until every group is a star around its smallest id. No step gathers the
    neighbours of an id.
    """
    edges = scratch.keep(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("part")).where("id != part").distinct(), "edges")
    while True:
        # A finished group: every id but the smallest has one link, and that to an id without one.
        ends = edges.select("id", F.lit(1).alias("below"), F.lit(0).alias("above")).union(edges.select("part", F.lit(0), F.lit(1)))
        if ends.groupBy("id").agg(F.sum("below").alias("below"), F.max("above").alias("above")).where("below + above > 1").isEmpty():
            return edges
        both = edges.union(edges.select(F.col("part").alias("id"), F.col("id").alias("part")))
        least = both.groupBy("id").agg(F.least("id", F.min("part")).alias("least"))
        large = scratch.keep(edges.join(least.withColumnRenamed("id", "part"), "part").select("id", F.col("least").alias("part"))
                             .union(least.where("least < id")), "edges")
        lower = large.groupBy("id").agg(F.min("part").alias("least"))
        small = scratch.keep(large.join(lower, "id").select(F.col("part").alias("id"), F.col("least").alias("part"))
                             .union(lower).where("id != part").distinct(), "edges")
        scratch.drop(edges, large)
        edges = small


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """The class of near copies that each row of ``docs`` (doc_id, text) belongs to.

    Returns doc_id, class_id (the smallest doc_id of its class), n_copies (rows
    with the same set of runs, itself included) and n_links (how many other sets
    of runs are near copies of its own). Texts without words are alone in their
    class; rows without an id keep a null id and get the class of their text.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signatures = column_function(_signatures, "struct<runs: bigint, size: bigint, keys: array<bigint>>", length=prefix_length())
    signed = scratch.keep(docs.select("doc_id", signatures("text").alias("s")).select("doc_id", "s.*"), "signatures")
    has_words = F.col("runs") != 0
    same = scratch.keep(signed.where(has_words).groupBy("runs").agg(F.min("doc_id").alias("id"), F.count("*").alias("n_copies")), "same")
    firsts = signed.where(has_words).join(same.where("id is not null").select("runs", F.col("id").alias("doc_id")), ["runs", "doc_id"], "left_semi")

    links = _links(firsts.select(F.col("doc_id").alias("id"), "size", F.explode("keys").alias("key")), docs, scratch)
    parts = connected(links.select(F.col("id").alias("a"), F.col("part").alias("b")), scratch)
    degree = links.groupBy("id").agg(F.sum("n").alias("n_links"))
    known = scratch.keep(same.join(parts, "id", "left").join(degree, "id", "left").select(
        "runs", F.coalesce("part", "id").alias("class_id"), "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links")), "classes")
    return signed.select("doc_id", "runs").join(known, "runs", "left").select(
        "doc_id", F.when(has_words, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs``, with all its columns, for each class of near copies: that with the smallest id.

    Rows without an id, and texts without words, stay.
    """
    classes = near_copy_classes(docs.where("doc_id is not null"))
    staying = classes.where("doc_id = class_id").select("doc_id").distinct()
    kept = docs.where("doc_id is not null").join(staying, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id is null")).select(docs.columns)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_copy_classes(spark.read.parquet(f"{folder}/documents.parquet"))
