"""Words that are followed by the same words: an exact nearest-neighbour join over sets of followers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heldout.plans.workspace import materialize, scratch_folder

#: At most about so many followers, over all their sets, stand in one block.
BLOCK = 4_000_000


def _most_similar(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each set of one block the ``k`` most similar sets of another; ties go to more shared followers, then to the smaller ``place``."""
    def compare(asked: pa.Table, filed: pa.Table) -> pa.Table:
        names, places = filed["set"].to_numpy(), filed["place"].to_numpy()
        sizes = pc.list_value_length(filed["followers"]).to_numpy()
        followers = pc.list_flatten(filed["followers"]).to_numpy()
        order = np.argsort(followers, kind="stable")
        # The sets of each follower lie side by side, in the order of ``known``.
        holders = np.repeat(np.arange(len(filed)), sizes)[order]
        known, starts = np.unique(followers[order], return_index=True)
        ends = np.append(starts[1:], len(holders))
        found = []
        for name, own in zip(asked["set"].to_numpy(), asked["followers"], strict=True):
            own = own.values.to_numpy()
            at = np.searchsorted(known, own)
            at = at[known[np.minimum(at, len(known) - 1)] == own] if len(known) else at[:0]
            if not len(at):
                continue
            shared = np.bincount(np.concatenate([holders[a:b] for a, b in zip(starts[at], ends[at], strict=True)]), minlength=len(filed))
            near = np.flatnonzero(shared)
            similarity = shared[near] / (len(own) + sizes[near] - shared[near])
            if len(near) > k:
                good = similarity >= np.partition(similarity, -k)[-k]
                near, similarity = near[good], similarity[good]
            best = np.lexsort((places[near], -shared[near], -similarity))[:k]
            found.append((np.full(len(best), name), names[near[best]], shared[near[best]], similarity[best]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.zeros(0, t) for t in ("i8", "i8", "i8", "f8")]
        return pa.table(columns, ["a", "b", "shared", "similarity"])
    return compare


def words_used_alike(counts: DataFrame, k: int = 5) -> DataFrame:
    """For each word the ``k`` words whose sets of next words have the highest Jaccard similarity to its own.

    ``counts`` holds distinct trigrams (w1, w2, w3); w2 follows w1, and w3 follows
    w2. Ties go to more shared followers, then to the smaller word. Words with
    equal sets are one row of the search, so crowds of words with a single common
    follower cost nothing.

    The sets are dealt into blocks, and every block meets every other. A task adds
    up the lists of sets that hold each follower, so a pair of sets is never a row:
    only the best few of each set leave the task. What is shuffled is the sets,
    once for each block that they meet.

    No follower is left out and no list is cut, so the result is exact. Followers
    are compared by a 64-bit hash. Columns: word, rank, alike, shared, similarity.
    """
    spark = counts.sparkSession
    folder = scratch_folder(spark, "alike")
    after = F.explode(F.array(F.struct(F.col("w1").alias("word"), F.col("w2").alias("next")), F.struct(F.col("w2").alias("word"), F.col("w3").alias("next"))))
    pairs = materialize(counts.select(after.alias("p")).select("p.word", F.xxhash64("p.next").alias("next")).distinct(), f"{folder}/pairs")

    # Equal sets have equal sums of two hashes, added up in any order.
    name = F.struct(F.count("*").alias("size"), *(F.sum(F.xxhash64("next", F.lit(i)).cast("decimal(38,0)")).alias(f"sum{i}") for i in (1, 2)))
    words = materialize(pairs.groupBy("word").agg(name.alias("name")).select("word", F.xxhash64("name.size", "name.sum1", "name.sum2").alias("set")),
                        f"{folder}/words")
    # A word's neighbours in its own set are the smallest others, so k + 1 of a set are enough.
    in_set = Window.partitionBy("set").orderBy("word")
    members = materialize(words.withColumn("n", F.row_number().over(in_set)).where(F.col("n") <= k + 1), f"{folder}/members")
    # Sets are placed in the order of their smallest words, which settles ties between them.
    placed = materialize(members.where("n = 1").select("word", "set").orderBy("word").withColumn("place", F.monotonically_increasing_id()), f"{folder}/placed")
    sets = materialize(pairs.join(placed, "word").groupBy("set", "place").agg(F.collect_list("next").alias("followers")), f"{folder}/sets")

    entries = pairs.count()
    filed_blocks = entries // BLOCK + 1
    asked_blocks = max(filed_blocks, min(4 * spark.sparkContext.defaultParallelism, entries // 1_000 + 1))

    def block(n: int):
        return F.pmod(F.xxhash64("set"), F.lit(n)).cast("int")

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    tasks = 2 * asked_blocks * filed_blocks
    asked = sets.select("set", "followers", block(asked_blocks).alias("i"), each(filed_blocks).alias("j")).repartition(tasks, "i", "j")
    filed = sets.select("set", "place", "followers", each(asked_blocks).alias("i"), block(filed_blocks).alias("j")).repartition(tasks, "i", "j")
    # A set is its own nearest, so its k best others are among k + 1.
    near = asked.groupBy("i", "j").cogroup(filed.groupBy("i", "j")).applyInArrow(_most_similar(k + 1), "a long, b long, shared long, similarity double")
    alike = materialize(near, f"{folder}/near").join(members.select(F.col("set").alias("b"), F.col("word").alias("alike")), "b")
    order = (F.desc("similarity"), F.desc("shared"), "alike")
    nearest = materialize(alike.withColumn("n", F.row_number().over(Window.partitionBy("a").orderBy(*order))).where(F.col("n") <= k + 1)
                          .select(F.col("a").alias("set"), "alike", "shared", "similarity"), f"{folder}/nearest")
    ranked = words.join(nearest, "set").where("word != alike").withColumn("rank", F.row_number().over(Window.partitionBy("word").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("word", "rank", "alike", "shared", "similarity")
