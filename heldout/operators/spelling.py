"""Trigrams that differ by one character: an approximate join through an index of deletions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.functions import columns as C
from heldout.plans.workspace import materialize, scratch_folder


def _without(text: str, gap: str) -> Column:
    """Every text that ``text`` becomes when one character other than a space gives way to ``gap``."""
    cut = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.when(
        F.substring(text, i, F.lit(1)) != " ",
        F.concat(F.substring(text, F.lit(1), i - 1), F.lit(gap), F.substring(text, i + 1, F.length(text)))))
    return F.array_distinct(F.array_compact(cut))


def respelled_trigrams(counts: DataFrame) -> DataFrame:
    """Pairs of trigrams of which one becomes the other by inserting, deleting or replacing one character.

    ``counts`` has w1, w2, w3, r0 and r1. Both trigrams have two spaces, so a
    change of one character lies within one word. Two texts that differ by a
    replaced character are equal once that character is a gap; where a character
    was inserted, one text equals the other without it. So each trigram is filed
    under the hashes of its gapped and shortened texts, and only trigrams that
    meet under one of them are compared, never all that share two words. Every
    pair that meets is a result, but for a rare collision of hashes, so no key
    costs more than the rows it returns. Columns: ngram (the rarer), usual,
    ngram_occurrences, usual_occurrences.
    """
    rows = materialize(counts.select(F.monotonically_increasing_id().alias("row"), C.trigram_text("w1", "w2", "w3").alias("text"), (F.col("r0") + F.col("r1")).alias("n")),
                       f"{scratch_folder(counts.sparkSession, 'spelling')}/trigrams")

    def filed(row: str, keys: Column) -> DataFrame:
        return rows.select(F.explode(F.transform(keys, lambda x: F.xxhash64(x))).alias("key"), F.col("row").alias(row))

    # Spark takes the filed rows for as small as the trigrams, which are many times fewer, and would broadcast them.
    # They carry a number in place of the text, which only those that meet look up.
    # A tab never occurs in a word, so it marks the gap and with it the place.
    gapped = filed("a", _without("text", "\t")).join(filed("b", _without("text", "\t")).hint("merge"), "key").where("a < b")
    shorter = filed("a", _without("text", "")).join(filed("b", F.array("text")).hint("merge"), "key")
    left, right = (rows.select(F.col("row").alias(x), F.col("text").alias(f"{x}_text"), F.col("n").alias(f"{x}_n")) for x in "ab")
    met = gapped.union(shorter).join(left, "a").join(right, "b").where(F.levenshtein("a_text", "b_text") == 1)
    a, b = (F.struct(F.col(f"{x}_n").alias("n"), F.col(f"{x}_text").alias("text")) for x in "ab")
    # The usual one has more occurrences; with as many, it is the smaller text.
    a_usual = (F.col("a_n") > F.col("b_n")) | ((F.col("a_n") == F.col("b_n")) & (F.col("a_text") < F.col("b_text")))
    pair = met.select(F.when(a_usual, b).otherwise(a).alias("rare"), F.when(a_usual, a).otherwise(b).alias("usual"))
    return pair.select(F.col("rare.text").alias("ngram"), F.col("usual.text").alias("usual"),
                       F.col("rare.n").alias("ngram_occurrences"), F.col("usual.n").alias("usual_occurrences"))
