"""Longer texts from a trigram model: likeliest continuations, suggestions while typing, random phrases.

A *context* is a word pair (w1, w2) of the model. Every function takes a model
(``w1, w2, w3, probability``) and works on all of it at once: a phrase grows by
joins over all contexts or phrases, never by a lookup per phrase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heldout.operators import ranking as RK
from heldout.plans.workspace import broadcast_if_small, materialize, scratch_folder

CONTEXT = RK.CONTEXT
#: A drawn word is found by way of its first so many characters; the first word of a phrase, among all words, in more steps.
_BEGINNINGS, _FIRST_BEGINNINGS = (2,), (2, 4)


def complete_phrases(model: DataFrame, words: int = 10) -> DataFrame:
    """Each context continued by its likeliest next word, again and again, up to ``words`` words.

    A phrase stops early when its last two words are no context. Pointer
    doubling: a row knows a context's next 1, 2, 4, ... words and the context
    they lead to, and one self-join doubles them. So the number of joins is the
    logarithm of the length, and contexts that lead to the same place share its
    continuation; loops simply go on. Each pass is written first, so adaptive
    execution can split a place that very many contexts lead to. Ties in
    probability take the smallest word. Columns: w1, w2, phrase, words.
    """
    folder = scratch_folder(model.sparkSession, "phrases")
    best = RK.top_k_next_words(model, 1)
    known = materialize(best.select(*CONTEXT, F.array("w3").alias("more"), F.col("w2").alias("end1"), F.col("w3").alias("end2")), f"{folder}/1")
    length = 1
    while length < words - 2:
        after = known.select(F.col("w1").alias("end1"), F.col("w2").alias("end2"), F.col("more").alias("then"),
                             F.col("end1").alias("next1"), F.col("end2").alias("next2"))
        # Phrases that have stopped stay out of the join: they would all share the key NULL.
        going = known.where(F.col("end1").isNotNull()).join(after, ["end1", "end2"], "left").select(
            *CONTEXT, F.when(F.col("then").isNull(), F.col("more")).otherwise(F.concat("more", "then")).alias("more"),
            F.col("next1").alias("end1"), F.col("next2").alias("end2"))
        length *= 2
        known = materialize(going.unionByName(known.where(F.col("end1").isNull())), f"{folder}/{length}")
    more = F.slice("more", 1, words - 2)
    return known.select(*CONTEXT, F.concat_ws(" ", "w1", "w2", F.array_join(more, " ")).alias("phrase"), (F.size(more) + 2).alias("words"))


def typed_suggestions(model: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` likeliest next words of a context for every beginning typed so far.

    Each row stands once under every beginning of its w3, in code points. Spark
    cuts every (context, beginning) to its best ``k`` in each task before the
    shuffle, so a context with millions of next words sends at most ``k`` rows
    per beginning and task. Columns: w1, w2, typed, rank, w3, probability.
    """
    ends = F.sequence(F.lit(1), F.length("w3"))
    typed = model.select(*CONTEXT, F.explode(F.transform(ends, lambda n: F.substring("w3", F.lit(1), n))).alias("typed"), "w3", "probability")
    order = Window.partitionBy(*CONTEXT, "typed").orderBy(F.desc("probability"), "w3")
    return (typed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select(*CONTEXT, "typed", "rank", "w3", "probability"))


def _uniform(phrase: str, draw: int, seed: int) -> Column:
    """A number in [0, 1) for one draw: the first 32 bits of MD5 of ``seed|phrase|draw``."""
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col(phrase).cast("string"), F.lit(str(draw))))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / 2**32


def random_phrases(model: DataFrame, phrases: int = 10_000, words: int = 10, seed: int = 42) -> DataFrame:
    """``phrases`` texts drawn from the model in proportion to its probabilities.

    The first draw takes a whole trigram, each later one a next word of the
    phrase's last two words, until it has ``words`` words or nothing continues
    it. The rows of a draw lie end to end on a line in the order w1, w2, w3, each
    as long as its probability, and the row under a random point is taken. It is
    found in steps: first the beginning of a word, then the word, each among the
    sums of what the step before left. So every step reads the model, which
    should be a stored table, but sorts and shuffles only sums, and a context of
    any size spreads over many tasks. The same seed gives the same phrases.
    Columns: phrase_id, phrase, words.
    """
    spark = model.sparkSession
    folder = scratch_folder(spark, "draws")
    rows = model.where((F.col("probability") > 0) & (F.col("probability") < float("inf"))).select(*CONTEXT, "w3", "probability")
    firsts = materialize(rows.groupBy("w1").agg(F.sum("probability").alias("probability")), f"{folder}/first-words")

    def step(asked: DataFrame, rows: DataFrame, within: list[str], part: str, of: Column, name: str) -> DataFrame:
        """Add ``part``, the value of ``of`` under each point among the rows that share ``within``; points go on from where it begins."""
        here = rows.withColumn(part, of)
        if within:
            here = here.join(broadcast_if_small(asked.select(*within).distinct()), within, "left_semi")
        sums = here.groupBy(*within, part).agg(F.sum("probability").alias("length"))
        stretch = Window.partitionBy(*within)
        line = stretch.orderBy(part)
        sums = sums.withColumn("to", F.sum("length").over(line.rowsBetween(Window.unboundedPreceding, 0)))
        # The last part has no end, so that rounding carries no point past it.
        sums = sums.select(*within, part, F.coalesce(F.lag("to").over(line), F.lit(0.0)).alias("from"),
                           F.when(F.lead("to").over(line).isNotNull(), F.col("to")).otherwise(float("inf")).alias("to"),
                           F.sum("length").over(stretch).alias("whole"))
        points, under = broadcast_if_small(asked), F.coalesce("point", F.col("share") * F.col("whole"))
        found = sums.join(points, within) if within else sums.crossJoin(points)
        found = found.where((F.col("from") <= under) & (under < F.col("to"))).withColumn("point", under - F.col("from"))
        return materialize(found.drop("from", "to", "whole"), f"{folder}/{name}")

    def word(asked: DataFrame, rows: DataFrame, within: list[str], name: str, beginnings: tuple[int, ...], label: str) -> DataFrame:
        """Add the word ``name`` under each point, by way of its beginnings of so many characters."""
        known = within
        for n in beginnings:
            asked = step(asked, rows, known, f"begin{n}", F.substring(name, 1, n), f"{label}-{n}")
            rows, known = rows.withColumn(f"begin{n}", F.substring(name, 1, n)), [*within, f"begin{n}"]
        return step(asked, rows, known, name, F.col(name), label).drop(*(f"begin{n}" for n in beginnings))

    def shares(asked: DataFrame, number: int) -> DataFrame:
        """How far along its line each phrase's point lies, from 0 to 1; its place is known once the line is."""
        return asked.withColumn("share", _uniform("phrase_id", number, seed)).withColumn("point", F.lit(None).cast("double"))

    grown = word(shares(spark.range(phrases).withColumnRenamed("id", "phrase_id"), 0), firsts, [], "w1", _FIRST_BEGINNINGS, "w1")
    grown = word(grown, rows, ["w1"], "w2", _BEGINNINGS, "w2")
    grown = word(grown, rows, CONTEXT, "w3", _BEGINNINGS, "w3").withColumn("text", F.array(*CONTEXT, "w3"))
    steps = [grown.select("phrase_id", "text")]
    for n in range(4, words + 1):
        last = grown.select("phrase_id", "text", F.col("w2").alias("w1"), F.col("w3").alias("w2"))
        grown = word(shares(last, n - 3), rows, CONTEXT, "w3", _BEGINNINGS, f"words-{n}").withColumn("text", F.concat("text", F.array("w3")))
        steps.append(grown.select("phrase_id", "text"))
    every = steps[0]
    for step_rows in steps[1:]:
        every = every.unionByName(step_rows)
    longest = every.groupBy("phrase_id").agg(F.max_by("text", F.size("text")).alias("text"))
    return longest.select("phrase_id", F.array_join("text", " ").alias("phrase"), F.size("text").cast("int").alias("words"))
