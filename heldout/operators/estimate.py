"""Deleted (two-way held-out) estimation of trigram probabilities.

Records are split into two folds. For a trigram g with r0(g) occurrences in
fold 0 and r1(g) in fold 1, and r = r0 + r1::

    N0[x]  = #{g : r0(g) = x}             N1[x]  = #{g : r1(g) = x}
    T01[x] = sum of r1(g) over r0(g) = x  T10[x] = sum of r0(g) over r1(g) = x
    Nr = N0[r] + N1[r]      Tr = T01[r] + T10[r]      N = sum of r0 + r1
    P(g) = (Tr / N) / Nr    (trigrams with Nr = 0 get no estimate)

The probability depends on r alone. The fused plan therefore builds one
small *class table* (r, nr, tr, n, probability) by stacking ``(r0, r1)`` and
``(r1, r0)`` as ``(r, other)`` and grouping on r, and then gives every trigram
its class's probability with one lookup. The staged operators
(``attach_class_stat`` ... ``deleted_probability``) compute the same values
step by step, with the same column names as the saved stage tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heldout.functions import columns as C
from heldout.operators.records import KEY


def assign_fold(records: DataFrame, seed: int | str = 42) -> DataFrame:
    """Add ``fold`` (0 or 1): MD5 of ``seed|record_key|w1 w2 w3``, see :func:`fold_of`."""
    return records.withColumn("fold", C.fold_of("record_key", "w1", "w2", "w3", seed))


def fold_counts(folded: DataFrame, by: list[str] | None = None) -> DataFrame:
    """r0 and r1 per trigram (and per ``by`` group): summed occurrences in each fold.

    One shuffle on the trigram; Spark sums each map task's rows first, so a
    trigram repeated on many lines sends one row per task, not one per line.
    Words hold no space, so the trigram travels as one text, which takes less room than three.
    """
    occ = F.col("occurrences")
    counts = folded.groupBy(*(by or []), C.trigram_text(*KEY).alias("trigram")).agg(
        F.sum(F.when(F.col("fold") == 0, occ).otherwise(F.lit(0))).cast("bigint").alias("r0"),
        F.sum(F.when(F.col("fold") == 1, occ).otherwise(F.lit(0))).cast("bigint").alias("r1"))
    words = F.split("trigram", " ", -1)
    return counts.select(*(by or []), *(F.get(words, i).alias(w) for i, w in enumerate(KEY)), "r0", "r1")


def corpus_total(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """N: the sum of r0 + r1 over all trigrams (0 for no trigram)."""
    n = F.coalesce(F.sum(F.col("r0") + F.col("r1")), F.lit(0)).cast("bigint").alias("n")
    return counts.groupBy(*(by or [])).agg(n)


def _stacked_folds(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Two rows per trigram: (fold 0, r = r0, other = r1) and (fold 1, r = r1, other = r0)."""
    pairs = F.array(
        F.struct(F.lit(0).alias("fold"), F.col("r0").alias("r"), F.col("r1").alias("other")),
        F.struct(F.lit(1).alias("fold"), F.col("r1").alias("r"), F.col("r0").alias("other")))
    return counts.select(*(by or []), F.inline(pairs))


def fold_class_stats(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per fold f and class r: nr = #trigrams with r_f = r, tr = their other-fold sum."""
    keys = [*(by or []), "fold", "r"]
    return (_stacked_folds(counts, by).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("nr"), F.sum("other").cast("bigint").alias("tr")))


def count_of_counts(counts: DataFrame) -> DataFrame:
    """Frequency of frequencies per fold: fold, r, nr (N0 and N1)."""
    return fold_class_stats(counts).select("fold", "r", "nr")


def heldout_mass(counts: DataFrame) -> DataFrame:
    """Held-out mass per fold and class: fold, r, tr (T01 and T10)."""
    return fold_class_stats(counts).select("fold", "r", "tr")


def frequency_class_table(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The combined class table: r, nr = N0[r] + N1[r], tr = T01[r] + T10[r].

    Only r values that r0 or r1 takes appear. A fold with d distinct counts
    holds at least d(d-1)/2 occurrences, so the table has O(sqrt N) rows.
    """
    keys = [*(by or []), "r"]
    return (_stacked_folds(counts, by).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("nr"), F.sum("other").cast("bigint").alias("tr")))


def class_probabilities(classes: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Add n (the sum of tr, which equals N) and the probability of every class.

    probability = (tr / n) / nr in doubles, tr / n first. The window runs
    over the class table only, which is small (see frequency_class_table).
    """
    w = Window.partitionBy(*(by or []))
    with_n = classes.withColumn("n", F.sum("tr").over(w).cast("bigint"))
    return with_n.withColumn("probability", deleted_probability_expr("tr", "n", "nr"))


def deleted_probability_expr(tr: str | Column, n: str | Column, nr: str | Column) -> Column:
    """(Tr / N) / Nr in double precision, in that order of operations.

    A corpus whose counts add up to N = 0 has no meaningful estimate: its
    trigrams keep their rows with the value that IEEE division gives, NaN for
    Tr = 0 and an infinity otherwise (counts may be negative). Nr is never 0 for
    a supported trigram.
    """
    tr, n, nr = (C.col(x).cast("double") for x in (tr, n, nr))
    return F.when(n == 0, tr * float("inf")).otherwise(tr / n) / nr


def estimate(counts: DataFrame, class_probs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Give every trigram its class's probability; unsupported trigrams drop out.

    ``class_probs`` is the output of :func:`class_probabilities`, already
    broadcast (or not) by the caller after checking its size. The inner join
    on ``r0 + r1 = r`` drops exactly the trigrams whose class is absent from
    both folds (Nr = 0).
    """
    keys = by or []
    cp = class_probs.select(*keys, F.col("r").alias("_r"), "probability")
    joined = counts.join(cp, [*(counts[k] == cp[k] for k in keys),
                              (counts["r0"] + counts["r1"]) == cp["_r"]], "inner")
    return joined.select(*(counts[k] for k in keys), *KEY, "probability")


def model_order() -> list[Column]:
    """w1, w2 ascending, probability descending, then w3: the published order."""
    return [F.col("w1"), F.col("w2"), F.col("probability").desc(), F.col("w3")]


def sort_model(model: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Global order: (by ...,) w1, w2 ascending in binary order, probability descending, w3.

    The key is unique, so ties in probability are broken by w3 and every
    context's rows are contiguous. Spark range-partitions on the whole key,
    so one large context spreads over several sort tasks.
    """
    return model.orderBy(*(F.col(k) for k in (by or [])), *model_order())


def deleted_estimation(records: DataFrame, seed: int | str = 42,
                       by: list[str] | None = None) -> DataFrame:
    """The whole estimate as one lazy plan: records in, sorted model out.

    ``records`` has ``w1, w2, w3, record_key, occurrences`` (and the ``by``
    columns). The class table is joined by broadcast without a row count:
    its size has a proven bound, since a fold whose counts take d distinct
    values holds at least d(d - 1)/2 occurrences, so it has at most about
    2 * sqrt(2N) rows (some 3 million for N = 10^12). The jobs in
    :mod:`heldout.plans.estimation` write the counts and the class table
    first and also check the count before broadcasting.
    """
    counts = fold_counts(assign_fold(records, seed), by)
    classes = class_probabilities(frequency_class_table(counts, by), by)
    return sort_model(estimate(counts, F.broadcast(classes), by), by)


# ---- the staged operators --------------------------------------------------


def wide_class_stats(counts: DataFrame) -> DataFrame:
    """The four per-fold class tables side by side: r, n0, t01, n1, t10 (missing = 0)."""
    s = fold_class_stats(counts)
    return s.groupBy("r").agg(
        F.sum(F.when(F.col("fold") == 0, F.col("nr")).otherwise(0)).cast("bigint").alias("n0"),
        F.sum(F.when(F.col("fold") == 0, F.col("tr")).otherwise(0)).cast("bigint").alias("t01"),
        F.sum(F.when(F.col("fold") == 1, F.col("nr")).otherwise(0)).cast("bigint").alias("n1"),
        F.sum(F.when(F.col("fold") == 1, F.col("tr")).otherwise(0)).cast("bigint").alias("t10"))


def attach_class_stat(counts: DataFrame, wide: DataFrame, on: str = "total") -> DataFrame:
    """Every trigram with N0, T01, N1, T10 looked up by a count; a missing class gives 0.

    ``on='total'`` looks all four up at r0 + r1 (the estimation rule).
    ``on='fold'`` looks fold 0's statistics up at r0 and fold 1's at r1.
    ``wide`` is :func:`wide_class_stats`, broadcast by the caller when small.
    Left outer joins: every trigram keeps its row.
    """
    def side(prefix: str, cols: list[str]) -> DataFrame:
        return wide.select(F.col("r").alias(f"_{prefix}_r"), *(F.col(c).alias(f"_{c}") for c in cols))

    if on == "total":
        w = side("t", ["n0", "t01", "n1", "t10"])
        j = counts.join(w, (counts["r0"] + counts["r1"]) == w["_t_r"], "left")
    elif on == "fold":
        w0 = side("f0", ["n0", "t01"])
        w1 = side("f1", ["n1", "t10"])
        j = (counts.join(w0, counts["r0"] == w0["_f0_r"], "left")
                   .join(w1, counts["r1"] == w1["_f1_r"], "left"))
    else:
        raise ValueError("on must be 'total' or 'fold'")
    return j.select(*KEY, *(F.coalesce(F.col(f"_{c}"), F.lit(0)).cast("bigint").alias(c)
                            for c in ["n0", "t01", "n1", "t10"]))


def union_fold_stats(attached: DataFrame) -> DataFrame:
    """Two rows per trigram: fold 0 with (N0, T01) and fold 1 with (N1, T10).

    This is ``UNION ALL`` of the two folds' projections, produced in one pass
    over the input; equal rows both survive.
    """
    rows = F.array(
        F.struct(F.lit(0).alias("fold"), F.col("n0").alias("nr"), F.col("t01").alias("tr")),
        F.struct(F.lit(1).alias("fold"), F.col("n1").alias("nr"), F.col("t10").alias("tr")))
    return attached.select(*KEY, F.inline(rows))


def sum_fold_stats(stacked: DataFrame) -> DataFrame:
    """Add the folds' class values per trigram: w1, w2, w3, nr, tr."""
    return stacked.groupBy(*KEY).agg(F.sum("nr").cast("bigint").alias("nr"),
                                     F.sum("tr").cast("bigint").alias("tr"))


def join_nr_tr(nr: DataFrame, tr: DataFrame) -> DataFrame:
    """Match the Nr table (KEY, nr) and the Tr table (KEY, tr) one to one on the trigram."""
    return nr.join(tr, KEY, "inner").select(*KEY, "nr", "tr")


def attach_corpus_total(stats: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the scalar N (a one-row table with column n) to every row.

    N enters as a scalar subquery: Spark computes the one-row aggregate once
    and every task reads the value, so no join is planned.
    """
    return stats.withColumn("n", total.select("n").scalar())


def drop_unsupported(stats: DataFrame) -> DataFrame:
    """Drop trigrams whose class occurs in neither fold (Nr = 0); Tr = 0 stays."""
    return stats.where(F.col("nr") != 0)


def deleted_probability(stats: DataFrame) -> DataFrame:
    """(Tr / N) / Nr per supported trigram. Unsupported rows are dropped first."""
    return (drop_unsupported(stats)
            .select(*KEY, deleted_probability_expr("tr", "n", "nr").alias("probability")))
