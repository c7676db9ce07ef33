"""Conditional next-word probabilities: shares of triples, pairs and single words, blended by learnt weights."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.plans.workspace import materialize, scratch_folder

SHARES = 3
#: Counts that shares are worked out for: each fold alone, to learn the weights, and both together.
_COUNTS = ("r0", "r1", "r")


def next_word_shares(counts: DataFrame) -> DataFrame:
    """Each trigram of ``counts`` (w1, w2, w3, r0, r1) with three shares of its next word for each of its counts.

    For a count c these are c in the sum of its (w1, w2), the sum of its (w2, w3)
    in that of its w2, and the sum of its w3 in that of all trigrams; 0 where the
    divisor is 0. Columns: w1, w2, w3, r0, r1 and the arrays shares_r0, shares_r1
    and shares_r. The sums are added up in each task first and written, so that
    adaptive execution can split a word that very many trigrams share.
    """
    folder = scratch_folder(counts.sparkSession, "shares")
    rows = materialize(counts.select("w1", "w2", "w3", "r0", "r1", (F.col("r0") + F.col("r1")).alias("r")), f"{folder}/counts")

    def sums(table: DataFrame, keys: list[str], prefix: str, of: str = "") -> DataFrame:
        added = table.groupBy(*keys).agg(*(F.sum(f"{of}{c}").alias(f"{prefix}{c}") for c in _COUNTS))
        return materialize(added, f"{folder}/{prefix}")

    pairs = sums(rows, ["w2", "w3"], "pair_")
    # The sums of single words come from the fewer rows of pairs.
    firsts, words = sums(pairs, ["w2"], "first_", "pair_"), sums(pairs, ["w3"], "word_", "pair_")
    total = words.agg(*(F.sum(f"word_{c}").alias(c) for c in _COUNTS)).first()
    pairs = pairs.join(firsts, "w2").join(words, "w3")
    joined = rows.join(sums(rows, ["w1", "w2"], "context_"), ["w1", "w2"]).join(materialize(pairs, f"{folder}/pairs"), ["w2", "w3"])

    def share(part: str, whole: Column) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), whole.cast("double")), F.lit(0.0))

    return joined.select("w1", "w2", "w3", "r0", "r1", *(
        F.array(share(c, F.col(f"context_{c}")), share(f"pair_{c}", F.col(f"first_{c}")), share(f"word_{c}", F.lit(total[c]))).alias(f"shares_{c}")
        for c in _COUNTS))


def blended(shares: Column | str, weights: np.ndarray) -> Column:
    """The shares, each times its weight, added up."""
    parts = [F.get(shares, F.lit(i)) * float(w) for i, w in enumerate(weights)]
    return parts[0] + parts[1] + parts[2]


def _best_step(pull: np.ndarray, curve: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The step that maximises pull·d - d·curve·d / 2 and leaves no weight below 0."""
    best, most = np.zeros(SHARES), 0.0
    for free in itertools.product((True, False), repeat=SHARES):
        own, step = np.array(free), -weights
        if own.any():
            step = np.where(own, 0.0, -weights)
            step[own] = np.linalg.pinv(curve[np.ix_(own, own)]) @ (pull - curve @ step)[own]
        if (weights + step >= -1e-15).all() and (gain := pull @ step - step @ curve @ step / 2) > most:
            best, most = step, gain
    return best


def learn_weights(terms: DataFrame, passes: int = 100) -> np.ndarray:
    """The weights (at least 0, sum 1) that maximise the sum of n * ln(blend) over ``terms`` (shares, n).

    Newton's method over all terms at once: a pass adds up ten numbers, however
    many terms there are. The objective is taken less the sum of the weights, so
    that its maximum has weights of sum 1 by itself. A step that does not
    improve it is halved. Terms whose shares are all 0 are left out; without
    terms the weights are equal.
    """
    terms = terms.where((F.col("n") > 0) & F.exists("shares", lambda s: s > 0))
    share = [F.get("shares", F.lit(i)) for i in range(SHARES)]
    cells = list(itertools.combinations_with_replacement(range(SHARES), 2))

    def measured(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        row = terms.withColumn("p", blended("shares", weights))
        n, p = F.col("n").cast("double"), F.when(F.col("p") > 0, F.col("p"))
        sums = row.agg(F.sum(n), F.sum(F.when(p.isNotNull(), n * F.log(p)).otherwise(float("-inf"))), *(F.sum(n * s / p) for s in share),
                       *(F.sum(n * share[i] * share[j] / p / p) for i, j in cells)).first()
        if sums[0] is None:
            return 0.0, np.zeros(SHARES), np.zeros((SHARES, SHARES))
        values = np.array([x or 0.0 for x in sums[1:]]) / sums[0]
        curve = np.zeros((SHARES, SHARES))
        for (i, j), x in zip(cells, values[1 + SHARES:], strict=True):
            curve[i, j] = curve[j, i] = x
        return float(values[0] - weights.sum()), values[1 : 1 + SHARES] - 1, curve

    weights = np.full(SHARES, 1 / SHARES)
    value, pull, curve = measured(weights)
    step = _best_step(pull, curve, weights)
    for _ in range(passes):
        if np.abs(step).max() < 1e-11:
            break
        tried = np.maximum(weights + step, 0.0)
        new = measured(tried)
        if new[0] >= value - 1e-15 * abs(value):
            weights, (value, pull, curve) = tried, new
            step = _best_step(pull, curve, weights)
        else:
            step = step / 2
    return weights / weights.sum()


def interpolated_next_words(counts: DataFrame) -> DataFrame:
    """The conditional probability of w3 after (w1, w2) for every trigram of ``counts`` (w1, w2, w3, r0, r1).

    The weights of the three shares are learnt on held-out counts: shares of one
    fold are judged by the occurrences in the other, both ways round, so swapping
    the folds changes nothing. Columns: w1, w2, w3, probability.
    """
    shares = materialize(next_word_shares(counts), f"{scratch_folder(counts.sparkSession, 'shares')}/shares")
    weights = learn_weights(shares.select(F.explode(F.array(
        F.struct(F.col("shares_r0").alias("shares"), F.col("r1").alias("n")),
        F.struct(F.col("shares_r1").alias("shares"), F.col("r0").alias("n")))).alias("t")).select("t.*"))
    return shares.select("w1", "w2", "w3", blended("shares_r", weights).alias("probability"))
