"""Blended next-word probabilities and words used alike, against plain computations on small made-up counts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from heldout.operators import interpolation, substitutes
from heldout.plans.workspace import materialize

COUNTS = "w1 string, w2 string, w3 string, r0 long, r1 long"


def plain_shares(rows: list[tuple], count) -> list[tuple]:
    context, pair, first, word, total = Counter(), Counter(), Counter(), Counter(), 0
    for r in rows:
        c = count(r)
        context[r[:2]] += c
        pair[r[1:3]] += c
        first[r[1]] += c
        word[r[2]] += c
        total += c

    def divided(a: int, b: int) -> float:
        return a / b if b else 0.0
    return [(divided(count(r), context[r[:2]]), divided(pair[r[1:3]], first[r[1]]), divided(word[r[2]], total)) for r in rows]


def plain_blend(rows: list[tuple], passes: int = 5_000) -> dict:
    """Expectation-maximisation, which always climbs, run for very long."""
    terms = [(s, r[4]) for s, r in zip(plain_shares(rows, lambda r: r[3]), rows, strict=True)]
    terms += [(s, r[3]) for s, r in zip(plain_shares(rows, lambda r: r[4]), rows, strict=True)]
    terms = [(s, n) for s, n in terms if n and any(s)]
    weights = [1 / 3] * 3
    for _ in range(passes if terms else 0):
        new = [0.0] * 3
        for s, n in terms:
            p = sum(w * x for w, x in zip(weights, s, strict=True))
            for i in range(3):
                new[i] += n * weights[i] * s[i] / p
        weights = [x / sum(new) for x in new]
    return {r[:3]: sum(w * x for w, x in zip(weights, s, strict=True)) for r, s in zip(rows, plain_shares(rows, lambda r: r[3] + r[4]), strict=True)}


def sample(seed: int, n: int, steady: bool) -> list[tuple]:
    draw = random.Random(seed)
    keys = sorted({tuple(f"w{int(draw.paretovariate(1)) % 9}" for _ in range(3)) for _ in range(n)})
    return [(*k, c, c if steady else draw.choice([0, 0, 1, 5])) for k in keys for c in [draw.choice([0, 1, 1, 2, 30])]]


@pytest.mark.parametrize("rows", [
    sample(1, 60, False), sample(2, 90, False), sample(3, 60, True),
    [("aa", "bb", "cc", 4, 0), ("aa", "bb", "dd", 0, 0)], [("aa", "bb", "cc", 0, 0)]], ids=["few", "more", "equal folds", "one fold", "zeros"])
def test_blend_equals_a_long_climb(spark, rows):
    def blend(counts: list[tuple]) -> dict:
        return {tuple(r[:3]): r.probability for r in interpolation.interpolated_next_words(spark.createDataFrame(counts, COUNTS)).collect()}
    got = blend(rows)
    assert got == pytest.approx(plain_blend(rows), abs=1e-5)
    assert got == pytest.approx(blend([(*r[:3], r[4], r[3]) for r in rows]), abs=1e-9)
    sums = Counter()
    for (w1, w2, _), p in got.items():
        sums[w1, w2] += p
    assert max(sums.values()) <= 1 + 1e-9


def test_no_counts_no_rows(spark):
    empty = spark.createDataFrame([], COUNTS)
    assert interpolation.interpolated_next_words(empty).count() == 0
    assert substitutes.words_used_alike(empty).count() == 0


def plain_alike(rows: list[tuple], k: int) -> set:
    after = defaultdict(set)
    for w1, w2, w3, *_ in rows:
        after[w1].add(w2)
        after[w2].add(w3)
    out = set()
    for a, own in after.items():
        near = sorted((-len(own & x) / len(own | x), -len(own & x), b) for b, x in after.items() if b != a and own & x)
        out |= {(a, i, b, -n, -s) for i, (s, n, b) in enumerate(near[:k], 1)}
    return out


@pytest.mark.parametrize("k", [1, 5])
def test_words_used_alike_equal_all_pairs(spark, k):
    """A crowd with one common follower, near copies of large sets, a very common follower and random words."""
    draw = random.Random(k)
    rows = [(f"crowd{i:03}", "said", "so") for i in range(60)]
    for i in range(40):
        group = i // 8
        rows += [(f"near{i:02}", "said" if n == 0 else f"g{group}-{n}", "end") for n in range(30) if draw.random() < 0.9]
    rows += [(f"r{draw.randrange(80)}", f"r{int(draw.paretovariate(0.7)) % 80}", f"r{draw.randrange(80)}") for _ in range(500)]
    rows += [("She", "looked", "up"), ("she", "looked", "up"), ("é", "漢", "up")]
    rows = [(*r, 1, 0) for r in sorted(set(rows))]
    got = {tuple(r) for r in substitutes.words_used_alike(spark.createDataFrame(rows, COUNTS), k).collect()}
    rounded = [{(a, i, b, n, round(s, 12)) for a, i, b, n, s in x} for x in (got, plain_alike(rows, k))]
    assert rounded[0] == rounded[1]


def test_words_used_alike_meet_across_blocks_without_a_row_for_each_pair(spark, monkeypatch):
    """Sets in many small blocks find the same neighbours, and only the best few of each leave a block."""
    monkeypatch.setattr(substitutes, "BLOCK", 200)
    folders = []
    monkeypatch.setattr(substitutes, "materialize", lambda df, path: folders.append(path) or materialize(df, path))
    draw = random.Random(3)
    rows = [(*r, 1, 0) for r in sorted({(f"a{i:03}", "said" if n == 0 else f"b{draw.randrange(300):03}", "so") for i in range(150) for n in range(6)})]
    got = {(a, i, b, n, round(s, 12)) for a, i, b, n, s in substitutes.words_used_alike(spark.createDataFrame(rows, COUNTS), 2).collect()}
    assert got == {(a, i, b, n, round(s, 12)) for a, i, b, n, s in plain_alike(rows, 2)}
    sets, near = (spark.read.parquet(next(f for f in folders if f.endswith(name))).count() for name in ("/sets", "/near"))
    assert near <= sets * 3 * (len(rows) * 2 // 200 + 1) < sets * sets / 2
