"""The Merkle manifest, whitening and personal data against plain computations on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from heldout.llm import manifest, personal_data, whitening


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top over some leaves, and each leaf's siblings by level, level after level."""
    paths, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for run in (nodes[a : a + 8] for a in range(0, len(nodes), 8)):
            for j, (_, own) in enumerate(run):
                for i in own:
                    paths[i].append(("".join(x for x, _ in run[:j]), "".join(x for x, _ in run[j + 1 :])))
            above.append((digest(*(x for x, _ in run)), [i for _, own in run for i in own]))
        nodes = above
    return nodes[0][0], paths


@pytest.mark.parametrize("sizes", [{None: 1}, {"a": 8, "é": 1, None: 2}, {"a": 9, "b": 65, "c": 64, "": 1}, {f"g{i:02}": 1 + i % 3 for i in range(20)}])
def test_manifest_equals_building_the_trees(spark, sizes):
    rows = [(g, i, digest(f"{g}{i}"), "x", i) for g, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "kind string, position int, leaf string, tree string, size int")
    got = {(r.row.kind, r.row.position): r for r in manifest.manifest(table, "kind", "position").withColumn("again", manifest.folded("leaf", "path")).collect()}
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    tops = [tree([digest(f"{g}{i}") for i in range(sizes[g])]) for g in order]
    root, last = tree([t for t, _ in tops])
    assert len(got) == len(rows)
    for g, (top, paths), up in zip(order, tops, last, strict=True):
        for i, path in enumerate(paths):
            r = got[g, i]
            assert (r.subroot, r.root, r.again, [tuple(s) for s in r.path]) == (top, root, root, path + up)


def test_manifest_of_odd_rows(spark):
    """Null and repeated keys and rows are leaves like any other; an empty table has no root."""
    docs = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, "", "a"), (2, "x" * 100_000, None), (2, "y", None)], "doc_id int, text string, lang string")
    leaves = docs.withColumn("leaf", manifest.row_digest("doc_id", "text"))
    found = manifest.manifest(leaves, "lang", "doc_id").withColumn("again", manifest.folded("leaf", "path")).collect()
    assert len(found) == 5 and len({r.root for r in found}) == 1 and all(r.again == r.root for r in found)
    assert {r.leaf for r in found if r.row.text is None} == {digest("1:1", "-")}
    assert manifest.manifest(leaves.where("false"), "lang", "doc_id").count() == 0


def whitened(spark, vectors: list, components: int = 32):
    table = spark.createDataFrame([(i, v, "m") for i, v in enumerate(vectors)], "vec_id int, embedding array<double>, x string")
    return whitening.whiten(whitening.whole_vectors(table), components)


def test_whitening_equals_a_dense_solution(spark):
    r = np.random.default_rng(3)
    vectors = (r.standard_normal((700, 12)) * np.linspace(1, 9, 12)) @ np.linalg.qr(r.standard_normal((12, 12)))[0] + 5
    got = whitened(spark, vectors.tolist(), 5).orderBy("vec_id", "component").toPandas()
    x = np.floor(vectors * 64).astype(np.int64) + 1_000_000
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    w = got.whitened.to_numpy().reshape(-1, 5)
    assert np.abs(w * np.sign((w * expected).sum(0)) - expected).max() < 1e-8
    assert np.allclose(got.explained[:5], values[::-1][:5] / values.sum(), rtol=1e-9)
    assert got.deviation[::5].tolist() == ((len(x) * x - x.sum(0)) ** 2).sum(1).tolist()
    assert got.identity_error.max() < 1e-9 and got.identity_error.nunique() == 1


def test_whitening_with_repeated_variances_and_flat_directions(spark):
    """A cube has the same variance along all axes, and a fourth dimension that never changes has none."""
    cube = [[float(a), float(b), float(c), 7.0] for a in (-1, 1) for b in (-1, 1) for c in (-1, 1)]
    odd = [None, [], [1.0, 2.0], [1.0, None, 1.0, 1.0], [1.0, float("nan"), 1.0, 1.0], [float("-inf")] * 4, [1e300] * 4]
    got = whitened(spark, cube + odd).collect()
    assert {r.component for r in got} == {1, 2, 3} and {r.vec_id for r in got} == set(range(8))
    assert all(abs(r.explained - 1 / 3) < 1e-12 and r.identity_error < 1e-12 and r.n == 8 for r in got)
    assert whitened(spark, odd[:2]).count() == 0 and whitened(spark, [[1.0, 2.0]] * 3).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    centre = whitening.Centre(3, [0, 0])
    assert centre.deviations(np.array([[1.0, 2.0], [2.0**40, 0.0], [2.0**30, 1.0]])) == [45, None, 9 * (2**60 + 1) if 9 * (2**60 + 1) < 2**63 else None]


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return {"email": True, "ip": all(int(p) <= 255 for p in re.findall("[0-9]+", text)), "phone": 9 <= len(digits) <= 15}[kind]


def plain(text: str) -> list[tuple[str, int, int]]:
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])]


def found(spark, texts: list) -> list:
    table = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], "doc_id int, text string, strict string, wide int")
    rows = personal_data.find_personal_data(table).orderBy("row.doc_id").collect()
    return [([(personal_data.KINDS[s.kind], s.start, s.end) for s in column] for column in (r.strict, r.all)) for r in rows]


def test_strict_spans_equal_plain_patterns(spark):
    """Random texts over the characters that matter, made up for the test."""
    r = random.Random(5)
    texts = ["".join(r.choices("a.1@ -+(2)é3", (3, 3, 5, 2, 2, 2, 1, 1, 3, 1, 1, 3), k=r.randint(0, 120))) for _ in range(1500)]
    texts += ["a@b.c_d@e.f@g.h", "4242 4242 4242 4242", "4242424242424242 4242424242424242", "1.2.3.4.5.6.7.8 0001.2.3.4 256.1.1.1", "+1 (212) 555-0123.",
              "😀 me@ex.org", "", None, " \n"]
    for text, (strict, every) in zip(texts, found(spark, texts), strict=True):
        assert strict == plain(text or ""), text
        assert set(strict) <= set(every)


def test_very_long_runs(spark):
    texts = {"x" * 70_000: [], "@" + "x" * 70_000 + "@a.b": [("email", 1, 70_005)], "1" * 70_000: [], "1 " * 40_000: [], "+1" * 40_000: []}
    assert [strict for strict, _ in found(spark, list(texts))] == list(texts.values())


def test_other_spellings_are_added(spark):
    """Addresses, cards and numbers made up for the test, besides plain text that holds none."""
    spelled = {"mail jane.doe [at] example [dot] org today": "jane.doe [at] example [dot] org", "write to jane at example dot com now": "jane at example dot com",
               "card 4242424242424242 4242424242424242": "4242424242424242", "phone: (212) 555-0123 daily": "(212) 555-0123", "server 10[.]1[.]2[.]3 is up": "10[.]1[.]2[.]3",
               "+1 (843) 555-7672 170.106.47.9": "+1 (843) 555-7672"}
    clean = ["we met at noon. Then 3 of 4 left", "in 1999 2000 2001 it rose", "version 1.2.3 of page 12-13", "costs 1,000.50 or 20.000.000", "look @ home. Then go", "ISBN 978-3-16-148410-0"]
    got = found(spark, [*spelled, *clean, *["mail me@example.org or 192.0.2.1"] * 30])
    for (text, span), (_, every) in zip(spelled.items(), got, strict=False):
        assert span in {text[a:b] for _, a, b in every}, text
    assert [every for _, every in got[len(spelled) : len(spelled) + len(clean)]] == [[]] * len(clean)


def test_reliable_labelers_are_told_apart():
    """Of three made-up labelers, one always contradicts the others."""
    votes = {(0, (1, 1, -1)): 500, (0, (-1, -1, 1)): 400, (0, (1, 0, 0)): 10}
    right, personal = personal_data.reliabilities(votes)
    assert right[0] > 0.95 and right[1] > 0.95 and right[2] < 0.1
    assert personal[0, (1, 1, -1)] > 0.9 > 0.1 > personal[0, (-1, -1, 1)]


def test_empty_tables(spark):
    table = spark.createDataFrame([], "doc_id int, text string")
    assert personal_data.find_personal_data(table).count() == 0
    assert table.select(F.lit(1)).count() == 0
