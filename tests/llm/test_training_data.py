"""Training-data operators on small made-up rows, against brute force, with odd rows and empty tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from heldout.llm import (byte_pairs, context_mixing, licences, mixing, near_copies, pivot_search, preferences, quality,
                         toxicity, url_rules)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, m string, s string, runs string, mix_block string"


def prose(seed: int, words: int = 120) -> str:
    """Made-up words, so that two seeds share almost no run of five."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 6))) for _ in range(words))


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, prose(1)), (6, prose(1)), (7, "x" * 70_000), (8, prose(2, 20_000)),
       (9, "é½ 漢字 \U0001F600\n" * 30), (10, None), (10, None), (None, prose(3))]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, long and repeated rows, and columns named like those that operators use inside."""
    return spark.createDataFrame([(i, t, None if i == 5 else "a", "m", "s", "r", "b") for i, t in ODD], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts(odd, none):
    for r, (_, text) in zip(quality.quality_report(odd.coalesce(1)).collect(), ODD, strict=True):
        text = text or ""
        words = WORD.findall(text)
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
    assert {r.doc_id for r in quality.drop_repetitive(odd).collect()} == {5, 6, 8, None}
    assert quality.drop_repetitive(odd).columns == odd.columns
    assert quality.quality_report(none).count() == 0


def test_byte_pairs_match_tiktoken(odd, none):
    import base64

    import tiktoken
    path = byte_pairs.default_ranks()
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    codec = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r, (_, text) in zip(byte_pairs.token_digests(odd.coalesce(1), path).collect(), ODD, strict=True):
        ids = codec.encode_ordinary(text or "")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_pairs.token_digests(none, path).count() == 0
    both = byte_pairs.BytePairCodec(odd.sparkSession, path)
    back = odd.select("text", both.encode("text").alias("ids")).select("text", both.decode("ids").alias("bytes")).collect()
    assert [bytes(r.bytes).decode() for r in back] == [r.text or "" for r in back]


def test_near_copies(spark, odd, none):
    """A crowd of near copies of one text, two alike texts, and texts that are not alike."""
    base = prose(10, 200).split()
    crowd = [(100 + i, " ".join([*base[:i], f"new{i}", *base[i + 1 :]])) for i in range(0, 60, 2)]
    half = [(200, " ".join(base[:100] + prose(11, 100).split()))]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(crowd + half, "doc_id bigint, text string"))
    got = {r.doc_id: r for r in near_copies.near_copy_classes(docs).collect()}
    assert {got[i].class_id for i, _ in crowd} == {100}
    assert got[200].class_id == 200 and got[200].n_links == 0
    assert (got[6].class_id, got[6].n_copies) == (5, 2)
    assert got[1].class_id == 1 and got[2].class_id == 2
    kept = near_copies.keep_one_of_each(odd)
    assert kept.columns == odd.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["1", "2", "3", "4", "5", "7", "8", "9", "10", "None"])
    assert near_copies.near_copy_classes(none).count() == 0


def test_copies_that_only_their_original_links(spark):
    """Made-up copies of one text that are alike to it, but not to each other."""
    original = prose(20, 104).split()
    r = random.Random(4)
    copies = []
    for i in range(300):
        words = list(original)
        if i != 150:
            words[r.randrange(5, 48)], words[r.randrange(55, 98)] = f"one{i}", f"two{i}"
        copies.append((i, " ".join(words)))
    got = near_copies.near_copy_classes(spark.createDataFrame(copies, "doc_id bigint, text string")).collect()
    assert sum(r.class_id == 0 for r in got) >= 0.995 * len(copies)


def test_every_link_of_a_crowd_counts(spark):
    """Made-up copies of one text with an edit each: n_links is their number of near copies, by brute force."""
    base = prose(30, 150).split()
    r = random.Random(5)
    texts = {}
    for i in range(700):
        words = list(base)
        for at in r.sample(range(150), r.randint(1, 3)):
            words[at] = f"new{i}"
        texts[i] = words
    sets = {i: {tuple(w[j : j + 5]) for j in range(len(w) - 4)} for i, w in texts.items()}
    expected = {i: sum(len(a & b) >= 0.8 * len(a | b) for j, b in sets.items() if i != j) for i, a in sets.items()}
    rows = [(i, " ".join(w)) for i, w in texts.items()]
    got = near_copies.near_copy_classes(spark.createDataFrame([*rows, rows[3]], "doc_id bigint, text string")).collect()
    assert len(got) == 701 and {x.doc_id: x.n_links for x in got} == expected


def test_pairs_among_texts_with_a_long_template(spark):
    """Made-up pages that share 85 % of their runs: the 200 pairs with a similarity of 0.835 are found, and nothing else."""
    template = prose(40, 344)
    pages = [(i, f"{template} {prose(5000 + i // 2, 24)} {prose(9000 + i, 36)}") for i in range(400)]
    got = near_copies.near_copy_classes(spark.createDataFrame(pages, "doc_id bigint, text string")).collect()
    assert sum(x.class_id == x.doc_id // 2 * 2 and x.n_links == 1 for x in got) >= 0.995 * len(pages)


def test_blocks_are_compared_once(spark, monkeypatch):
    plans, keep = {}, near_copies.Scratch.keep

    def noted(self, df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return keep(self, df, label)

    monkeypatch.setattr(near_copies.Scratch, "keep", noted)
    words = [f"word{i}" for i in range(60)]
    texts = [(1, " ".join(words)), (2, " ".join([*words, "more"]))]
    got = near_copies.near_copy_classes(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {r.class_id for r in got} == {1} and plans["links"].count("ArrowEvalPython") == 1


def test_connected_groups(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    pairs = [*chain, (60, 50), (50, 55), (70, 70), (81, 80), (80, 81), (82, 81)]
    got = near_copies.connected(spark.createDataFrame(pairs, "a long, b long"), near_copies.Scratch(spark)).collect()
    assert {tuple(r) for r in got} == {(i, 1) for i in range(2, 41)} | {(55, 50), (60, 50), (81, 80), (82, 80)}
    assert len(got) == 43
    assert near_copies.connected(spark.createDataFrame([], "a long, b long"), near_copies.Scratch(spark)).isEmpty()


def test_toxicity_learns_words(spark, odd, none):
    """Half of the made-up texts hold a marked word; held-out ones are found by it."""
    docs = spark.createDataFrame([(i, prose(i) + (" Zzgrr!" if i % 2 else "")) for i in range(1000, 1200)], "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), F.lit(1).alias("text"))
    rows = toxicity.toxicity_scores(docs.union(odd.select("doc_id", "text")), labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id and r.doc_id >= 1000]
    assert len(held) > 20 and all(r.predicted == r.doc_id % 2 for r in held)
    assert len(rows) == 200 + len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.toxicity_scores(none, labels).count() == 0
    assert toxicity.toxicity_scores(odd, labels.limit(0)).count() == len(ODD)


def test_toxicity_learns_rare_words(spark):
    """Made-up texts, one in ten with one of 40 marked words: each word is rare, and every text has evidence."""
    rows = [(i, prose(i) + (f" zz{i // 10 % 40}qq" if i % 10 == 0 else "")) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    held = [r for r in toxicity.toxicity_scores(docs, docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))).collect() if r.held_out]
    marked = [r for r in held if r.doc_id % 10 == 0]
    assert sum(r.predicted for r in marked) >= 0.9 * len(marked) > 30
    assert sum(r.predicted for r in held if r.doc_id % 10) <= 0.01 * len(held)
    assert all(len(r.neighbours) == toxicity.NEIGHBOURS for r in held)


def test_nearest_examples_are_exact():
    r = np.random.default_rng(5)
    vectors = [(np.sort(r.choice(30, r.integers(1, 6), replace=False)), r.integers(1, 4, 1)[0] * np.ones(1)) for _ in range(700)]
    vectors = [(t, np.repeat(c, len(t))) for t, c in vectors]
    ends = np.cumsum([0, *(len(t) for t, _ in vectors)])
    index = toxicity.ExampleIndex(np.arange(700), r.integers(0, 2, 700).astype(float), ends, np.concatenate([t for t, _ in vectors]),
                                  np.concatenate([c for _, c in vectors]).astype(int), np.arange(30, dtype=np.uint64), r.random(30) + 0.5)
    dense = np.zeros((700, 30))
    for i, v in enumerate(vectors):
        terms, weight = index.unit(*v)
        dense[i, terms] = weight
    for i, (near, cosines) in enumerate(index.nearest(vectors[:50], k=10)):
        assert np.allclose((dense @ dense[i])[index.ids[near]], cosines)
        assert np.allclose(cosines, np.sort(dense @ dense[i])[::-1][:10])


def test_example_index_grows_with_its_lists():
    n, own = 10_000, 20
    words = n * own
    index = toxicity.ExampleIndex(np.arange(n), np.arange(n) % 2.0, np.arange(n + 1) * own, np.arange(words), np.ones(words, int),
                                  np.arange(words, dtype=np.uint64), np.ones(words, np.float32))
    near, cosines = next(index.nearest([(np.arange(own), np.ones(own))]))
    assert near.tolist() == [0] and np.allclose(cosines, 1)
    assert sum(x.nbytes for x in vars(index).values() if isinstance(x, np.ndarray)) < 60 * words


def test_finding_words_takes_little_memory():
    column = pa.array([prose(i) for i in range(1500)])
    tracemalloc.start()
    texts = sum(1 for _ in toxicity._found(column, np.arange(10, dtype=np.uint64)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts == 1500 and peak < 20 * column.nbytes


def test_mixing(odd, none, spark):
    docs = spark.createDataFrame([(i, "big" if i < 4000 else "small", "a b c") for i in range(5000)], "doc_id bigint, source string, text string")
    mix = mixing.mixed_documents(docs, max_repeats=2.0)
    counts = {r.source: (r.n, r.ids) for r in mix.groupBy("source").agg(F.count("*").alias("n"), F.count_distinct("doc_id").alias("ids")).collect()}
    assert counts["big"] == (4000, 4000) and counts["small"][1] == 1000 and abs(counts["small"][0] - 2000) < 20
    again = mixing.repeat_to_weights(odd)
    assert again.columns == odd.columns and {r.doc_id for r in again.collect()} == {i for i, _ in ODD}
    assert mixing.mixed_documents(none).count() == 0
    totals = spark.createDataFrame([(8,), (4,), (2,), (2,)], "tokens bigint")
    assert mixing.exponent(totals, 1e9, 1.75) == pytest.approx(1, abs=1e-3)


def test_language_model(spark, odd, none):
    docs = spark.createDataFrame([(i, prose(i % 40, 60)) for i in range(300)], "doc_id bigint, text string").union(odd.select("doc_id", "text"))
    rows = context_mixing.text_scores(docs).collect()
    texts = [(r.doc_id, [x.translate({i: i + 32 for i in range(65, 91)}) for x in WORD.findall(r.text or "")] + [None]) for r in docs.collect()]
    held = {r.doc_id: r.held_out for r in rows}
    counts = Counter(w for i, ws in texts if not held[i] for w in ws)
    total = sum(counts.values()) + len(counts) + 1
    expected = sorted(round(sum(math.log10((counts[w] + 1) / total) for w in ws), 5) for _, ws in texts)
    assert sorted(round(r.base_score, 5) for r in rows) == pytest.approx(expected, abs=1e-4)
    assert all(r.score < 0 for r in rows)
    seen = [r for r in rows if r.doc_id and r.held_out and r.doc_id > 20]
    assert sum(r.bits_per_byte for r in seen) / len(seen) < 2.6 < math.log2(9)
    assert context_mixing.text_scores(none).count() == 0


def test_language_model_counts_all_but_the_fitting_texts(spark, monkeypatch):
    seen, train, fit = {}, context_mixing.train, context_mixing.MixingModel.fit

    def counting_train(texts, code):
        seen.update(counted=texts.count(), decisions=int(code.lengths[[*b"some words", context_mixing.END]].sum()))
        return train(texts, code)

    def counting_fit(model, kinds, n):
        seen.update(fitted=int(n.sum()))
        fit(model, kinds, n)

    monkeypatch.setattr(context_mixing, "train", counting_train)
    monkeypatch.setattr(context_mixing.MixingModel, "fit", counting_fit)
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    context_mixing.text_scores(docs)
    # Every training text is counted, and every one of its decisions fits the weights.
    training = docs.where(~context_mixing.held_out(F.col("doc_id"))).count()
    assert seen["counted"] == training and seen["fitted"] == training * seen["decisions"]


def test_pivot_search(spark):
    r = np.random.default_rng(3)
    rows = [(i, [float(x) for x in r.normal(0, 0.3, 8)]) for i in range(400)] + [(i, [0.5] * 8) for i in range(400, 420)]
    bad = [(500, None), (501, [None] * 8), (502, [float("nan")] * 8), (503, [1.0] * 7), (0, rows[0][1])]
    vectors = pivot_search.quantised(spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<float>"))
    got = pivot_search.top_products(vectors, vectors.where("vec_id % 50 == 0")).collect()
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256) for i, v in rows}
    for query in range(0, 420, 50):
        best = sorted(((-int(v @ whole[query]), i) for i, v in whole.items() if i != query))[:5]
        assert [(-x.score, x.vec_id) for x in sorted(got, key=lambda x: x["rank"]) if x.query_id == query] == best
    assert pivot_search.top_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_pivot_search_does_not_broadcast_repeated_queries(spark):
    vectors = spark.range(100).select(F.col("id").alias("vec_id"), F.array(F.col("id"), F.lit(1).cast("bigint")).alias("vector"))
    found = pivot_search.top_products(vectors, vectors.where("vec_id % 50 == 0"))
    assert len(found.collect()) == 10
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_url_rules(spark):
    urls = {"http://Sub.Example.ORG/es/x?a": "example.org/es/", "http://example.org/fr": "org/", "https://a.com/de/": "com/de/",
            "http://notorg/": None, "http://evil.net/x.example.org/es/": None, "nothing": None, None: None, "http://org": None}
    got = {r.url: r for r in url_rules.judge_urls(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id bigint, url string"))
           .join(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id bigint, url string"), "page_id").collect()}
    assert {u: r.rule for u, r in got.items()} == urls
    assert got["nothing"].verdict == "block" and got["http://example.org/fr"].verdict == "allow" and got["http://notorg/"].verdict == "allow"


def test_licences(spark):
    files = [(1, "a/LICENSE", "Some words.\nReleased under the MIT License."), (2, "a/b/c/x.py", "print"), (3, "a/b/y.py", "# Licensed under CC BY-NC 4.0."),
             (4, "z/x.py", "The licence is the law of the land under the sun"), (5, None, None), (6, "a/b/COPYING", None)]
    got = {r.file_id: (r.licence, r.origin) for r in licences.file_licences(spark.createDataFrame(files, "file_id int, path string, text string")).collect()}
    assert got == {1: ("MIT", "text"), 2: ("MIT", "directory"), 3: ("CC-BY-NC-4.0", "text"), 4: (None, None), 5: (None, None), 6: ("MIT", "directory")}


def test_preferences(spark):
    """Made-up chats: two that part at the last turn, one pair without a rejected side, one of equals."""
    rows = [(1, s, 0, "user", "hi") for s in ("chosen", "rejected")] + [(1, "chosen", 1, "assistant", "yes"), (1, "rejected", 1, "assistant", "no!")]
    rows += [(2, "chosen", 0, None, None), (3, "chosen", 0, "user", "a"), (3, "rejected", 0, "user", "a"), (3, "rejected", 0, "user", "a")]
    got = {r.pair_id: r for r in preferences.format_preferences(spark.createDataFrame(rows, "pair_id int, side string, turn int, role string, text string")).collect()}
    assert got[1].prompt == "<|user|>\nhi\n<|end|>\n" and got[1].n_common == 1
    at = got[1].rejected_spans[0]
    assert got[1].rejected[at.start : at.start + at.length] == "no!"
    assert (got[2].prompt, got[2].rejected) == ("", "") and got[2].chosen.startswith("<|user|>")
    assert (got[3].n_common, got[3].chosen, got[3].rejected) == (1, "", "")


def test_text_ends_count_after_the_last_flush(spark, monkeypatch):
    """Every batch sends its counts on at once, and none is left over at the end of the task."""
    monkeypatch.setattr(context_mixing, "_HELD", 0)
    import pyarrow as pa
    batches = [pa.RecordBatch.from_arrays([pa.array(["one two", None, "one"])], ["text"])]
    rows = [r for b in context_mixing._word_and_byte_counts(iter(batches)) for r in b.to_pylist() if r["kind"] == 0]
    assert sum(r["n"] for r in rows if r["key"] == int(context_mixing._END_WORD)) == 3 and sum(r["n"] for r in rows) == 6
