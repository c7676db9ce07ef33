"""Phrases, spellings, change years and restarts against plain computations on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
from collections import Counter, defaultdict

import pytest

from heldout.operators import phrases, ranking, spelling, trends
from heldout.plans import staged
from heldout.plans.workspace import write_marker
from heldout.sources.tables import read_table
from tests.conftest import data_dir

MODEL = "w1 string, w2 string, w3 string, probability double"
COUNTS = "w1 string, w2 string, w3 string, r0 long, r1 long"

# "aa bb" and "bb aa" lead to each other; "cc dd" ends at once; "xx aa" runs into the loop; two next words tie.
LOOPED = [("aa", "bb", "aa", 0.5), ("bb", "aa", "bb", 0.2), ("bb", "aa", "cc", 0.2), ("cc", "dd", "ee", 0.0),
          ("xx", "aa", "bb", 0.1), ("xx", "aa", "aa", 0.05), ("ee", "cc", "dd", 0.3), ("é", "漢", "漢字", 1.0)]


def walked(model: list[tuple], words: int) -> dict:
    best = {}
    for w1, w2, w3, p in sorted(model, key=lambda r: (-r[3], r[2].encode())):
        best.setdefault((w1, w2), w3)
    out = {}
    for context in best:
        phrase = list(context)
        while len(phrase) < words and tuple(phrase[-2:]) in best:
            phrase.append(best[tuple(phrase[-2:])])
        out[context] = (" ".join(phrase), len(phrase))
    return out


@pytest.mark.parametrize("words", [3, 4, 7, 10])
def test_phrases_equal_a_plain_walk(spark, words):
    model = spark.createDataFrame(LOOPED, MODEL)
    got = {(r.w1, r.w2): (r.phrase, r.words) for r in phrases.complete_phrases(model, words).collect()}
    assert got == walked(LOOPED, words)
    assert phrases.complete_phrases(model.where("false"), words).count() == 0


def test_suggestions_equal_filtering_and_ranking(spark):
    rows = [("aa", "bb", w, (i * 7 % 5) / 10) for i, w in enumerate(["s", "so", "some", "son", "song", "sons", "Said", "ßa", "😀x", "sol"])]
    got = defaultdict(list)
    for r in phrases.typed_suggestions(spark.createDataFrame(rows, MODEL), 3).orderBy("typed", "rank").collect():
        got[r.typed].append(r.w3)
    ranked = [r[2] for r in sorted(rows, key=lambda r: (-r[3], r[2].encode()))]
    assert got == {t: [w for w in ranked if w.startswith(t)][:3] for w in ranked for t in (w[:n + 1] for n in range(len(w)))}


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_respellings_equal_comparing_all_pairs(spark):
    words = ["She", "she", "Shee", "Sshe", "hSe", "loo", "lo", "look", "lóok", "aab", "ab", "aaab", "bab"]
    made_up = [("red", "fox", w) for w in words] + [("red", w, "fox") for w in words[:6]] + [("rod", "fox", "She"), ("red", "foxx", "She")]
    rows = [(*t, i % 3, i % 2) for i, t in enumerate(made_up)]
    expected = set()
    for a, b in itertools.combinations(rows, 2):
        apart = [(x, y) for x, y in zip(a[:3], b[:3], strict=True) if x != y]
        if len(apart) == 1 and one_apart(*apart[0]):
            usual, rare = sorted(((-r[3] - r[4], " ".join(r[:3])) for r in (a, b)), key=lambda x: (x[0], x[1].encode()))
            expected.add((rare[1], usual[1], -rare[0], -usual[0]))
    got = spelling.respelled_trigrams(spark.createDataFrame(rows, COUNTS)).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_respellings_are_not_broadcast(spark):
    counts = spark.createDataFrame([("red", "fox", "She", 1, 0), ("red", "fox", "Shee", 2, 0)], COUNTS)
    found = spelling.respelled_trigrams(counts)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortMergeJoin [key#") == 2 and found.count() == 1


def drawn(model: list[tuple], phrase: int, words: int) -> str | None:
    """One phrase by running totals over the sorted rows."""
    text: list[str] = []
    for draw in itertools.count():
        rows = sorted((r for r in model if r[3] > 0 and (not text or list(r[:2]) == text[-2:])), key=lambda r: [w.encode() for w in r[:3]])
        if not rows or len(text) >= words:
            return " ".join(text) or None
        u = int(hashlib.md5(f"42|{phrase}|{draw}".encode()).hexdigest()[:8], 16) / 2**32
        total, point = 0.0, u * sum(r[3] for r in rows)
        for r in rows:
            total += r[3]
            if total > point:
                break
        text = [*text, r[2]] if text else list(r[:3])


def test_random_phrases_equal_single_draws(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_BEGINNINGS", (1,))
    got = {r.phrase_id: r.phrase for r in phrases.random_phrases(spark.createDataFrame(LOOPED, MODEL), 400, 7).collect()}
    assert got == {i: drawn(LOOPED, i, 7) for i in range(400)}
    starts = Counter(" ".join(p.split()[:2]) for p in got.values())
    assert starts["é 漢"] > starts["xx aa"] > 0
    assert phrases.random_phrases(spark.createDataFrame(LOOPED, MODEL).where("probability = 0"), 400).count() == 0


def test_random_phrases_store_no_copy_of_the_model(spark, monkeypatch):
    stored, materialize = [], phrases.materialize

    def noted(df, path):
        table = materialize(df, path)
        stored.append(table.count())
        return table

    monkeypatch.setattr(phrases, "materialize", noted)
    rows = [("aa", "bb", f"w{i:04}", 0.001) for i in range(1000)]
    assert phrases.random_phrases(spark.createDataFrame(rows, MODEL), 5, 4).count() == 5
    assert max(stored) == 5


def test_a_trigram_that_follows_its_corpus_has_no_change_year(spark):
    rows = [("c", "a", "b", w, y, n) for w, counts in {"same": (1, 2, 1), "late": (0, 0, 4), "early": (4, 8, 0)}.items()
            for y, n in zip((1900, 1950, 2000), counts, strict=True) if n]
    rows += [("alone", "a", "b", "c", 1900, 3)]
    got = {(r.corpus, r.w3): (r.change_year, round(r["shift"], 6)) for r in trends.change_years(
        spark.createDataFrame(rows, "corpus string, w1 string, w2 string, w3 string, year int, occurrences long")).collect()}
    # Of 20 occurrences, 5 are from before 1950 and 15 from before 2000.
    assert got == {("c", "same"): (None, 0.0), ("c", "late"): (2000, 0.75), ("c", "early"): (2000, -0.25), ("alone", "c"): (None, 0.0)}


def test_ranks_of_a_context_that_spans_tasks(spark):
    rows = [("a", "b", f"w{i:04}", (i % 10) / 10) for i in range(3000)] + [("a", "c", "x", 0.1)]
    ranked = ranking.rank_all_next_words(spark.createDataFrame(rows, MODEL).repartition(8)).collect()
    expected = sorted(rows[:-1], key=lambda r: (-r[3], r[2]))
    assert [r.w3 for r in sorted((r for r in ranked if r.w2 == "b"), key=lambda r: r.rank)] == [r[2] for r in expected]
    assert [r.rank for r in ranked if r.w2 == "c"] == [1]


@pytest.fixture(scope="module")
def lines(spark):
    return read_table(spark, data_dir("odd"), "ngram_lines")


def stopped(spark, lines, root: str, after: str) -> staged.StagedRun:
    with pytest.raises(staged.StoppedAfter):
        staged.run_staged(spark, lines, root=root, stop_after=after)
    return staged.StagedRun(spark, root, int(staged.run_folders(spark, root)[-1]))


def test_a_clean_restart_skips_and_changes_nothing(spark, lines, tmp_path):
    whole = staged.run_staged(spark, lines, root=f"{tmp_path}/whole")
    run = stopped(spark, lines, f"{tmp_path}/stopped", "attach_t10")
    before = staged.saved_files(run)
    again = staged.run_staged(spark, lines, root=f"{tmp_path}/stopped", run_id=run.run_id)
    report = {r.stage: r for r in staged.compare_restart(before, again, whole).collect()}
    assert [report[s].action for s in staged.STAGE_ORDER] == ["skipped"] * 9 + ["ran"] * 4
    assert all(r.unchanged for r in report.values()) and report["split"].lines == report["sum_nr"].lines > 0


def test_a_broken_restart_shows(spark, lines, tmp_path):
    """Made up for the test: the saved counts lose all their lines but one and a finished stage is logged as failed."""
    whole = staged.run_staged(spark, lines, root=f"{tmp_path}/whole")
    run = stopped(spark, lines, f"{tmp_path}/stopped", "class_n0")
    before = staged.saved_files(run)
    text = spark.read.text(run.succeeded_path("split")).first()["value"]
    for path, _, _ in before["split"]:
        if "part-" in path:
            write_marker(spark, path, f"{text}\n")
    run._record("class_n0", 1, "failed", staged._utc_now(), staged._utc_now())
    again = staged.run_staged(spark, lines, root=f"{tmp_path}/stopped", run_id=run.run_id)
    report = {r.stage: r for r in staged.compare_restart(before, again, whole).collect()}
    assert report["split"].action == report["class_n0"].action == "ran"
    assert not report["split"].unchanged and not report["result"].unchanged
