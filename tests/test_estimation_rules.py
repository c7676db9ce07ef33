"""Hand-worked cases of the filters, the estimate and the result format."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from heldout.operators import estimate as E
from heldout.operators import records as R
from heldout.plans import estimation as J
from heldout.plans import staged
from heldout.sources.stage_text import model_line
from heldout.sources.tables import read_table
from tests.conftest import data_dir

# Seven trigrams with fixed folds, worked out by hand.
FOLDED = [
    ("red", "fox", "runs", 1, 0), ("red", "fox", "runs", 1, 0), ("red", "fox", "runs", 1, 1),
    ("red", "fox", "jumps", 1, 0), ("red", "fox", "jumps", 1, 1),
    ("red", "fox", "sleeps", 1, 0), ("red", "fox", "hides", 1, 1),
    ("old", "dog", "barks", 3, 0), ("old", "dog", "barks", 2, 1),
    ("old", "dog", "waits", 4, 0), ("The", "cat", "sat", 2, 1),
]
FOLDED_DDL = "w1 string, w2 string, w3 string, occurrences bigint, fold int"


@pytest.fixture()
def counts(spark):
    return E.fold_counts(spark.createDataFrame(FOLDED, FOLDED_DDL))


def test_class_tables_per_fold(counts):
    rows = {(r["fold"], r["r"]): (r["nr"], r["tr"]) for r in E.fold_class_stats(counts).collect()}
    # fold 0: N0 and T01; fold 1: N1 and T10
    assert rows == {(0, 0): (2, 3), (0, 1): (2, 1), (0, 2): (1, 1), (0, 3): (1, 2), (0, 4): (1, 0),
                    (1, 0): (2, 5), (1, 1): (3, 3), (1, 2): (2, 3)}
    assert E.corpus_total(counts).first()["n"] == 18


def test_model_values_and_order(counts):
    classes = E.class_probabilities(E.frequency_class_table(counts))
    model = E.sort_model(E.estimate(counts, F.broadcast(classes)))
    got = [(r["w1"], r["w2"], r["w3"], r["probability"]) for r in model.collect()]
    assert got == [
        ("The", "cat", "sat", 0.07407407407407407),
        ("old", "dog", "waits", 0.0),
        ("red", "fox", "runs", 0.1111111111111111),
        ("red", "fox", "jumps", 0.07407407407407407),
        ("red", "fox", "hides", 0.04444444444444444),
        ("red", "fox", "sleeps", 0.04444444444444444),
    ]


def test_staged_operators_equal_fused(counts):
    wide = E.wide_class_stats(counts)
    attached = E.attach_class_stat(counts, wide, on="total")
    summed = E.sum_fold_stats(E.union_fold_stats(attached))
    staged = E.deleted_probability(E.attach_corpus_total(summed, E.corpus_total(counts)))
    fused = E.estimate(counts, E.class_probabilities(E.frequency_class_table(counts)))
    assert sorted(staged.collect()) == sorted(fused.collect())
    barks = summed.where(F.col("w3") == "barks").first()
    assert (barks["nr"], barks["tr"]) == (0, 0)


def test_per_fold_lookup(counts):
    wide = E.wide_class_stats(counts)
    a = E.attach_class_stat(counts, wide, on="fold")
    got = {r["w3"]: (r["n0"] + r["n1"], r["t01"] + r["t10"]) for r in a.collect()}
    assert got == {"sat": (4, 6), "waits": (3, 5), "runs": (4, 4), "jumps": (5, 4),
                   "hides": (5, 6), "sleeps": (4, 6), "barks": (3, 5)}


def test_empty_input_gives_empty_model(spark):
    counts = E.fold_counts(spark.createDataFrame([], FOLDED_DDL))
    assert E.corpus_total(counts).first()["n"] == 0
    classes = E.class_probabilities(E.frequency_class_table(counts))
    assert E.estimate(counts, classes).count() == 0


# n-gram, kept by the default filters
FILTER_CASES = [
    ("red fox runs", True), ("the cat sat", False), ("The cat sat", True),
    ("AND WHAT TO", True), ("red fox the.", True), ("big computer room", False),
    ("fifty red foxes", True), ("red fox x", False), ("red fox", False),
    ("red fox runs fast", False), ("red  fox", False), (" red fox", False),
    ("red fox runs ", True), ("1984 red fox", False), ("red 42 !!", True),
    ("été chaud ici", False), ("café très chaud", True),
    ("שלום עולם יפה", False), ("", False),
    ("red fox\u2028runs", False),  # a Unicode line separator inside the n-gram
]


def _lines(spark, ngrams):
    rows = [("s", i, f"{g}\t1999\t7\t5\t2") for i, g in enumerate(ngrams)]
    return spark.createDataFrame(rows, "shard string, line_key bigint, value string")


def test_filters(spark):
    lines = _lines(spark, [g for g, _ in FILTER_CASES])
    kept = {r["line_key"] for r in R.kept_lines(lines).collect()}
    assert kept == {i for i, (_, k) in enumerate(FILTER_CASES) if k}


def test_hebrew_script(spark):
    lines = _lines(spark, ["שלום עולם יפה",
                           "red fox runs"])
    kept = [r["w1"] for r in R.kept_lines(lines, script="hebrew").collect()]
    assert kept == ["שלום"]


def test_count_fields_and_quarantine(spark):
    values = ["red fox runs\t1999\t7\t5\t2", "red fox runs\t1999\t3000000000",
              "red fox runs\t1999\tabc", "red fox runs\t1999", "the cat sat\t1999\tabc",
              "red fox runs\t1999\t 7", "red fox runs\t1999\t12.5", "red fox runs\t1999\t7\r",
              "red fox runs\t1999\t"]
    lines = spark.createDataFrame([("s", i, v) for i, v in enumerate(values)],
                                  "shard string, line_key bigint, value string")
    kept = {r["line_key"]: (r["occurrences"], r["reason"]) for r in R.kept_lines(lines).collect()}
    assert kept[0] == (7, None)
    assert kept[1] == (3000000000, None)
    assert kept[2] == (None, "bad_count")
    assert kept[3] == (None, "missing_count")
    assert 4 not in kept
    assert kept[5] == (None, "bad_count")
    assert kept[6] == (None, "bad_count")
    assert kept[7] == (None, "bad_count")
    assert kept[8] == (None, "missing_count")


def test_repeated_lines_count_once(spark):
    rows = [("s", 1, "red fox runs\t1999\t7"), ("s", 1, "red fox runs\t1999\t7"),
            ("s", 2, "red fox runs\t2000\t3")]
    lines = spark.createDataFrame(rows, "shard string, line_key bigint, value string")
    counts = E.fold_counts(E.assign_fold(R.line_records(R.kept_lines(lines))))
    r = counts.first()
    assert r["r0"] + r["r1"] == 10


def test_published_line_format(spark):
    rows = [("National", "Security", "Act", 9.528405329440662e-06),
            ("National", "Security", "Service", 4.2396020815218737e-07),
            ("National", "Security", "Resources", 1.4045483649434367e-06),
            ("National", "Security", "Policy", 2.3902221323568476e-06),
            ("National", "Security", "State", 1.4119639542254254e-06),
            ("a", "b", "c", 0.0), ("a", "b", "d", 0.0031)]
    model = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, probability double")
    text = [r[0] for r in E.sort_model(model).select(model_line()).collect()]
    assert text[:5] == [
        "National Security Act\t9.528405329440662E-6\t",
        "National Security Policy\t2.3902221323568476E-6\t",
        "National Security State\t1.4119639542254254E-6\t",
        "National Security Resources\t1.4045483649434367E-6\t",
        "National Security Service\t4.2396020815218737E-7\t",
    ]
    assert text[5:] == ["a b d\t0.0031\t", "a b c\t0.0\t"]


def test_fold_is_independent_of_partitioning(spark):
    rows = [("s", i, f"red fox w{i % 50}x\t{1900 + i % 100}\t{i}") for i in range(2000)]
    lines = spark.createDataFrame(rows, "shard string, line_key bigint, value string")
    a = E.assign_fold(R.line_records(R.kept_lines(lines)))
    b = E.assign_fold(R.line_records(R.kept_lines(lines.repartition(7))))
    assert sorted(a.collect()) == sorted(b.collect())
    folds = [r["fold"] for r in a.collect()]
    assert 800 < sum(folds) < 1200


def test_one_plan_estimate_equals_the_job(spark):
    lines = read_table(spark, data_dir("sf0.001"), "ngram_lines")
    fused = E.deleted_estimation(R.line_records(R.kept_lines(lines)))
    assert [tuple(r) for r in fused.collect()] == [
        tuple(r) for r in J.model_from_lines(spark, lines).sorted().collect()]


def test_model_laws(spark):
    lines = read_table(spark, data_dir("odd"), "ngram_lines")
    counts = J.line_fold_counts(lines)
    classes = E.class_probabilities(E.frequency_class_table(counts))
    model = E.estimate(counts, classes)
    swapped = counts.select("w1", "w2", "w3", F.col("r1").alias("r0"), F.col("r0").alias("r1"))
    model_swapped = E.estimate(swapped, E.class_probabilities(E.frequency_class_table(swapped)))
    assert sorted(model.collect()) == sorted(model_swapped.collect())
    with_r = model.join(counts, ["w1", "w2", "w3"]).select((F.col("r0") + F.col("r1")).alias("r"),
                                                          "probability")
    per_r = with_r.groupBy("r").agg(F.countDistinct("probability").alias("values"),
                                    F.min("probability").alias("lo"),
                                    F.max("probability").alias("hi")).collect()
    assert all(r["values"] == 1 and 0.0 <= r["lo"] <= r["hi"] <= 1.0 for r in per_r)
    total = E.corpus_total(counts).first()["n"]
    table = E.frequency_class_table(counts).agg(F.sum("nr").alias("nr"), F.sum("tr").alias("tr")).first()
    assert table["nr"] == 2 * counts.count() and table["tr"] == total


def test_a_corpus_of_zero_counts_leaves_the_others_intact(spark, tmp_path):
    """Its trigrams keep their rows without a usable value: N is 0, and 0 / 0 is not a number."""
    rows = [("red fox runs", 1900, 0, "zero"), ("red fox runs", 1900, 3, "full"), ("red fox runs", 1901, 2, "full"),
            ("red fox hunts", 1900, 3, "full"), ("red fox sleeps", 1900, 1, "full")]
    table = spark.createDataFrame([(g, y, n, 1, 1, c) for g, y, n, c in rows],
                                  "ngram string, year int, match_count long, page_count long, volume_count long, corpus string")
    model = J.run_counts_job(spark, table, root=str(tmp_path)).sorted().collect()
    alone = J.run_counts_job(spark, table.where("corpus = 'full'"), root=str(tmp_path)).sorted().collect()
    assert [r for r in model if r.corpus == "full"] == alone and alone
    assert [(r.w3, math.isnan(r.probability)) for r in model if r.corpus == "zero"] == [("runs", True)]


def test_lines_of_zero_counts(spark, tmp_path):
    """The plain job and the staged one, which reads its text back, return the same rows."""
    lines = spark.createDataFrame([("s", i, f"red fox {w}\t1900\t0\t1\t1") for i, w in enumerate(["runs", "hunts"])],
                                  "shard string, line_key bigint, value string")
    for model in (J.run_lines_job(spark, lines, root=str(tmp_path)).sorted(),
                  staged.saved_model(staged.run_staged(spark, lines, root=str(tmp_path)))):
        assert [(r.w3, math.isnan(r.probability)) for r in model.collect()] == [("hunts", True), ("runs", True)]
    balanced = spark.createDataFrame([("a", "b", "c", 4, 0), ("a", "b", "d", 0, -4)], "w1 string, w2 string, w3 string, r0 long, r1 long")
    classes = E.class_probabilities(E.frequency_class_table(balanced)).collect()
    assert {r.n for r in classes} == {0}
