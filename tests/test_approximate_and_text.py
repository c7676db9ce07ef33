"""Queries whose answer is approximate, sampled or text, checked against exact computations."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from heldout.operators import records as R
from heldout.plans import estimation as J
from heldout.plans import from_counts, from_lines, sql
from heldout.sources.tables import read_table
from heldout.streaming import request_stream
from tests.conftest import data_dir, duck, norm_rows

FOLDER = data_dir("sf0.001")


def _exact_counts(spark):
    return J.line_fold_counts(read_table(spark, FOLDER, "ngram_lines"))


def test_approx_distinct_trigrams_within_two_percent(spark):
    exact = _exact_counts(spark).count()
    est = from_lines.approx_distinct_trigrams(spark, FOLDER).first()["distinct_trigrams"]
    assert abs(est - exact) <= 0.02 * exact


def test_approx_top_contexts_lists_the_heaviest(spark):
    got = from_lines.approx_top_contexts(spark, FOLDER).collect()
    counts = _exact_counts(spark)
    weights = (counts.groupBy("w1", "w2").agg(F.sum(F.col("r0") + F.col("r1")).alias("w"))
               .orderBy(F.col("w").desc()).collect())
    true = {(r["w1"], r["w2"]): r["w"] for r in weights}
    twentieth = weights[min(19, len(weights) - 1)]["w"]
    assert len(got) == min(20, len(weights))
    for r in got:
        assert abs(r["weight"] - true[(r["w1"], r["w2"])]) <= 0.01 * true[(r["w1"], r["w2"])]
        assert true[(r["w1"], r["w2"])] >= 0.99 * twentieth
    listed = {(r["w1"], r["w2"]) for r in got}
    assert all(k in listed for k, w in true.items() if w > 1.01 * twentieth)


def test_approx_probability_quantiles_positions(spark):
    model = J.model_from_lines(spark, read_table(spark, FOLDER, "ngram_lines")).model
    probs = sorted(r["probability"] for r in model.collect())
    m = len(probs)
    for r in from_lines.approx_probability_quantiles(spark, FOLDER).collect():
        target = math.ceil(r["q"] * m)
        positions = [i + 1 for i, p in enumerate(probs) if p == r["probability"]]
        assert positions and min(abs(p - target) for p in positions) <= max(1, 0.001 * m)


def test_approx_distinct_contexts_by_corpus(spark):
    got = {r["corpus"]: r["contexts"]
           for r in from_counts.approx_distinct_contexts_by_corpus(spark, FOLDER).collect()}
    con = duck(FOLDER)
    exact = dict(con.execute(f"""WITH {sql.COUNT_RECORDS}
        SELECT corpus, count(DISTINCT (w1, w2)) FROM crecords GROUP BY corpus""").fetchall())
    assert set(got) == set(exact)
    for corpus, n in exact.items():
        if n < 1000:
            assert got[corpus] == n
        else:
            assert abs(got[corpus] - n) <= 0.02 * n


def test_model_text_export_reads_back_to_the_model(spark):
    export = from_lines.model_text_export(spark, FOLDER).orderBy("position").collect()
    model = J.model_from_lines(spark, read_table(spark, FOLDER, "ngram_lines")).sorted().collect()
    assert [r["position"] for r in export] == list(range(len(model)))
    for line, row in zip(export, model):
        fields = line["line"].split("\t")
        assert fields[0] == f"{row['w1']} {row['w2']} {row['w3']}" and fields[2] == ""
        assert float(fields[1]) == row["probability"]


def test_sampled_estimation_is_a_model_of_a_subset(spark):
    sample = from_lines.sampled_deleted_estimation(spark, FOLDER)
    full = _exact_counts(spark).select("w1", "w2", "w3")
    rows = sample.collect()
    assert 0 < len(rows) < full.count()
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert sample.select("w1", "w2", "w3").subtract(full).count() == 0


def test_hourly_demand_counts_every_request_once(spark):
    got = norm_rows(request_stream.streaming_demand_windows(spark, FOLDER).collect())
    expected = norm_rows(duck(FOLDER).execute(sql.HOURLY_DEMAND).fetchall())
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_context_entropy_against_direct_computation(spark):
    got = {(r["w1"], r["w2"]): r for r in from_lines.context_entropy(spark, FOLDER).collect()}
    model = J.model_from_lines(spark, read_table(spark, FOLDER, "ngram_lines")).model.collect()
    groups: dict = {}
    for r in model:
        groups.setdefault((r["w1"], r["w2"]), []).append(r["probability"])
    assert set(got) == set(groups)
    for key, ps in groups.items():
        total = sum(ps)
        row = got[key]
        assert row["continuations"] == len(ps)
        assert math.isclose(row["probability_sum"], total, rel_tol=1e-12)
        if total == 0:
            assert row["entropy_bits"] is None
        else:
            h = -sum(p / total * math.log2(p / total) for p in ps if p > 0)
            assert math.isclose(row["entropy_bits"], h, abs_tol=1e-9)


def test_text_records_shuffle_texts_not_trigrams(spark):
    docs = spark.createDataFrame([(1, "a b c a b c"), (1, "a b c"), (2, "a b c"), (3, None)], "doc_id bigint, text string")
    found = R.ngram_records_from_text(docs, min_partitions=4)
    assert {tuple(r) for r in found.collect()} == {(1, "a b c", 3), (1, "b c a", 1), (1, "c a b", 1), (2, "a b c", 1)}
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert re.findall(r"hashpartitioning\(([^)]*)\)", re.sub(r"#\d+L?", "", plan)) == ["doc_id, 4"]
