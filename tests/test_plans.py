"""Physical plans of the main jobs: what Spark is asked to do at scale."""

from __future__ import annotations

import re

from heldout.plans import estimation as J
from heldout.plans import from_lines
from heldout.operators import estimate as E
from heldout.operators import records as R
from heldout.sources.tables import read_table
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_joins_the_class_table_by_broadcast(spark):
    run = J.model_from_lines(spark, read_table(spark, data_dir("sf0.001"), "ngram_lines"))
    plan = _plan(run.sorted())
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_limits_each_context_before_the_shuffle(spark):
    df = from_lines.top_k_next_words(spark, data_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_line_scan_reads_only_needed_columns(spark):
    lines = read_table(spark, data_dir("sf0.001"), "ngram_lines")
    plan = R.kept_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<shard:string,line_key:bigint,value:string>" in plan
    assert "BatchEvalPython" not in plan


def test_filters_run_before_the_dedup_shuffle(spark):
    lines = read_table(spark, data_dir("sf0.001"), "ngram_lines")
    plan = R.kept_lines(lines)._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("Exchange")
    assert plan.find("Filter", exchange) > exchange


def test_counting_shuffles_each_trigram_as_one_text(spark):
    docs = spark.createDataFrame([(1, "brown foxes jump"), (2, "brown foxes jump"), (3, "brown foxes sleep")], "doc_id long, text string")
    counts = E.fold_counts(E.assign_fold(R.document_records(docs)))
    # One key before the number of partitions.
    assert re.search(r"Exchange hashpartitioning\([^,]+, \d+\)", _plan(counts))
    assert sorted((r.w1, r.w2, r.w3, r.r0 + r.r1) for r in counts.collect()) == [("brown", "foxes", "jump", 2), ("brown", "foxes", "sleep", 1)]
