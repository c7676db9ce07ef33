"""Streams over several files, restarts, re-delivered shards and resumed staged runs.

The tables are cut into several files (and, for the incremental merge,
several shards) here, so that state must carry across micro-batches and
merges; the end state must equal the batch jobs over the same rows.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from heldout.operators import estimate as E
from heldout.operators import ranking as RK
from heldout.operators import records as R
from heldout.plans import estimation as J
from heldout.plans import staged
from heldout.sources.tables import read_table
from heldout.streaming import line_stream, request_stream
from tests.conftest import data_dir


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def lines(spark):
    return read_table(spark, data_dir("sf0.001"), "ngram_lines")


def _write_parts(df, folder: str, name: str, parts: int, order_col: str) -> None:
    """Write ``df`` as ``parts`` files of ``<folder>/<name>.parquet/``, ordered by ``order_col``."""
    df.repartitionByRange(parts, order_col).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def _batch_counts(lines):
    return E.fold_counts(E.assign_fold(R.line_records(R.kept_lines(lines))))


def test_line_stream_across_batches_and_restart(spark, lines):
    src = tempfile.mkdtemp(prefix="stream-src-")
    # Three files of lines, then a fourth that re-delivers some of them.
    first = lines.where(F.col("line_key") % 7 != 0)
    _write_parts(first, src, "ngram_lines", 3, "line_key")
    tables = line_stream.run_line_stream(spark, src, max_files_per_trigger=1, compact_every=2)
    again = lines.where(F.col("line_key") % 7 == 0).unionByName(lines.where(F.col("line_key") < 200))
    again.coalesce(1).write.mode("append").parquet(f"{src}/ngram_lines.parquet")
    tables = line_stream.run_line_stream(spark, src, tables=tables, max_files_per_trigger=1,
                                         compact_every=2)
    assert tables.latest_snapshot() is not None

    assert _sorted(tables.fold_counts()) == _sorted(_batch_counts(lines))
    assert _sorted(tables.class_table()) == _sorted(E.frequency_class_table(_batch_counts(lines)))
    assert tables.corpus_total().first()["n"] == E.corpus_total(_batch_counts(lines)).first()["n"]
    assert (_sorted(tables.quarantine())
            == _sorted(R.line_quarantine(R.kept_lines(lines))))


def test_request_streams_across_batches(spark, lines):
    folder = data_dir("sf0.001")
    pairs = read_table(spark, folder, "lookup_pairs")
    src = tempfile.mkdtemp(prefix="request-src-")
    _write_parts(pairs, src, "lookup_pairs", 4, "received_at")
    model = J.model_from_lines(spark, lines).model
    job = request_stream.run_answer_stream(spark, src, model, max_files_per_trigger=1)
    answers = spark.read.parquet(f"{job}/answers").drop("batch_id")
    assert _sorted(answers) == _sorted(RK.answer_requests(model, RK.clean_requests(pairs)))

    job = request_stream.run_request_upsert(spark, src, max_files_per_trigger=1)
    table = spark.read.parquet(f"{job}/requests").drop("batch_id")
    assert _sorted(table) == _sorted(RK.clean_requests(pairs))
