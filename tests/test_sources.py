"""Readers and writers of the text formats: SequenceFiles, stage text, model text."""

from __future__ import annotations

import tempfile

import pytest

from heldout.operators import estimate as E
from heldout.operators import records as R
from heldout.sources import sequencefile, stage_text
from heldout.sources.tables import read_table
from tests.conftest import data_dir


def test_sequencefile_lines_read_back(spark):
    lines = read_table(spark, data_dir("odd"), "ngram_lines")
    path = tempfile.mkdtemp(prefix="seq-") + "/shard"
    lines.select("line_key", "value").rdd.map(lambda r: (r[0], r[1])).saveAsSequenceFile(path)
    back = sequencefile.with_shard(sequencefile.read_ngram_sequencefile(spark, path), "3gram-00000")
    assert sorted(back.collect()) == sorted(lines.select("shard", "line_key", "value").collect())


def test_sequencefile_records_get_the_declared_types(spark):
    """Keys written as text become numbers; one that doesn't fit 64 bits stops the read instead of turning into another."""
    folder = tempfile.mkdtemp(prefix="seq-keys-")
    for name, key in (("good", "-9223372036854775808"), ("bad", "9223372036854775808")):
        spark.sparkContext.parallelize([(key, 7)], 1).saveAsSequenceFile(f"{folder}/{name}")
    assert [tuple(r)[1:] for r in sequencefile.read_ngram_sequencefile(spark, f"{folder}/good").collect()] == [(-2**63, "7")]
    with pytest.raises(Exception, match="64 bits"):
        sequencefile.read_ngram_sequencefile(spark, f"{folder}/bad").collect()


def test_stage_text_round_trip_and_bad_lines(spark):
    counts = E.fold_counts(E.assign_fold(R.line_records(R.kept_lines(
        read_table(spark, data_dir("odd"), "ngram_lines")))))
    path = tempfile.mkdtemp(prefix="tsv-") + "/split"
    stage_text.write_stage_tsv(counts, path)
    back = stage_text.read_stage_tsv(spark, path, stage_text.COUNTS_SCHEMA)
    assert sorted(back.collect()) == sorted(counts.collect())
    # Torn and padded lines, made up for the test, are skipped.
    bad = tempfile.mkdtemp(prefix="tsv-bad-")
    spark.createDataFrame([("red fox runs\t1\t2",), ("red fox\t1\t2",), ("red fox runs\t1",),
                           ("red fox runs\t 1\t2",), ("red fox runs\t1\t2\r",)], "value string") \
        .coalesce(1).write.text(bad + "/t")
    rows = stage_text.read_stage_tsv(spark, bad + "/t", stage_text.COUNTS_SCHEMA).collect()
    # The text reader takes CR LF as one line end, so the last line reads clean.
    assert [tuple(r) for r in rows] == [("red", "fox", "runs", 1, 2)] * 2
