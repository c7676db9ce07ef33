"""Whole jobs on small made-up lines: SequenceFiles in and text out, extra stop words, letter case."""

from __future__ import annotations

from heldout.operators import ranking
from heldout.plans import estimation, from_lines
from heldout.sources.sequencefile import read_ngram_sequencefile
from heldout.sources.stage_text import read_stage_tsv, read_text_lines

MODEL = "w1 string, w2 string, w3 string, probability double"
LINES = "shard string, line_key bigint, value string"


def line(words: str, year: int, count: object = 5) -> str:
    return f"{words}\t{year}\t{count}\t1\t1"


def test_sequencefiles_to_text(spark, tmp_path):
    """Keys start again in every file, yet no line is lost."""
    values = [line(f"Green{chr(97 + i % 20)} trees{chr(97 + i % 7)} grow", 1900 + i) for i in range(200)]
    spark.sparkContext.parallelize(values, 4).mapPartitions(enumerate).saveAsSequenceFile(f"{tmp_path}/in")
    back = read_ngram_sequencefile(spark, f"{tmp_path}/in")
    assert sorted(r.value for r in back.collect()) == sorted(values)
    assert back.select("shard", "line_key").distinct().count() == 200
    table = spark.createDataFrame([("s", i, v) for i, v in enumerate(values)], LINES)
    expected = [f"{r.w1} {r.w2} {r.w3}\t" for r in estimation.model_from_lines(spark, table).sorted().collect()]
    text = estimation.sequencefiles_to_model_text(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    got = read_text_lines(spark, text).orderBy("position").collect()
    assert [r.position for r in got] == list(range(len(expected))) and len(expected) > 0
    assert all(r.line.startswith(e) and r.line.endswith("\t") for r, e in zip(got, expected, strict=True))
    from pyspark.sql.types import _parse_datatype_string
    assert read_stage_tsv(spark, text, _parse_datatype_string(MODEL)).count() == len(expected)


def test_one_scan_reads_all_sequencefiles(spark, tmp_path):
    """Planning starts as many Spark jobs for thirty files as for two."""
    status = spark.sparkContext.statusTracker()
    jobs = []
    for files in (2, 30):
        spark.sparkContext.parallelize([(i, str(i)) for i in range(60)], files).saveAsSequenceFile(f"{tmp_path}/in{files}/deep")
        spark.sparkContext.setJobGroup(f"files-{files}", "planning a scan")
        lines = read_ngram_sequencefile(spark, f"{tmp_path}/in{files}")
        jobs.append(len(status.getJobIdsForGroup(f"files-{files}")))
        assert sorted(int(r.value) for r in lines.collect()) == list(range(60))
        assert lines.select("shard").distinct().count() == files
    assert jobs[0] == jobs[1]


def test_extra_stop_words_hold_for_the_quarantine(spark, tmp_path):
    lines = spark.createDataFrame([("s", 0, line("Green trees grow", 1900, "abc")), ("s", 1, line("Green Anna grows", 1900, "abc"))], LINES)
    stops = spark.createDataFrame([("names", "Anna")], "list_name string, word string")
    run = estimation.run_lines_job(spark, lines, root=str(tmp_path), stop_lists=stops)
    assert [r.line_key for r in spark.read.parquet(f"{run.folder}/quarantine").collect()] == [0]


def test_letter_case_ignores_the_place_in_a_word(spark, tmp_path):
    values = [line("Aa ΟΔΟΣ grow", 1900), line("Aa οδοσ grow", 1901)]
    spark.createDataFrame([("s", i, v) for i, v in enumerate(values)], LINES).write.parquet(f"{tmp_path}/ngram_lines.parquet")
    assert [r.variants for r in from_lines.case_variant_trigrams(spark, str(tmp_path)).collect()] == [2]


def test_each_context_is_cut_at_its_own_k(spark):
    """A context with most of the rows, ties, and one request for far more words than there are."""
    rows = [("She", "looked", f"w{i:04}", 1.0 / (1 + i // 10)) for i in range(3000)] + [("He", "said", x, 0.5) for x in "cab"]
    asked = [(1, "She", "looked", 2, True), (2, "He", "said", 1_000_000, True), (3, "She", "looked", 12, True),
             (4, "No", "words", 5, True), (5, "He", "said", 0, False), (6, "He", None, 5, False)]
    requests = spark.createDataFrame(asked, "request_id long, w1 string, w2 string, k_effective int, valid boolean")
    got = ranking.answer_requests(spark.createDataFrame(rows, MODEL), requests).orderBy("request_id", "rank").collect()
    first = [(i + 1, f"w{i:04}") for i in range(12)]
    assert [(r.request_id, r["rank"], r.w3) for r in got] == [
        *((1, *x) for x in first[:2]), (2, 1, "a"), (2, 2, "b"), (2, 3, "c"), *((3, *x) for x in first)]
