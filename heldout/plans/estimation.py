"""The estimation jobs: raw lines, typed count rows or prose in, sorted model out.

Plan of one run (raw lines)::

    scan lines ─ filter n-grams ─ dedup kept lines on (shard, line_key)   (cached)
    kept lines ─▶ quarantine                (unreadable counts, with reason)
    kept lines ─ fold ─ sum per trigram      ─▶ split      (w1 w2 w3, r0, r1)
    split[r0, r1] ─ stack ─ sum per r         ─▶ classes    (r, nr, tr, n, probability)
    split ⋈ classes on r0 + r1 = r ─ sort     ─▶ result     (model text)

Only the dedup, the per-trigram sum and the final sort move one row per
line or trigram; the class table has O(sqrt N) rows and is broadcast after
its row count is checked. Each arrow writes a stage table in the run
folder, so a lost executor costs only the stage it was in, and later stages
read only the columns they need from Parquet.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.functions.stopwords import DEFAULT_STOPWORDS
from heldout.operators import estimate as E
from heldout.operators import records as R
from heldout.operators.filters import clean_stop_list, drop_extra_stopwords
from heldout.plans.workspace import (broadcast_if_small, materialize, new_run_folder,
                                     scratch_folder, shared_root)
from heldout.sources.sequencefile import read_ngram_sequencefile
from heldout.sources.stage_text import write_model_text


@dataclass
class ModelRun:
    """Tables of one estimation run; all are readers over written stage tables."""

    run_id: int | None
    folder: str
    counts: DataFrame
    classes: DataFrame
    model: DataFrame
    by: list[str]
    _sorted: DataFrame | None = None

    def sorted(self) -> DataFrame:
        """The model in its published order."""
        return E.sort_model(self.model, self.by) if self._sorted is None else self._sorted

    def sorted_once(self) -> DataFrame:
        """The sorted model, cached for this and every later use, so that its text and its rows share one sort.

        A lost cached block is sorted again from the written counts. Callers
        that keep a session open may ``unpersist()`` it.
        """
        if self._sorted is None:
            self._sorted = self.sorted().persist(StorageLevel.MEMORY_AND_DISK)
        return self._sorted


def build_model(spark: SparkSession, counts: DataFrame, folder: str | None = None,
                by: list[str] | None = None, run_id: int | None = None) -> ModelRun:
    """Materialise the fold counts and the class table, then plan the model lazily.

    ``counts`` (``by..., w1, w2, w3, r0, r1``) is written once; the class
    table is computed from its two count columns, written, and broadcast if
    its row count allows.
    """
    folder = folder or scratch_folder(spark, "model")
    keys = by or []
    # Neighbours share words then, so that the table and the sort that follows compress well.
    counts_m = materialize(counts.sortWithinPartitions(*keys, *R.KEY), f"{folder}/split")
    classes = E.class_probabilities(E.frequency_class_table(counts_m, keys), keys)
    classes_m = materialize(classes, f"{folder}/classes")
    model = E.estimate(counts_m, broadcast_if_small(classes_m), keys)
    return ModelRun(run_id, folder, counts_m, classes_m, model, keys)


def line_fold_counts(lines: DataFrame, seed: int | str = 42,
                     stopwords: Iterable[str] = DEFAULT_STOPWORDS,
                     extra_stopwords: DataFrame | None = None) -> DataFrame:
    """Fold counts (w1, w2, w3, r0, r1) of raw lines, lazily."""
    records = R.line_records(R.kept_lines(lines, "latin", stopwords))
    if extra_stopwords is not None:
        records = drop_extra_stopwords(records, extra_stopwords)
    return E.fold_counts(E.assign_fold(records, seed))


def model_from_lines(spark: SparkSession, lines: DataFrame, seed: int | str = 42,
                     extra_stopwords: DataFrame | None = None) -> ModelRun:
    """The deleted-estimation model of raw lines, without the job's side outputs."""
    return build_model(spark, line_fold_counts(lines, seed, extra_stopwords=extra_stopwords))


def run_lines_job(spark: SparkSession, lines: DataFrame, root: str | None = None,
                  stop_lists: DataFrame | None = None, seed: int | str = 42,
                  job: str = "estimation", run_id: int | None = None) -> ModelRun:
    """The whole estimation job over raw count lines, with its stage tables.

    Writes, under ``<root>/<job>/<run start ms>/``:
    ``quarantine`` (kept lines with a missing or unreadable count, with the
    reason), ``split`` (fold counts), ``classes`` and ``result`` (the sorted
    model as text). Every write replaces its folder, so a rerun never appends.
    ``stop_lists``, when given, adds every list's words to the stop words.
    Passing the ``run_id`` of a stopped run reruns it in its own folder.
    """
    if run_id is None:
        run_id, folder = new_run_folder(spark, job, root)
    else:
        folder = f"{(root or shared_root(spark)).rstrip('/')}/{job}/{run_id}"
    # The kept lines feed two outputs; they are cached for the second. A lost
    # cached block is rebuilt from the scan, and the counts are written below.
    kept = R.kept_lines(lines)
    if stop_lists is not None:
        kept = drop_extra_stopwords(kept, clean_stop_list(stop_lists))
    kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        R.line_quarantine(kept).write.mode("overwrite").parquet(f"{folder}/quarantine")
        records = R.line_records(kept)
        counts = E.fold_counts(E.assign_fold(records, seed))
        run = build_model(spark, counts, folder, run_id=run_id)
    finally:
        kept.unpersist()
    write_model_text(run.sorted_once(), f"{folder}/result")
    return run


def sequencefiles_to_model_text(spark: SparkSession, source: str, target: str) -> str:
    """Estimate from the SequenceFiles under ``source``; returns the folder of the published model text.

    Each run writes to its own folder under ``target``, named by its start in
    epoch milliseconds: the text in ``result``, bad lines in ``quarantine``.
    """
    parent, _, name = target.rstrip("/").rpartition("/")
    run = run_lines_job(spark, read_ngram_sequencefile(spark, source), root=parent or "/", job=name)
    return f"{run.folder}/result"


def run_counts_job(spark: SparkSession, counts_rows: DataFrame, script: str = "latin",
                   per_corpus: bool = True, root: str | None = None,
                   job: str = "estimation-by-corpus") -> ModelRun:
    """Estimation over typed count rows, per corpus or pooled.

    Exact repeats count once; kept rows with a NULL match_count go to
    ``quarantine``; with ``per_corpus`` each corpus has its own N and classes.
    The sorted model of each corpus is written as text under
    ``result/corpus=<name>``.
    """
    run_id, folder = new_run_folder(spark, job, root)
    kept = materialize(R.kept_count_rows(counts_rows, script), f"{folder}/kept_rows")
    R.count_quarantine(kept).write.mode("overwrite").parquet(f"{folder}/quarantine")
    records = R.count_records(kept)
    by = ["corpus"] if per_corpus else []
    if not per_corpus:
        records = records.drop("corpus")
    counts = E.fold_counts(E.assign_fold(records), by)
    run = build_model(spark, counts, folder, by, run_id)
    result = run.sorted_once()
    if per_corpus:
        (result.select("corpus", F.concat(F.concat_ws(" ", "w1", "w2", "w3"), F.lit("\t"),
                                          F.col("probability").cast("string"),
                                          F.lit("\t")).alias("value"))
         .write.mode("overwrite").partitionBy("corpus").text(f"{folder}/result"))
    else:
        write_model_text(result, f"{folder}/result")
    return run


def run_documents_job(spark: SparkSession, docs: DataFrame, root: str | None = None,
                      job: str = "estimation-documents") -> ModelRun:
    """Estimation over prose documents; the record key is the document id.

    Prose has nearly as many trigrams as words, so the model text is compressed.
    """
    run_id, folder = new_run_folder(spark, job, root)
    parallelism = spark.sparkContext.defaultParallelism
    records = R.document_records(docs, min_partitions=parallelism)
    counts = E.fold_counts(E.assign_fold(records))
    run = build_model(spark, counts, folder, run_id=run_id)
    write_model_text(run.sorted_once(), f"{folder}/result", compression="gzip")
    return run


def per_fold_model(spark: SparkSession, lines: DataFrame, root: str | None = None,
                   seed: int | str = 42) -> DataFrame:
    """Deleted estimation with each fold's statistics looked up at that fold's own count.

    Nr = N0[r0] + N1[r1], Tr = T01[r0] + T10[r1]; Nr = 0 drops the trigram.
    Like the main job it writes the quarantine, the fold counts and the
    four per-fold class tables under its own run folder.
    """
    _, folder = new_run_folder(spark, "estimation-per-fold", root)
    kept = R.kept_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        R.line_quarantine(kept).write.mode("overwrite").parquet(f"{folder}/quarantine")
        counts = materialize(E.fold_counts(E.assign_fold(R.line_records(kept), seed)),
                             f"{folder}/split")
    finally:
        kept.unpersist()
    wide = materialize(E.wide_class_stats(counts), f"{folder}/classes")
    total = E.corpus_total(counts)
    attached = E.attach_class_stat(counts, broadcast_if_small(wide), on="fold")
    stats = attached.select(*R.KEY, (F.col("n0") + F.col("n1")).alias("nr"),
                            (F.col("t01") + F.col("t10")).alias("tr"))
    model = E.deleted_probability(E.attach_corpus_total(stats, total))
    return E.sort_model(model)
