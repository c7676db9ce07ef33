"""The estimation job as thirteen saved stages that a stopped run can resume.

Every stage is written as headerless tab-separated text under
``<root>/staged/<run start ms>/<stage>/attempt=<n>`` and read back by the
stages after it under a declared schema, so the job can stop after any
stage and continue later from the last one that finished. Each attempt is
recorded in the run's own log (``_log``) as running, then succeeded or
failed, with its times; on restart, stages with a succeeded attempt are
skipped and their saved text is read instead. A new attempt writes into its
own folder, so a retry never mixes with the files of an earlier one.

Stages, in order: split (w1 w2 w3, r0, r1); class_n0 and class_n1 (r, trigrams
with that fold count); class_t01 and class_t10 (r, the other fold's
occurrences); attach_n0, attach_t01, attach_n1, attach_t10 (trigram, class
value at r0 + r1, 0 when missing); sum_nr and sum_tr (per trigram, both folds
added); probability; result (the sorted model text).
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from heldout.operators import estimate as E
from heldout.operators import records as R
from heldout.plans.saved_runs import STAGE_ORDER
from heldout.plans.workspace import (broadcast_if_small, file_stamps, list_dirs, list_files, materialize, new_run_folder,
                                     path_exists, shared_root, write_marker)
from heldout.sources.stage_text import (COUNTS_SCHEMA, read_stage_tsv, read_text_lines, write_model_text,
                                        write_stage_tsv)
from heldout.sources.tables import RUN_LOG, read_table

KEY = R.KEY


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_S = StringType()
CLASS_SCHEMA = {s: _schema(("r", LongType()), ("x", LongType()))
                for s in ("class_n0", "class_t01", "class_n1", "class_t10")}
TRIGRAM_VALUE = _schema(("w1", _S), ("w2", _S), ("w3", _S), ("x", LongType()))
PROBABILITY_SCHEMA = _schema(("w1", _S), ("w2", _S), ("w3", _S), ("probability", DoubleType()))
# A stage attempt event: the run_log columns and an event time that orders them.
EVENT_SCHEMA = StructType([*RUN_LOG.fields, StructField("event", LongType(), True)])


class StoppedAfter(RuntimeError):
    """Raised when a run is asked to stop after a given stage."""


class StagedRun:
    """One run's folder, stage log and stage readers."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: int | None = None,
                 job: str = "staged"):
        self.spark = spark
        base = f"{(root or shared_root(spark)).rstrip('/')}"
        if run_id is None:
            run_id, folder = new_run_folder(spark, job, base)
        else:
            folder = f"{base}/{job}/{run_id}"
        self.run_id = run_id
        self.folder = folder
        self.log_path = f"{folder}/_log"
        self._attempts: dict[str, tuple[int, str]] | None = None

    # -- the log -------------------------------------------------------------

    def log(self) -> DataFrame:
        """All recorded events of this run, one JSON record per event file."""
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], EVENT_SCHEMA)
        return self.spark.read.schema(EVENT_SCHEMA).json(self.log_path)

    def attempts(self) -> dict[str, tuple[int, str]]:
        """Per stage: (highest attempt, its latest status). A run has at most 13 stages.

        Each event is one small file whose name carries the event time, stage,
        attempt and status, so the state is read from a folder listing; this
        process's own events keep the copy current afterwards.
        """
        if self._attempts is None:
            latest: dict[str, tuple[int, int, str]] = {}
            for name in list_files(self.spark, self.log_path):
                if not name.endswith(".json"):
                    continue
                event, stage, attempt, status = name[:-5].split("~")
                key = (int(attempt), int(event))
                if stage not in latest or key > latest[stage][:2]:
                    latest[stage] = (*key, status)
            self._attempts = {s: (a, st) for s, (a, _, st) in latest.items()}
        return self._attempts

    def _record(self, stage: str, attempt: int, status: str, started: dt.datetime,
                ended: dt.datetime | None) -> None:
        """Write one event file (an atomic create of a small file)."""
        event = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000)
        record = {"run_id": self.run_id, "stage": stage, "attempt": attempt, "status": status,
                  "started_at": started.isoformat() + "Z",
                  "ended_at": ended.isoformat() + "Z" if ended else None, "event": event}
        name = f"{event:020d}~{stage}~{attempt}~{status}.json"
        write_marker(self.spark, f"{self.log_path}/{name}", json.dumps(record))
        self.attempts()[stage] = (attempt, status)

    # -- stages --------------------------------------------------------------

    def stage_path(self, stage: str, attempt: int) -> str:
        return f"{self.folder}/{stage}/attempt={attempt}"

    def succeeded_path(self, stage: str) -> str | None:
        a = self.attempts().get(stage)
        return self.stage_path(stage, a[0]) if a and a[1] == "succeeded" else None

    def run_stage(self, stage: str, build: Callable[[], None | DataFrame],
                  trigram: bool = True, text_writer: Callable[[DataFrame, str], object] | None = None
                  ) -> str:
        """Run ``stage`` unless it already succeeded; return the folder of its saved text."""
        prior = self.attempts().get(stage)
        if prior and prior[1] == "succeeded":
            return self.stage_path(stage, prior[0])
        attempt = (prior[0] + 1) if prior else 1
        path = self.stage_path(stage, attempt)
        now = _utc_now()
        self._record(stage, attempt, "running", now, None)
        try:
            df = build()
            if text_writer is not None:
                text_writer(df, path)
            else:
                write_stage_tsv(df, path, trigram)
        except Exception:
            self._record(stage, attempt, "failed", now, _utc_now())
            raise
        self._record(stage, attempt, "succeeded", now, _utc_now())
        return path


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def run_staged(spark: SparkSession, lines: DataFrame, root: str | None = None,
               run_id: int | None = None, stop_after: str | None = None) -> StagedRun:
    """Run (or resume) the staged estimation over raw count lines.

    ``stop_after`` ends the run after that stage, as an operator stopping a
    job would; calling again with the returned ``run_id`` resumes it.
    """
    run = StagedRun(spark, root, run_id)

    def read(stage: str, schema: StructType, trigram: bool = True) -> DataFrame:
        return read_stage_tsv(spark, run.succeeded_path(stage), schema, trigram)

    def split() -> DataFrame:
        # One scan and one dedup feed the quarantine and the counts.
        kept = materialize(R.kept_lines(lines), f"{run.folder}/kept")
        R.line_quarantine(kept).write.mode("overwrite").parquet(f"{run.folder}/quarantine")
        return E.fold_counts(E.assign_fold(R.line_records(kept)))

    def class_stage(fold: int, stat: str) -> Callable[[], DataFrame]:
        def build() -> DataFrame:
            counts = read("split", COUNTS_SCHEMA)
            own, other = ("r0", "r1") if fold == 0 else ("r1", "r0")
            agg = F.count(F.lit(1)) if stat == "n" else F.sum(other)
            return counts.groupBy(F.col(own).alias("r")).agg(agg.cast("bigint").alias("x"))
        return build

    def attach_stage(class_name: str) -> Callable[[], DataFrame]:
        def build() -> DataFrame:
            counts = read("split", COUNTS_SCHEMA)
            cls = broadcast_if_small(read(class_name, CLASS_SCHEMA[class_name], trigram=False))
            j = counts.join(cls, (counts["r0"] + counts["r1"]) == cls["r"], "left")
            return j.select(*KEY, F.coalesce(cls["x"], F.lit(0)).cast("bigint").alias("x"))
        return build

    def sum_stage(a: str, b: str) -> Callable[[], DataFrame]:
        def build() -> DataFrame:
            stacked = read(a, TRIGRAM_VALUE).unionByName(read(b, TRIGRAM_VALUE))
            return stacked.groupBy(*KEY).agg(F.sum("x").cast("bigint").alias("x"))
        return build

    def probability() -> DataFrame:
        nr = read("sum_nr", TRIGRAM_VALUE).withColumnRenamed("x", "nr")
        tr = read("sum_tr", TRIGRAM_VALUE).withColumnRenamed("x", "tr")
        total = E.corpus_total(read("split", COUNTS_SCHEMA))
        stats = E.attach_corpus_total(E.join_nr_tr(nr, tr), total)
        return E.deleted_probability(stats)

    def result() -> DataFrame:
        return E.sort_model(read("probability", PROBABILITY_SCHEMA))

    plan: list[tuple[str, Callable[[], DataFrame], bool, object]] = [
        ("split", split, True, None),
        ("class_n0", class_stage(0, "n"), False, None),
        ("class_t01", class_stage(0, "t"), False, None),
        ("attach_n0", attach_stage("class_n0"), True, None),
        ("attach_t01", attach_stage("class_t01"), True, None),
        ("class_n1", class_stage(1, "n"), False, None),
        ("class_t10", class_stage(1, "t"), False, None),
        ("attach_n1", attach_stage("class_n1"), True, None),
        ("attach_t10", attach_stage("class_t10"), True, None),
        ("sum_nr", sum_stage("attach_n0", "attach_n1"), True, None),
        ("sum_tr", sum_stage("attach_t01", "attach_t10"), True, None),
        ("probability", probability, True, None),
        ("result", result, True, write_model_text),
    ]
    assert [p[0] for p in plan] == STAGE_ORDER
    for stage, build, trigram, writer in plan:
        run.run_stage(stage, build, trigram, writer)
        if stop_after == stage:
            raise StoppedAfter(f"run {run.run_id} stopped after {stage}")
    return run


def saved_model(run: StagedRun) -> DataFrame:
    """The model of a finished staged run, read back from its result text, in model order."""
    return E.sort_model(read_stage_tsv(run.spark, run.succeeded_path("result"), PROBABILITY_SCHEMA))


def staged_deleted_estimation(spark: SparkSession, folder: str) -> DataFrame:
    """The estimation model of the raw lines, produced through thirteen saved stages."""
    lines = read_table(spark, folder, "ngram_lines", spark.sparkContext.defaultParallelism)
    run = run_staged(spark, lines)
    return saved_model(run)


def saved_files(run: StagedRun) -> dict[str, list[tuple[str, int, int]]]:
    """Path, size and time of writing of every file that the run's finished stages saved."""
    stages = {s: run.succeeded_path(s) for s in STAGE_ORDER}
    return {s: file_stamps(run.spark, path) for s, path in stages.items() if path}


def compare_restart(before: dict[str, list[tuple[str, int, int]]], run: StagedRun, whole: StagedRun) -> DataFrame:
    """What a restart did with each stage of ``run``, and whether its text equals that of ``whole``.

    ``before`` is :func:`saved_files` of the stopped run. A stage was skipped
    when the very files it had saved by then are still its output; otherwise it
    ran. The texts of all stages are compared at once as bags of lines; the
    lines of the result, which has an order, carry their position. Columns:
    stage, action, lines, unchanged.
    """
    spark, after = run.spark, saved_files(run)
    actions = [(s, "skipped" if s in before and before[s] == after.get(s) else "ran") for s in STAGE_ORDER]

    def text(of: StagedRun, sign: int) -> DataFrame:
        paths = [of.succeeded_path(s) for s in STAGE_ORDER[:-1]]
        stage = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -3)
        unordered = spark.read.text(paths).select(stage.alias("stage"), F.lit(0).cast("bigint").alias("position"), F.col("value").alias("line"))
        result = read_text_lines(spark, of.succeeded_path("result")).select(F.lit("result").alias("stage"), "position", "line")
        return unordered.union(result).withColumn("sign", F.lit(sign))

    per_line = text(run, 1).union(text(whole, -1)).groupBy("stage", "position", "line").agg(
        F.sum("sign").alias("surplus"), F.count(F.when(F.col("sign") == 1, 1)).alias("own"))
    per_stage = per_line.groupBy("stage").agg(F.sum("own").alias("lines"), F.max(F.abs("surplus")).alias("surplus"))
    return spark.createDataFrame(actions, "stage string, action string").join(per_stage, "stage", "left").select(
        "stage", "action", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        (F.coalesce("surplus", F.lit(0)) == 0).alias("unchanged"))


def staged_resume_after_failure(spark: SparkSession, folder: str, stop_after: str = "attach_t10") -> DataFrame:
    """Stop a staged run after a stage, restart it, and report per stage what the restart did.

    The same input also goes through a run without a stop, whose saved text the
    restarted run must reproduce.
    """
    lines = read_table(spark, folder, "ngram_lines", spark.sparkContext.defaultParallelism)
    whole = run_staged(spark, lines)
    run_id, _ = new_run_folder(spark, "staged")
    try:
        run_staged(spark, lines, run_id=run_id, stop_after=stop_after)
    except StoppedAfter:
        pass
    before = saved_files(StagedRun(spark, run_id=run_id))
    return compare_restart(before, run_staged(spark, lines, run_id=run_id), whole)


def stage_tsv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Fold counts written as stage text under a run folder and read back with a declared schema."""
    counts = E.fold_counts(E.assign_fold(R.line_records(R.kept_lines(
        read_table(spark, folder, "ngram_lines")))))
    _, run = new_run_folder(spark, "roundtrip")
    path = write_stage_tsv(counts, f"{run}/split")
    return read_stage_tsv(spark, path, COUNTS_SCHEMA)


def run_folders(spark: SparkSession, root: str | None = None) -> list[str]:
    """Run ids (folder names) of the staged runs under ``root``."""
    return list_dirs(spark, f"{(root or shared_root(spark)).rstrip('/')}/staged")
