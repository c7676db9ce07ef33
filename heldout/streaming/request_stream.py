"""The request log and the run log as streams.

* Requests are answered as they arrive against a fixed model; a retried
  request_id is dropped by the stream's state store, so each is answered
  once, also across restarts (the checkpoint records committed batches).
* The request table is upserted batch by batch: a request already in the
  table is never added again.
* Hourly demand per context is counted by the time of asking, with a
  watermark that closes each hour after a lateness allowance.
* The run monitor keeps every run's status current as its log rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heldout.functions import columns as C
from heldout.operators import ranking as RK
from heldout.plans import estimation as J
from heldout.plans.saved_runs import ATTEMPT, run_status
from heldout.plans.workspace import new_run_folder
from heldout.sources.tables import read_table, stream_table
from heldout.streaming.sinks import batches_before, prefer_disk_state, read_batches, write_batch

ANSWER_DDL = "request_id bigint, rank int, w3 string, probability double"
REQUEST_DDL = ("request_id bigint, w1 string, w2 string, k_effective int, valid boolean, "
               "asked_at timestamp, lag_seconds double, late boolean")
LOG_DDL = ("run_id bigint, stage string, attempt int, status string, started_at timestamp, "
           "ended_at timestamp")
STATUS_DDL = ("run_id bigint, state string, last_done_stage string, attempts bigint, "
              "failed_attempts bigint, open_attempts bigint, started_at timestamp, "
              "last_ended_at timestamp")
WINDOW_DDL = "window_start timestamp, window_end timestamp, w1 string, w2 string, requests bigint"


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    prefer_disk_state(stream.sparkSession)
    query = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_per_key(table: DataFrame, key: list[str]) -> DataFrame:
    """The row of the highest batch_id for each key (each key's group is its own batches)."""
    cols = [c for c in table.columns if c != "batch_id"]
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return (table.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
            .select(*cols))


# ---- answers -----------------------------------------------------------------


def run_answer_stream(spark: SparkSession, folder: str, model: DataFrame,
                      root: str | None = None, job_folder: str | None = None,
                      max_files_per_trigger: int | None = None) -> str:
    """Answer the request stream of ``folder`` against ``model``; return the job folder."""
    if job_folder is None:
        _, job_folder = new_run_folder(spark, "answer-stream", root)
    answers = f"{job_folder}/answers"
    fresh = stream_table(spark, folder, "lookup_pairs", max_files_per_trigger) \
        .dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(RK.answer_requests(model, RK.clean_requests(batch)), answers, batch_id)

    _run(fresh, handle, f"{job_folder}/_checkpoint")
    return job_folder


def streaming_lookup_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to every streamed request, each request_id once, from the raw lines' model."""
    model = J.model_from_lines(spark, read_table(spark, folder, "ngram_lines")).model
    job = run_answer_stream(spark, folder, model)
    return read_batches(spark, f"{job}/answers", ANSWER_DDL).drop("batch_id")


# ---- request table -------------------------------------------------------------


def run_request_upsert(spark: SparkSession, folder: str, root: str | None = None,
                       job_folder: str | None = None,
                       max_files_per_trigger: int | None = None) -> str:
    """Upsert the request stream into a table keyed by request_id; return the job folder.

    A batch keeps only request_ids absent from the table as it was before the
    batch, so neither a retry nor a replayed batch adds a second row.
    """
    if job_folder is None:
        _, job_folder = new_run_folder(spark, "request-upsert", root)
    table = f"{job_folder}/requests"
    fresh = stream_table(spark, folder, "lookup_pairs", max_files_per_trigger) \
        .dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = batches_before(spark, table, REQUEST_DDL, batch_id).select("request_id")
        new = RK.clean_requests(batch).join(known, "request_id", "left_anti")
        write_batch(new, table, batch_id)

    _run(fresh, handle, f"{job_folder}/_checkpoint")
    return job_folder


def requests_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The request table after the whole request stream, one row per request_id."""
    job = run_request_upsert(spark, folder)
    return read_batches(spark, f"{job}/requests", REQUEST_DDL).drop("batch_id")


# ---- hourly demand -------------------------------------------------------------


def run_demand_windows(spark: SparkSession, folder: str, lateness: str = "10 days",
                       root: str | None = None, job_folder: str | None = None,
                       max_files_per_trigger: int | None = None) -> str:
    """Hourly distinct requests per context by time of asking; return the job folder.

    The watermark trails the latest ``asked_at`` by ``lateness``: a request
    asked earlier than that is too late for its hour, which is then closed
    and its state dropped. Retries are dropped within the same watermark.
    Each batch writes the hours it changed; the latest value per hour and
    context is the current count.
    """
    if job_folder is None:
        _, job_folder = new_run_folder(spark, "demand-windows", root)
    table = f"{job_folder}/windows"
    pairs = stream_table(spark, folder, "lookup_pairs", max_files_per_trigger)
    fresh = (pairs.withWatermark("asked_at", lateness)
             .dropDuplicatesWithinWatermark(["request_id"])
             .select("request_id", "asked_at", C.trim_blank("w1").alias("w1"),
                     C.trim_blank("w2").alias("w2"))
             .where(F.col("w2").isNotNull()))
    counts = (fresh.groupBy(F.window("asked_at", "1 hour").alias("window"), "w1", "w2")
              .agg(F.count(F.lit(1)).alias("requests")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(F.col("window.start").alias("window_start"),
                                 F.col("window.end").alias("window_end"), "w1", "w2",
                                 F.col("requests").cast("bigint")), table, batch_id)

    _run(counts, handle, f"{job_folder}/_checkpoint", output_mode="update")
    return job_folder


def streaming_demand_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly request counts per context from the request stream."""
    job = run_demand_windows(spark, folder)
    table = read_batches(spark, f"{job}/windows", WINDOW_DDL)
    return latest_per_key(table, ["window_start", "w1", "w2"])


# ---- run monitor ---------------------------------------------------------------


def run_monitor(spark: SparkSession, folder: str, root: str | None = None,
                job_folder: str | None = None, max_files_per_trigger: int | None = None) -> str:
    """Keep each run's status current from the streamed run log; return the job folder.

    New log rows (deduplicated by the state store on run, stage and attempt)
    are appended to a log table; the status of every run the batch touched is
    recomputed from that run's whole log and written for the batch.
    """
    if job_folder is None:
        _, job_folder = new_run_folder(spark, "run-monitor", root)
    log_table = f"{job_folder}/log"
    status_table = f"{job_folder}/status"
    fresh = stream_table(spark, folder, "run_log", max_files_per_trigger).dropDuplicates(ATTEMPT)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, log_table, batch_id)
        touched = batch.select("run_id").distinct()
        log = (read_batches(spark, log_table, LOG_DDL).where(F.col("batch_id") <= batch_id)
               .drop("batch_id").join(touched, "run_id", "left_semi"))
        write_batch(run_status(log), status_table, batch_id)

    _run(fresh, handle, f"{job_folder}/_checkpoint")
    return job_folder


def streaming_run_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Every run's current status after the whole run log has streamed in."""
    job = run_monitor(spark, folder)
    return latest_per_key(read_batches(spark, f"{job}/status", STATUS_DDL), ["run_id"])
