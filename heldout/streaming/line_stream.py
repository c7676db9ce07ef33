"""Fold counts, quarantine, N and the class table, kept current while raw lines stream in.

The raw-line table is read as a file stream. ``dropDuplicates`` on
``(shard, line_key)`` keeps every seen line key in the state store, so a
line re-delivered in any later batch is dropped there; the stream's
checkpoint makes a restart resume exactly after the last committed batch.

Each micro-batch writes, through :mod:`heldout.streaming.sinks`, three
tables keyed by batch id:

* ``deltas``: per trigram, the r0, r1 and record count the batch adds;
* ``quarantine``: the batch's kept lines with an unreadable count;
* ``class_deltas``: per class r, the change of nr and tr. A trigram whose
  counts move from (a0, a1) to (b0, b1) withdraws -1 and the other fold's
  count from classes a0 and a1 and adds them to b0 and b1, so the class
  table stays exact as trigrams move between classes.

The current fold counts are the sums of ``deltas``; N is their total; the
class table is the sums of ``class_deltas`` over the classes that still
hold a trigram.

Every ``compact_every`` batches the counts so far are written as a snapshot
(``snapshots/upto=<batch>``). A batch finds the earlier counts of the
trigrams it touches in the latest snapshot plus the few deltas after it, so
its cost is bounded by the size of the counts table, not by the length of
the stream's history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.operators import estimate as E
from heldout.operators import records as R
from heldout.plans.workspace import list_dirs, new_run_folder, path_exists
from heldout.sources.tables import stream_table
from heldout.streaming.sinks import prefer_disk_state, read_batches, write_batch

KEY = R.KEY
DELTA_DDL = "w1 string, w2 string, w3 string, r0 bigint, r1 bigint, records bigint"
CLASS_DDL = "r bigint, nr bigint, tr bigint"
QUARANTINE_DDL = "shard string, line_key bigint, value string, reason string"


@dataclass
class LineStreamTables:
    """The folder of one line-stream job and readers of its current state."""

    spark: SparkSession
    folder: str

    @property
    def deltas(self) -> str:
        return f"{self.folder}/deltas"

    @property
    def class_deltas(self) -> str:
        return f"{self.folder}/class_deltas"

    @property
    def quarantine_path(self) -> str:
        return f"{self.folder}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/_checkpoint"

    @property
    def snapshots(self) -> str:
        return f"{self.folder}/snapshots"

    def latest_snapshot(self, before: int | None = None) -> int | None:
        """The highest committed snapshot batch below ``before`` (any, if None)."""
        done = []
        for name in list_dirs(self.spark, self.snapshots):
            if name.startswith("upto=") and path_exists(
                    self.spark, f"{self.snapshots}/{name}/_SUCCESS"):
                upto = int(name[len("upto="):])
                if before is None or upto < before:
                    done.append(upto)
        return max(done) if done else None

    def _parts_before(self, batch_id: int | None = None) -> DataFrame:
        """The latest snapshot and the deltas after it, below ``batch_id`` (all, if None)."""
        snap = self.latest_snapshot(batch_id)
        d = read_batches(self.spark, self.deltas, DELTA_DDL)
        if batch_id is not None:
            d = d.where(F.col("batch_id") < batch_id)
        if snap is None:
            return d.drop("batch_id")
        return (self.spark.read.parquet(f"{self.snapshots}/upto={snap}")
                .unionByName(d.where(F.col("batch_id") > snap).drop("batch_id")))

    def counts_before(self, batch_id: int | None = None, touched: DataFrame | None = None) -> DataFrame:
        """Per trigram r0, r1 and records of all batches below ``batch_id`` (all, if None).

        With ``touched`` (w1, w2, w3), only those trigrams are grouped.
        """
        parts = self._parts_before(batch_id)
        if touched is not None:
            parts = parts.join(touched, KEY, "left_semi")
        return parts.groupBy(*KEY).agg(F.sum("r0").cast("bigint").alias("r0"),
                                       F.sum("r1").cast("bigint").alias("r1"),
                                       F.sum("records").cast("bigint").alias("records"))

    def fold_counts(self) -> DataFrame:
        return self.counts_before().where(F.col("records") > 0).select(*KEY, "r0", "r1")

    def corpus_total(self) -> DataFrame:
        return E.corpus_total(self._parts_before())

    def class_table(self) -> DataFrame:
        d = read_batches(self.spark, self.class_deltas, CLASS_DDL)
        g = d.groupBy("r").agg(F.sum("nr").cast("bigint").alias("nr"),
                               F.sum("tr").cast("bigint").alias("tr"))
        return g.where(F.col("nr") != 0)

    def quarantine(self) -> DataFrame:
        return read_batches(self.spark, self.quarantine_path, QUARANTINE_DDL).drop("batch_id")


def _class_rows(counts: DataFrame, sign: int) -> DataFrame:
    """Both folds' class contributions of each trigram, times ``sign``: r, nr, tr."""
    rows = F.array(F.struct(F.col("r0").alias("r"), F.col("r1").alias("other")),
                   F.struct(F.col("r1").alias("r"), F.col("r0").alias("other")))
    return counts.select(F.inline(rows)).select(
        "r", F.lit(sign).cast("bigint").alias("nr"), (F.col("other") * sign).cast("bigint").alias("tr"))


def process_line_batch(batch: DataFrame, batch_id: int, tables: LineStreamTables,
                       seed: int | str = 42, compact_every: int = 10) -> None:
    """Apply one micro-batch of new (already deduplicated) lines to the three tables."""
    spark = batch.sparkSession
    kept = R.kept_lines(batch, dedup=False).persist()
    try:
        write_batch(R.line_quarantine(kept), tables.quarantine_path, batch_id)
        records = E.assign_fold(R.line_records(kept), seed)
        delta = records.groupBy(*KEY).agg(
            F.sum(F.when(F.col("fold") == 0, F.col("occurrences")).otherwise(0)).cast("bigint").alias("r0"),
            F.sum(F.when(F.col("fold") == 1, F.col("occurrences")).otherwise(0)).cast("bigint").alias("r1"),
            F.count(F.lit(1)).alias("records"))
        # Counts of the touched trigrams before this batch.
        before = tables.counts_before(batch_id, delta.select(*KEY)).where(F.col("records") > 0)
        after = (delta.unionByName(before).groupBy(*KEY)
                 .agg(F.sum("r0").alias("r0"), F.sum("r1").alias("r1")))
        class_delta = (_class_rows(before, -1).unionByName(_class_rows(after, 1))
                       .groupBy("r").agg(F.sum("nr").cast("bigint").alias("nr"),
                                         F.sum("tr").cast("bigint").alias("tr")))
        write_batch(class_delta, tables.class_deltas, batch_id)
        write_batch(delta, tables.deltas, batch_id)
        snapshot = f"{tables.snapshots}/upto={batch_id}"
        if (batch_id + 1) % compact_every == 0 and not path_exists(spark, f"{snapshot}/_SUCCESS"):
            tables.counts_before(batch_id + 1).write.mode("overwrite").parquet(snapshot)
    finally:
        kept.unpersist()


def run_line_stream(spark: SparkSession, folder: str, root: str | None = None,
                    tables: LineStreamTables | None = None,
                    max_files_per_trigger: int | None = None,
                    compact_every: int = 10) -> LineStreamTables:
    """Stream ``ngram_lines`` of ``folder`` through the tables until no new file is left.

    Passing the ``tables`` of an earlier run continues it from its checkpoint.
    The class deltas are written before the count deltas, so a batch that
    stops half way is replayed from the counts before it.
    """
    if tables is None:
        _, job_folder = new_run_folder(spark, "line-stream", root)
        tables = LineStreamTables(spark, job_folder)
    prefer_disk_state(spark)
    lines = stream_table(spark, folder, "ngram_lines", max_files_per_trigger)
    # Only kept lines enter the state; copies of a line are equal, so the order of the two steps is free.
    kept = R.with_line_fields(lines).where(R.kept_ngram()).select(*lines.columns)
    fresh = kept.dropDuplicates(["shard", "line_key"])
    query = (fresh.writeStream
             .foreachBatch(lambda df, bid: process_line_batch(df, bid, tables,
                                                              compact_every=compact_every))
             .option("checkpointLocation", tables.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return tables


def streaming_fold_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fold counts of every kept trigram after the whole line stream has arrived."""
    return run_line_stream(spark, folder).fold_counts()


def streaming_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines with an unreadable count, each quarantined once as the stream arrives."""
    return run_line_stream(spark, folder).quarantine()


def streaming_corpus_total(spark: SparkSession, folder: str) -> DataFrame:
    """The running corpus size N after the whole line stream has arrived."""
    return run_line_stream(spark, folder).corpus_total()


def streaming_class_table(spark: SparkSession, folder: str) -> DataFrame:
    """The combined class table, maintained batch by batch with withdrawals."""
    return run_line_stream(spark, folder).class_table()
