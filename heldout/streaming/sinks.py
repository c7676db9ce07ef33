"""Exactly-once batch tables for ``foreachBatch`` sinks.

A micro-batch writes each of its outputs to ``<table>/batch_id=<n>``. A
replayed batch (after a restart, Spark runs the last uncommitted batch
again with the same id and the same rows) finds the folder already
committed (``_SUCCESS`` present) and skips it, so nothing is counted twice
and nothing committed is ever rewritten. Readers take the union of all
batch folders; the batch id is a column for tables that keep the latest
value per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.plans.workspace import path_exists


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def prefer_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider.

    The deduplicating streams remember every line key or request id they have
    seen; RocksDB keeps that state on local disk with checkpointed changes
    instead of on the JVM heap, so it can grow past executor memory.
    """
    if spark.conf.get(_PROVIDER_CONF, None) is None:
        spark.conf.set(_PROVIDER_CONF, ROCKSDB_PROVIDER)


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def is_committed(spark: SparkSession, table: str, batch_id: int) -> bool:
    return path_exists(spark, f"{batch_path(table, batch_id)}/_SUCCESS")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one batch's rows once; a replay of a committed batch is a no-op.

    An uncommitted folder can only hold leftovers of this same batch's failed
    write, which the overwrite replaces.
    """
    if not is_committed(df.sparkSession, table, batch_id):
        df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema_ddl: str) -> DataFrame:
    """All committed batches of ``table`` (with ``batch_id``), empty when none exist."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], f"{schema_ddl}, batch_id int")
    return spark.read.option("basePath", table).parquet(table)


def batches_before(spark: SparkSession, table: str, schema_ddl: str, batch_id: int) -> DataFrame:
    """Committed batches with a smaller id: the table as it was before ``batch_id``."""
    return read_batches(spark, table, schema_ddl).where(F.col("batch_id") < batch_id)
