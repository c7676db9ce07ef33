"""Declared schemas of the input tables and a reader that applies them.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``. The
schema is declared, never inferred, so a producer that changes a type fails
here instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


NGRAM_LINES = _schema(("shard", StringType()), ("line_key", LongType()), ("value", StringType()))

NGRAM_COUNTS = _schema(("ngram", StringType()), ("year", IntegerType()),
                       ("match_count", LongType()), ("page_count", LongType()),
                       ("volume_count", LongType()), ("corpus", StringType()))

STAGE_LINES = _schema(("run_id", LongType()), ("stage", StringType()), ("attempt", IntegerType()),
                      ("part_file", StringType()), ("line_no", LongType()), ("line", StringType()))

RUN_LOG = _schema(("run_id", LongType()), ("stage", StringType()), ("attempt", IntegerType()),
                  ("status", StringType()), ("started_at", TimestampType()),
                  ("ended_at", TimestampType()))

LOOKUP_PAIRS = _schema(("request_id", LongType()), ("w1", StringType()), ("w2", StringType()),
                       ("k", IntegerType()), ("asked_at", TimestampType()),
                       ("received_at", TimestampType()))

# The typed form of the raw lines, written once so later jobs skip parsing.
TYPED_LINES = _schema(("shard", StringType()), ("line_key", LongType()), ("ngram", StringType()),
                      ("year", IntegerType()), ("match_count", LongType()),
                      ("page_count", LongType()), ("volume_count", LongType()),
                      ("n_fields", IntegerType()), ("well_formed", BooleanType()))

STOP_LISTS = _schema(("list_name", StringType()), ("word", StringType()))

DOCUMENTS = _schema(("doc_id", LongType()), ("text", StringType()), ("lang", StringType()),
                    ("source", StringType()), ("n_chars", LongType()))

SCHEMAS: dict[str, StructType] = {
    "ngram_lines": NGRAM_LINES,
    "ngram_counts": NGRAM_COUNTS,
    "stage_lines": STAGE_LINES,
    "run_log": RUN_LOG,
    "lookup_pairs": LOOKUP_PAIRS,
    "stop_lists": STOP_LISTS,
    "documents": DOCUMENTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               min_partitions: int | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` under its declared schema.

    With ``min_partitions``, a table stored in fewer splits than that (one
    large row group, say) is spread round-robin first, so the row-level work
    after the scan uses every core; a table of many files is left as it is.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream under its declared schema.

    A table stored as a folder of Parquet files is streamed file by file as
    files arrive in it. A table stored as one file is streamed from its
    parent folder, filtered to that file name, since a file stream watches
    folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())
