"""Binary key/value 3-gram count files (Hadoop SequenceFiles) as a table of text lines.

The published corpus ships as SequenceFiles whose key is a record number and
whose value is one count line ``ngram TAB year TAB match_count TAB
page_count TAB volume_count``. The key is kept as ``line_key``; the value is
the line. Any Hadoop file system URI works (``hdfs://``, ``s3a://``, local
paths) given its connector on the classpath; compressed files need their
codec there too.

Reading a SequenceFile goes through the RDD API, which hands each record to a
Python worker, so convert a large corpus to Parquet once
(:func:`heldout.operators.records.ngram_lines_to_records` or a plain
``write.parquet``) and run the jobs on that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FORMAT = "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat"
_WRITABLE = "org.apache.hadoop.io.Writable"


def _line(record: tuple[object, object]) -> tuple[int, str]:
    key = int(record[0])
    if not -(2**63) <= key < 2**63:
        raise ValueError(f"record key {key} doesn't fit 64 bits")
    return key, str(record[1])


def read_ngram_sequencefile(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the SequenceFiles at ``path`` (a file, folder or glob), as shard, line_key, value.

    Record keys start again in every file, so each file is a shard of its own,
    named by its URI. All files, those in sub-folders too, are planned as one
    scan; names that begin with ``_`` or ``.`` are left out.
    """
    records = spark.sparkContext.newAPIHadoopFile(
        path, _FORMAT, _WRITABLE, _WRITABLE, conf={"mapreduce.input.fileinputformat.input.dir.recursive": "true"})
    # The types are certain here, so Spark needn't verify them again for every record.
    lines = spark.createDataFrame(records.map(_line), "line_key bigint, value string", verifySchema=False)
    return lines.select(F.input_file_name().alias("shard"), "line_key", "value")


def with_shard(lines: DataFrame, shard: str) -> DataFrame:
    """Name the one shard that a set of lines came from, where several files hold its parts."""
    return lines.select(F.lit(shard).alias("shard"), "line_key", "value")
