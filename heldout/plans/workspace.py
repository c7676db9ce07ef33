"""Where jobs keep their stage tables, and how small tables are broadcast.

Jobs write their intermediate and final tables under a shared folder that
every executor can reach: the session's ``spark.checkpoint.dir`` (or the
checkpoint directory of its SparkContext). A written table cuts the lineage,
so a lost executor costs at most the stage that was running, and later steps
can read only the columns they need.

Broadcasting is never unconditional: :func:`broadcast_if_small` counts the
rows of an already materialised table and broadcasts it only under a limit
(``spark.heldout.broadcast.maxRows``, default 2,000,000); beyond it the join
falls back to a shuffle join, which adaptive execution can still split when
keys are skewed.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
_ROOT_CONF = "spark.heldout.work.dir"
_MAX_ROWS_CONF = "spark.heldout.broadcast.maxRows"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output.

    ``spark.heldout.work.dir`` wins when set; otherwise ``spark.checkpoint.dir``
    or the SparkContext's checkpoint directory. The folder must be reachable
    from every executor (HDFS, an object store or a shared mount); on a
    cluster a job refuses to start without one rather than write to one
    machine's disk. Only a local-mode session, whose tasks all run in this
    process, gets a private folder when none is set.
    """
    root = spark.conf.get(_ROOT_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and spark.sparkContext.master.startswith("local"):
        # A local-mode session runs every task in this one process, so a fresh
        # private folder is visible to all of them; it becomes the session's
        # checkpoint folder because none was set.
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="heldout-"))
    if not root:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir (or spark.heldout.work.dir)")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        try:
            current = spark.sparkContext.getCheckpointDir()
        except Exception:
            current = None
    if not current:
        spark.sparkContext.setCheckpointDir(fallback)
        current = spark.sparkContext.getCheckpointDir() or fallback
    return current


def new_run_folder(spark: SparkSession, job: str, root: str | None = None) -> tuple[int, str]:
    """A fresh run folder ``<root>/<job>/<start epoch ms>``; returns (run id, path).

    The run id is the start time in epoch milliseconds; it is moved forward a
    millisecond at a time if another run already took it.
    """
    base = f"{(root or shared_root(spark)).rstrip('/')}/{job}"
    run_id = int(time.time() * 1000)
    while _exists(spark, f"{base}/{run_id}"):
        run_id += 1
    path = f"{base}/{run_id}"
    _touch_dir(spark, path)
    return run_id, path


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A unique folder under the shared root for one materialised table."""
    return f"{shared_root(spark)}/heldout-tmp/{label}-{uuid.uuid4().hex[:12]}"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def _touch_dir(spark: SparkSession, path: str) -> None:
    fs, p = _jvm_fs(spark, path)
    fs.mkdirs(p)


def path_exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file (a commit marker) through the Hadoop file system."""
    fs, p = _jvm_fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not _exists(spark, path):
        return None
    fs, p = _jvm_fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    if not _exists(spark, path):
        return []
    fs, p = _jvm_fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path`` (empty when it does not exist)."""
    if not _exists(spark, path):
        return []
    fs, p = _jvm_fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def file_stamps(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and time of writing of every file directly in ``path``, in order."""
    fs, p = _jvm_fs(spark, path)
    return sorted((s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p) if s.isFile())


def folder_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files under ``path``."""
    fs, p = _jvm_fs(spark, path)
    return fs.getContentSummary(p).getLength()


def materialize(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a reader over it."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def max_broadcast_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(_MAX_ROWS_CONF, str(DEFAULT_MAX_BROADCAST_ROWS)))


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    Counting runs the plan of ``df``, so call it on small tables or on tables
    that were written out (a Parquet row count is read from file footers).
    """
    limit = max_broadcast_rows(df.sparkSession) if max_rows is None else max_rows
    return F.broadcast(df) if df.count() <= limit else df
