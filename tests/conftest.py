"""Shared fixtures: one local Spark session and the test-table folders.

The folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import glob
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from heldout.plans.workspace import ensure_checkpoint_dir


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .appName("heldout-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="heldout-test-"))
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm_value(v):
    import datetime
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 12)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm_value(x) for x in r) for r in rows]
