"""Tables that a job writes to the shared folder and removes when it no longer needs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heldout.plans.workspace import scratch_folder


class Scratch:
    """Intermediate tables of one run; writing one cuts its lineage, so a lost executor costs one step."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        path = scratch_folder(self.spark, label)
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = (table, path)
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that ``keep`` wrote; nothing may read them afterwards."""
        for table in tables:
            _, path = self._paths.pop(id(table), (None, None))
            if path:
                target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
