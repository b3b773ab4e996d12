"""Intermediate tables in the cluster's shared folder, so that a lost executor costs no finished work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricwatch.session import fresh_dir


class Scratch:
    """Writes tables into folders of its own and can delete those, and only those, again."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.purpose = purpose
        self.paths: list[str] = []

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it read back, with its lineage cut."""
        path = fresh_dir(self.spark, self.purpose)
        df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_all_but_last(self) -> None:
        """Delete the tables that the newest one replaces."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        while len(self.paths) > 1:
            path = jvm.org.apache.hadoop.fs.Path(self.paths.pop(0))
            path.getFileSystem(conf).delete(path, True)
