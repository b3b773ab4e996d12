"""Named Parquet tables in a data folder: ``<dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder; the scan prunes columns and pushes filters down."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
