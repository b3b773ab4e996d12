"""The training table: headerless ``cpu,disk,net`` rows, read strictly and written as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricwatch import METRICS
from metricwatch.functions.metrics import is_finite
from metricwatch.functions.text import plain_decimal


def require_finite(df: DataFrame, cols: Sequence[str] = METRICS) -> DataFrame:
    """Fail the job on the first row whose feature is NULL, NaN or infinite; otherwise pass rows through.

    The check is a filter condition, so it cannot be pruned away and costs no
    extra pass.
    """
    ok = None
    for c in cols:
        ok = is_finite(F.col(c)) if ok is None else ok & is_finite(F.col(c))
    message = F.concat(F.lit("non-numeric training field in row "), F.to_json(F.struct(*[F.col(c) for c in cols])))
    return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))


def scan_feature_table(df: DataFrame, cols: Sequence[str] = METRICS) -> DataFrame:
    """Training rows, strictly: any missing or non-numeric feature fails the job."""
    return require_finite(df, cols)


def read_feature_csv(spark: SparkSession, path: str, cols: Sequence[str] = METRICS) -> DataFrame:
    """Read a headerless numeric CSV of the given width, failing on any bad or missing token.

    ``FAILFAST`` rejects malformed numbers and short rows; empty fields pass
    it as NULL, so ``require_finite`` catches those.
    """
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in cols])
    df = spark.read.schema(schema).option("mode", "FAILFAST").option("header", "false").csv(path)
    return require_finite(df, cols)


def training_lines(df: DataFrame, cols: Sequence[str] = METRICS) -> DataFrame:
    """``cpu,disk,net`` text lines, each value in plain decimal with the fewest round-trip digits."""
    return df.select(F.concat_ws(",", *[F.coalesce(plain_decimal(F.col(c)), F.lit("")) for c in cols]).alias("line"))


def write_training_set(df: DataFrame, path: str, cols: Sequence[str] = METRICS) -> None:
    """Write the table as headerless text lines, replacing any earlier output at ``path``."""
    training_lines(df, cols).write.mode("overwrite").text(path)


def write_text_rows(df: DataFrame, path: str, cols: Sequence[str] = METRICS) -> None:
    """Write rows whose values are already text as ``a,b,c`` lines, replacing ``path``; NULL renders empty."""
    df.select(F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in cols]).alias("line")) \
        .write.mode("overwrite").text(path)
