"""Feed folders: where metric files land, read as streams, and writers that produce them.

Layout of a feed root: ``<root>/host=<host>/feed=<folder>/<file>``.  Each file
holds one host's lines of one metric; ``host`` and ``feed`` come from the path
(partition discovery), the file name and its modification time (the arrival
time) from the file metadata.  The untimed feed holds ``type,value`` lines, the
timed feed ``type,timestamp,value`` CSV lines read with a fixed schema.

A feed of very many small files can be landed as bundles instead: Parquet files
that each hold the lines of many feed files (``BUNDLE``).  Opening a file takes
far longer than reading a dozen lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricwatch.schemas import TIMED_LINE

_PARTS = [T.StructField("host", T.StringType()), T.StructField("feed", T.StringType())]

#: Columns of a bundle.  The lines of one feed file follow one another, in order, within one bundle.
BUNDLE = T.StructType([*_PARTS, T.StructField("file_name", T.StringType()), T.StructField("arrived_at", T.TimestampType()),
                       T.StructField("line", T.StringType())])


#: Files that are older than the newest one by more than this are not read; a running query remembers younger ones.
#: Pass another ``maxFileAge`` in ``options`` to read older files, or to remember fewer.
MAX_FILE_AGE = "3650d"


def _stream(spark: SparkSession, max_files_per_trigger: int | None, options: dict | None):
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader


def stream_text_lines(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                      options: dict | None = None, bundled: bool = False) -> DataFrame:
    """Untimed feed: every line of every newly landed file, in arrival order.

    Columns ``host, feed, file_name, arrived_at, file_path, file_block_start,
    line``.  Line positions are numbered per micro-batch by ``number_lines``
    (a streaming plan cannot number rows itself).

    With ``bundled``, the files under ``root`` are bundles, and the columns
    describe the feed files in them.
    """
    if bundled:
        lines = _stream(spark, max_files_per_trigger, options).schema(BUNDLE).parquet(root)
        return lines.select("host", "feed", "file_name", "arrived_at", F.concat_ws("/", "host", "feed", "file_name").alias("file_path"),
                            F.col("_metadata.file_block_start").alias("file_block_start"), "line")
    schema = T.StructType([T.StructField("value", T.StringType()), *_PARTS])
    df = _stream(spark, max_files_per_trigger, options).schema(schema).text(root)
    return df.select("host", "feed", F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("arrived_at"),
                     F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_block_start").alias("file_block_start"),
                     F.col("value").alias("line"))


def number_lines(batch: DataFrame) -> DataFrame:
    """Add each line's zero-based ``line_no`` within its file to one micro-batch of ``stream_text_lines``.

    A landed file is read whole within one micro-batch, split by split, and
    ``monotonically_increasing_id`` taken directly on the batch's scan counts
    lines consecutively within a task, so a line's position is its id minus
    its split's first id plus the lines of earlier splits.  The
    per-split aggregate and the lines read the same splits in the same order,
    so they see the same ids.
    """
    if "scan_id" not in batch.columns:
        batch = batch.withColumn("scan_id", F.monotonically_increasing_id())
    splits = batch.groupBy("file_path", "file_block_start").agg(F.min("scan_id").alias("__first"),
                                                                F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("file_path").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    out = batch.join(splits.drop("__n"), ["file_path", "file_block_start"])
    return out.withColumn("line_no", (F.col("scan_id") - F.col("__first") + F.col("__offset")).cast("int")) \
        .drop("__first", "__offset", "scan_id", "file_block_start")


def stream_metric_csv(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                      options: dict | None = None) -> DataFrame:
    """Timed feed with the fixed schema ``type, timestamp, value`` (no inference, bad fields NULL).

    Times in the files are UTC wall clock, whatever the session zone.

    Columns ``host, type, ts, value, feed, file_name, arrived_at``.
    """
    schema = T.StructType([*TIMED_LINE.fields, *_PARTS])
    df = (_stream(spark, max_files_per_trigger, options).schema(schema)
          .option("mode", "PERMISSIVE").option("header", "false")
          .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").option("timeZone", "UTC").csv(root))
    return df.select("host", "type", F.col("timestamp").alias("ts"), "value", "feed",
                     F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("arrived_at"))


def stream_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Any landed files of a fixed schema as a stream, oldest first."""
    return _stream(spark, max_files_per_trigger, options).schema(schema).format(fmt).load(path)


def union_sources(*frames: DataFrame) -> DataFrame:
    """UNION ALL of several sources (batch or streaming); duplicates are kept."""
    if not frames:
        raise ValueError("union_sources needs at least one source")
    return reduce(lambda a, b: a.unionByName(b), frames)


def write_feed_folders(lines: DataFrame, root: str, folder_cols: Sequence[str] = ("host", "feed"),
                       order_col: str | None = "pos", mode: str = "errorifexists") -> None:
    """Write ``line`` text into one folder per value of ``folder_cols`` (``host=../feed=..``).

    With ``order_col``, each task writes whole folders and lines keep their
    order within a file.  Without, a folder with many lines is spread over
    several tasks and files.  The folder column must
    not be called ``type``: a reader of the root would take it for a field.
    """
    if "type" in folder_cols:
        raise ValueError("name the folder column 'feed', not 'type'")
    if order_col:
        ordered = lines.repartition(*folder_cols).sortWithinPartitions(*folder_cols, order_col)
    else:
        ordered = lines.hint("rebalance", *folder_cols)
    ordered.select(*folder_cols, "line").write.mode(mode).partitionBy(*folder_cols).text(root)


def read_feed_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read written feed folders back: ``line`` plus the folder columns from the path."""
    return spark.read.text(root).withColumnRenamed("value", "line")
