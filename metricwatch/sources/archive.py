"""Reading a metric archive from raw files.

The archive is a folder of host folders holding metric CSV files.  Lines are
read with Spark's text source, and each line's zero-based position in its
file is rebuilt without sorting: ``monotonically_increasing_id`` is taken on
the scan, where it counts lines consecutively within each task; the first id
and the line count of every file split are aggregated (one small row per
split) and the split's offset is the sum of the counts of the earlier splits
of the same file.  Only that per-split table is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _root_path(spark: SparkSession, path: str) -> str:
    """The path component of ``path`` once qualified, without scheme or authority."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toUri().getPath()).rstrip("/")


def _relative(spark: SparkSession, col: str, root: str):
    """``col`` (a file URI) relative to ``root``, whatever form the scheme and authority take."""
    prefix = _root_path(spark, root) + "/"
    path = F.regexp_extract(F.col(col), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://[^/]*)?(/.*)$", 1)
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 20)).otherwise(F.col(col))


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root``: ``(file_path, line_no, line)``.

    ``file_path`` is relative to ``root``.  Empty lines are kept; Spark's
    listing skips names starting with ``_`` or ``.``.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(root)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("__path"),
                   F.col("_metadata.file_block_start").alias("__block"))
           .withColumn("__id", F.monotonically_increasing_id()))
    splits = raw.groupBy("__path", "__block").agg(F.min("__id").alias("__first"),
                                                  F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    lines = raw.join(splits.select("__path", "__block", "__first", "__offset"), ["__path", "__block"])
    return lines.select(_relative(spark, "__path", root).alias("file_path"),
                        (F.col("__id") - F.col("__first") + F.col("__offset")).cast("int").alias("line_no"),
                        "line")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of every file under ``root``: ``(file_path, size_bytes, modified_at)``; contents are not read.

    Listed through the Hadoop file system, as Spark lists its own inputs, so
    zero-byte and ``_``-prefixed files appear too (a scan would skip them).
    One small row per file.
    """
    import datetime as dt

    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = _root_path(spark, root) + "/"
    rows = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        path = str(status.getPath().toUri().getPath())
        rel = path[len(prefix):] if path.startswith(prefix) else path
        stamp = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)
        rows.append((rel, int(status.getLen()), stamp))
    return spark.createDataFrame(rows, "file_path string, size_bytes bigint, modified_at timestamp")
