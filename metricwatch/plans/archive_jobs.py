"""Jobs over the metric archive: scanning, tagging, series alignment, sampling and feed export.

Inputs are the archive listing ``archive_files`` and its lines
``archive_lines`` in a data folder.  For an archive of raw files use
``sources.archive.read_text_lines`` and ``list_files`` to build the same two
frames.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.operators import records, series
from metricwatch.plans.expected_sql import series_sql
from metricwatch.session import fresh_dir
from metricwatch.sources.feeds import read_feed_folders, write_feed_folders
from metricwatch.sources.tables import read_table
from metricwatch.sources.training import write_text_rows

LOG = logging.getLogger("metricwatch")

SAMPLE_SIZE = 5000
SAMPLE_SEED = 42


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_lines")


def scan_metric_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive CSV rows with each file's header line dropped: ``(file_path, line_no, raw_value)``."""
    return series.scan_metric_archive(_lines(spark, data_dir))


def classify_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned rows tagged with the metrics their file name names (``network`` becomes ``net``)."""
    tagged = records.classify_by_path(series.scan_metric_archive(_lines(spark, data_dir)), "name")
    return tagged.select("file_path", "line_no", "type", "raw_value")


def classify_by_full_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned rows tagged by testing the whole path, folder names included."""
    tagged = records.classify_by_path(series.scan_metric_archive(_lines(spark, data_dir)), "path")
    return tagged.select("file_path", "line_no", "type", "raw_value")


def extract_value_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second comma field of every archive line, headers included: ``(line_id, raw_value)``."""
    return records.extract_value_field(_lines(spark, data_dir)).select("line_id", "raw_value")


def scan_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every host's cpu, disk and net series in line order, first line included."""
    return series.scan_series(_lines(spark, data_dir))


def series_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's series lengths and the longest one."""
    return series.series_lengths(series.scan_series(_lines(spark, data_dir)))


def align_and_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host series aligned by position, ended series padded with the text '0'."""
    return series.align_and_pad(series.scan_series(_lines(spark, data_dir)), "0")


def align_and_pad_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host series aligned by position, ended series left NULL."""
    return series.align_and_pad(series.scan_series(_lines(spark, data_dir)), None)


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions that all three of a host's series reach."""
    return series.zip_by_position(series.scan_series(_lines(spark, data_dir)))


def to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded aligned series unpivoted to one row per host, position and metric."""
    aligned = series.align_and_pad(series.scan_series(_lines(spark, data_dir)), "0")
    return series.to_long(aligned)


def format_metric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded series rendered as untimed feed lines ``type,value``."""
    long = to_long(spark, data_dir)
    return records.format_metric_lines(long).select("host", "pos", "type", "line")


def profile_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files overall and per metric, and records per metric."""
    return series.profile_archive(read_table(spark, data_dir, "archive_files"), _lines(spark, data_dir))


def sample_exact(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly n archive records per metric, uniform without replacement, repeatable for the seed."""
    cands = series.archive_candidates(_lines(spark, data_dir))
    return series.sample_exact(cands, n, seed).select("type", "pos", "file_path", "line_no", "raw_value")


def build_training_set(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED,
                       out_path: str | None = None, report: dict | None = None) -> DataFrame:
    """Archive to training table: n independent draws per metric paired by draw number.

    Writes headerless ``cpu,disk,net`` lines to ``out_path`` (a fresh folder
    under the shared folder by default), replacing earlier output, and
    records the archive profile in ``report``.  Fails when a metric has
    fewer than n values.
    """
    lines = _lines(spark, data_dir)
    profile = [r.asDict() for r in
               series.profile_archive(read_table(spark, data_dir, "archive_files"), lines).collect()]
    LOG.info("archive profile: %s", profile)
    if report is not None:
        report["profile"] = profile
    sample = series.sample_exact(series.archive_candidates(lines), n, seed)
    rows = series.training_rows(sample).select("pos", "cpu", "disk", "net")
    # Land the draws once as a table in the shared folder; the text file and the
    # returned rows are both read from it, so the sample is computed once.
    landed = fresh_dir(spark, "training-draws")
    rows.write.parquet(landed)
    drawn = spark.read.parquet(landed)
    path = out_path or fresh_dir(spark, "training-set")
    write_text_rows(drawn.orderBy("pos"), path)
    if report is not None:
        report["path"] = path
    return drawn


def export_metric_feeds(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Padded host series as untimed feed lines, written to one folder per host and metric.

    The folders (``host=<h>/feed=<metric>``) feed the per-batch monitor.
    Returns the exported rows ``(host, feed, pos, line)``.
    """
    long = to_long(spark, data_dir)
    rows = records.format_metric_lines(long).select("host", F.col("type").alias("feed"), "pos", "line")
    write_feed_folders(rows, out_root or fresh_dir(spark, "metric-feeds"))
    return rows


def write_metric_feeds(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Route rendered feed lines to one folder per host and metric, then read the folders back as ``(feed, line)``.

    The per-batch monitor reads the folders as they are.
    """
    root = out_root or fresh_dir(spark, "metric-feeds")
    rows = format_metric_lines(spark, data_dir).select(F.col("type").alias("feed"), "pos", "line", "host")
    write_feed_folders(rows, root, order_col=None)
    return read_feed_folders(spark, root).select("feed", "line")


# --- expected results in SQL (DuckDB) ----------------------------------------------

_CSV_VALUE = r"""
  CASE WHEN len(string_split(line, ',')) < 2 THEN NULL
       ELSE nullif(regexp_replace(regexp_replace(string_split(line, ',')[2], '^[ \t]+|[ \t]+$', '', 'g'),
                                  '^"(.*)"$', '\1'), '') END"""

SCAN_METRIC_ARCHIVE_SQL = f"""
SELECT file_path, line_no, {_CSV_VALUE} AS raw_value
FROM archive_lines
WHERE len(string_split(file_path, '/')) = 2 AND split_part(file_path, '/', 2) LIKE '%.csv'
  AND NOT starts_with(split_part(file_path, '/', 2), '_') AND NOT starts_with(split_part(file_path, '/', 2), '.')
  AND line_no > 0 AND line <> ''"""

_TAGS = """
  list_filter([CASE WHEN contains({t}, 'cpu') THEN 'cpu' END, CASE WHEN contains({t}, 'disk') THEN 'disk' END,
               CASE WHEN contains({t}, 'network') THEN 'net' END], lambda x: x IS NOT NULL)"""

CLASSIFY_BY_PATH_SQL = f"""
SELECT file_path, line_no, unnest({_TAGS.format(t="split_part(file_path, '/', -1)")}) AS type, raw_value
FROM ({SCAN_METRIC_ARCHIVE_SQL})"""

CLASSIFY_BY_FULL_PATH_SQL = f"""
SELECT file_path, line_no, unnest({_TAGS.format(t="file_path")}) AS type, raw_value
FROM ({SCAN_METRIC_ARCHIVE_SQL})"""

EXTRACT_VALUE_FIELD_SQL = r"""
SELECT line_id, CASE WHEN len(string_split(line, ',')) >= 2
                     THEN regexp_replace(string_split(line, ',')[2], '^[ \t]+|[ \t]+$', '', 'g') END AS raw_value
FROM archive_lines"""

SCAN_SERIES_SQL = series_sql()

SERIES_LENGTHS_SQL = f"""
SELECT host, type, count(*) AS n, max(count(*)) OVER (PARTITION BY host) AS max_n
FROM ({SCAN_SERIES_SQL}) GROUP BY host, type"""


def _aligned_sql(fill: str, only_full: bool = False) -> str:
    cols = ", ".join(
        f"CASE WHEN bool_or(type = '{m}') THEN max(raw_value) FILTER (type = '{m}') ELSE {fill} END AS {m}"
        for m in ("cpu", "disk", "net"))
    having = "HAVING bool_or(type = 'cpu') AND bool_or(type = 'disk') AND bool_or(type = 'net')" if only_full else ""
    return f"SELECT host, pos, {cols} FROM ({SCAN_SERIES_SQL}) GROUP BY host, pos {having}"


ALIGN_AND_PAD_SQL = _aligned_sql("'0'")
ALIGN_AND_PAD_NULLS_SQL = _aligned_sql("NULL")
ZIP_BY_POSITION_SQL = _aligned_sql("NULL", only_full=True)

TO_LONG_SQL = f"""
SELECT host, pos, type, value FROM ({ALIGN_AND_PAD_SQL})
UNPIVOT INCLUDE NULLS (value FOR type IN (cpu, disk, net))"""

FORMAT_METRIC_LINES_SQL = f"SELECT host, pos, type, type || ',' || coalesce(value, '') AS line FROM ({TO_LONG_SQL})"

PROFILE_ARCHIVE_SQL = f"""
WITH files AS (
  SELECT file_path, {_TAGS.format(t="split_part(file_path, '/', -1)")} AS tags FROM archive_files
  WHERE len(string_split(file_path, '/')) = 2 AND split_part(file_path, '/', 2) LIKE '%.csv'
    AND NOT starts_with(split_part(file_path, '/', 2), '_') AND NOT starts_with(split_part(file_path, '/', 2), '.')),
recs AS (SELECT type, count(*) AS n FROM ({CLASSIFY_BY_PATH_SQL}) GROUP BY type),
m(type) AS (VALUES ('cpu'), ('disk'), ('net'))
SELECT m.type, (SELECT count(*) FROM files WHERE list_contains(tags, m.type)) AS n_files,
       coalesce((SELECT n FROM recs WHERE recs.type = m.type), 0) AS n_records,
       (SELECT count(*) FROM files) AS total_files
FROM m"""

EXPORT_METRIC_FEEDS_SQL = f"SELECT host, type AS feed, pos, line FROM ({FORMAT_METRIC_LINES_SQL})"

WRITE_METRIC_FEEDS_SQL = f"SELECT type AS feed, line FROM ({FORMAT_METRIC_LINES_SQL})"
