"""Archive and series operators: scanning, alignment by position, exact sampling, profiling.

The archive is a set of per-host folders of metric CSV files.  Here it is a
DataFrame of lines ``(file_path, line_no, line)`` where ``file_path`` is
relative to the archive root; ``sources.archive`` builds that frame from raw
files.  Alignment of several series by position is one ``groupBy(host, pos)``,
which spreads even the busiest host over many keys.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch import METRICS
from metricwatch.functions.metrics import is_finite
from metricwatch.functions.text import is_number
from metricwatch.functions.time import read_utc
from metricwatch.operators.records import classify_by_path, csv_field, extract_value_field, file_name

# Which file of a host folder holds each metric's ordered series.
SERIES_FILES = {"cpu": "cpu_utilization.csv", "disk": "disk_write_mbps.csv", "net": "network_in.csv"}


def archive_file_filter(path_col: str = "file_path"):
    """Files the archive scan reads: directly in a host folder, ``*.csv``, not hidden or ``_``-prefixed."""
    name = file_name(path_col)
    return ((F.size(F.split(F.col(path_col), "/", -1)) == 2)
            & name.endswith(".csv") & ~name.startswith("_") & ~name.startswith("."))


def scan_metric_archive(lines: DataFrame) -> DataFrame:
    """Archive rows ``(file_path, line_no, raw_value)``, each file's first line dropped as a header.

    Empty lines are skipped.  ``raw_value`` is the second CSV field with quotes
    removed and spaces and tabs stripped, NULL when absent or empty.
    """
    return (lines.where(archive_file_filter() & (F.col("line_no") > 0)
                        & (F.length("line") > 0))
            .select("file_path", "line_no", csv_field("line").alias("raw_value")))


def archive_readings(lines: DataFrame) -> DataFrame:
    """The archive as timed readings ``(host, type, ts, value)``: rows with a valid UTC time and a finite value.

    Files are tagged by name as for the training set; a file named after two
    metrics gives each line twice.
    """
    scanned = lines.where(archive_file_filter() & (F.col("line_no") > 0) & (F.length("line") > 0)) \
        .select("file_path", csv_field("line", 0).alias("time"), csv_field("line", 1).alias("number"))
    timed = scanned.where(is_number(F.col("number")))
    read = classify_by_path(timed, "name").select(
        F.substring_index("file_path", "/", 1).alias("host"), "type",
        read_utc(F.col("time")).alias("ts"), F.col("number").try_cast("double").alias("value"))
    return read.where(F.col("ts").isNotNull() & is_finite(F.col("value")))


def scan_series(lines: DataFrame, files: Mapping[str, str] = SERIES_FILES) -> DataFrame:
    """One ordered series per metric and host folder, every line included (the header too).

    Returns ``(host, type, pos, raw_value)`` with ``raw_value`` the second comma
    field as text (quotes kept, NULL without a comma).
    """
    host = F.substring_index(F.col("file_path"), "/", 1)
    kind = None
    for metric, name in files.items():
        cond = F.col("file_path") == F.concat(host, F.lit("/" + name))
        kind = F.when(cond, F.lit(metric)) if kind is None else kind.when(cond, F.lit(metric))
    tagged = (lines.where(F.size(F.split(F.col("file_path"), "/", -1)) == 2)
              .withColumn("host", host).withColumn("type", kind).where(F.col("type").isNotNull()))
    tagged = extract_value_field(tagged, "line", "raw_value")
    return tagged.select("host", "type", F.col("line_no").cast("long").alias("pos"), "raw_value")


def series_lengths(series: DataFrame) -> DataFrame:
    """Each host's series lengths and the longest per host."""
    counts = series.groupBy("host", "type").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per host and metric survives the aggregate, so this window is tiny.
    return counts.withColumn("max_n", F.max("n").over(Window.partitionBy("host")))


def _by_position(series: DataFrame, metrics: Sequence[str]) -> DataFrame:
    held = [F.max(F.when(F.col("type") == m, F.struct(F.col("raw_value").alias("v")))).alias(m)
            for m in metrics]
    return series.groupBy("host", "pos").agg(*held)


def align_and_pad(series: DataFrame, fill: str | None = "0", metrics: Sequence[str] = METRICS) -> DataFrame:
    """Align a host's series by position up to the longest; ended series give ``fill`` (or NULL)."""
    grouped = _by_position(series, metrics)
    cols = [F.when(F.col(m).isNull(), F.lit(fill).cast("string")).otherwise(F.col(m)["v"]).alias(m)
            for m in metrics]
    return grouped.select("host", "pos", *cols)


def zip_by_position(series: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Pair the i-th line of each series, keeping only positions every series reaches."""
    grouped = _by_position(series, metrics)
    present = None
    for m in metrics:
        present = F.col(m).isNotNull() if present is None else present & F.col(m).isNotNull()
    return grouped.where(present).select("host", "pos", *[F.col(m)["v"].alias(m) for m in metrics])


def to_long(aligned: DataFrame, metrics: Sequence[str] = METRICS, ids: Sequence[str] = ("host", "pos")) -> DataFrame:
    """One row per position and metric: ``(ids, type, value)``; NULL values stay."""
    return aligned.unpivot(list(ids), list(metrics), "type", "value")


def sample_exact(candidates: DataFrame, n: int = 5000, seed: int = 42, type_col: str = "type",
                 id_cols: Sequence[str] = ("file_path", "line_no"), metrics: Sequence[str] = METRICS,
                 slack_sigmas: float = 10.0) -> DataFrame:
    """Exactly ``n`` candidates per metric, uniformly without replacement, numbered ``pos`` 0..n-1.

    Every candidate gets a seeded 64-bit hash of its id; the sample is the n
    smallest hashes per metric, in hash order, so it does not depend on file
    order or partitioning.  Rather than sorting a whole metric in one task
    (a metric can hold a third of the archive), the metric's size is counted
    first and only hashes below a cut that keeps about n + 10 sqrt(n) rows
    are ranked.  A cut that still leaves fewer than n rows fails the job
    rather than return a short sample.  Fails when a metric has fewer than n
    candidates.
    """
    counts = {r[0]: r[1] for r in candidates.groupBy(type_col).count().collect()}
    short = {m: counts.get(m, 0) for m in metrics if counts.get(m, 0) < n}
    if short:
        raise ValueError(f"fewer than {n} candidates for {short}")
    h = F.xxhash64(F.lit(int(seed)), F.col(type_col), *[F.col(c) for c in id_cols])
    cut = None
    for m in metrics:
        p = min(1.0, (n + slack_sigmas * math.sqrt(n) + 100.0) / counts[m])
        bound = (1 << 63) - 1 if p >= 1.0 else int(-(1 << 63) + p * float(1 << 64))
        cond = (F.col(type_col) == m) & (F.col("__h") <= F.lit(bound))
        cut = cond if cut is None else cut | cond
    w = Window.partitionBy(type_col).orderBy("__h", *id_cols)
    ranked = (candidates.withColumn("__h", h).where(cut)
              .withColumn("pos", (F.row_number().over(w) - 1).cast("long"))
              .withColumn("__kept", F.count(F.lit(1)).over(Window.partitionBy(type_col))))
    guarded = ranked.withColumn(
        "pos", F.when(F.col("__kept") >= n, F.col("pos"))
        .otherwise(F.raise_error(F.lit("sample cut left fewer rows than requested")).cast("long")))
    return guarded.where(F.col("pos") < n).drop("__h", "__kept")


def archive_candidates(lines: DataFrame, match_on: str = "name") -> DataFrame:
    """Scanned, tagged archive rows with a value: the population the training set is drawn from."""
    return classify_by_path(scan_metric_archive(lines), match_on).where(F.col("raw_value").isNotNull())


def finite_candidates(candidates: DataFrame) -> DataFrame:
    """Candidates whose value reads as a finite number by the feeds' number grammar (``1.5d`` and ``.5`` do not)."""
    return candidates.where(is_number(F.col("raw_value")) & is_finite(F.col("raw_value").try_cast("double")))


def profile_archive(files: DataFrame, lines: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Files considered overall and per metric, and scanned records per metric.

    ``files`` is the archive listing ``(file_path, ...)``; zero-byte and
    header-only files count as files.  One global aggregate over listing and
    records together, then one row per metric (also when zero).
    """
    listed = (files.where(archive_file_filter()).select("file_path")
              .withColumn("kind", F.lit("file")))
    records = scan_metric_archive(lines).select("file_path").withColumn("kind", F.lit("record"))
    both = listed.unionByName(records)
    tagged = both.withColumn("tags", F.array_compact(F.array(
        *[F.when(file_name().contains(sub), F.lit(tag)) for sub, tag in (("cpu", "cpu"), ("disk", "disk"),
                                                                         ("network", "net"))])))
    aggs = [F.count(F.when(F.col("kind") == "file", 1)).alias("total_files")]
    for m in metrics:
        hit = F.array_contains(F.col("tags"), m)
        aggs.append(F.count(F.when((F.col("kind") == "file") & hit, 1)).alias(f"f_{m}"))
        aggs.append(F.count(F.when((F.col("kind") == "record") & hit, 1)).alias(f"r_{m}"))
    one = tagged.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("type"), F.col(f"f_{m}").alias("n_files"),
                                        F.col(f"r_{m}").alias("n_records")) for m in metrics]))
    return (one.select(rows.alias("r"), "total_files")
            .select("r.type", F.col("r.n_files").cast("long").alias("n_files"),
                    F.col("r.n_records").cast("long").alias("n_records"),
                    F.col("total_files").cast("long").alias("total_files")))


def training_rows(sample: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Pair the pos-th draw of each metric into one training row ``(pos, cpu, disk, net)``."""
    return sample.groupBy("pos").agg(*[F.max(F.when(F.col("type") == m, F.col("raw_value"))).alias(m)
                                       for m in metrics])
