"""Data-quality profiles of the feeds and summaries of verdict tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch import METRICS
from metricwatch.functions.metrics import is_unknown_metric

LATE_AFTER_SECONDS = 600


def readings_quality_report(readings: DataFrame, metrics: Sequence[str] = METRICS,
                            late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per host: rows, unknown tags, missing times and values, non-finite values, repeats and late arrivals.

    Repeats are rows minus distinct ``reading_id``; a redelivered file repeats
    its ids.  ``count_distinct`` per host is exact and is planned as two
    aggregations on (host, id) then host, so no id set is held per group.
    Rows are dealt by id before that: ids hardly repeat within a part of the
    input, so sums by id there would only fill the memory of its task.
    """
    v = F.col("value")
    late = F.col("ts").isNotNull() & (
        F.col("arrived_at") > F.col("ts") + F.expr(f"INTERVAL {int(late_after_seconds)} SECONDS"))
    faults = {"n_unknown_type": is_unknown_metric(F.col("type"), metrics),
              "n_null_ts": F.col("ts").isNull(),
              "n_null_value": v.isNull(),
              "n_nonfinite": v.isNotNull() & (F.isnan(v) | (F.abs(v) == float("inf"))),
              "n_late": late}
    dealt = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marked = readings.select("host", "reading_id", *(fault.alias(name) for name, fault in faults.items())) \
        .repartition(dealt, "host", "reading_id")
    return (marked.groupBy("host")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("reading_id").alias("__ids"),
                 *(F.count_if(name).alias(name) for name in faults))
            .select("host", "n_rows", "n_unknown_type", "n_null_ts", "n_null_value", "n_nonfinite",
                    (F.col("n_rows") - F.col("__ids")).alias("n_repeated"), "n_late"))


def verdict_summary(verdicts: DataFrame, keys: Sequence[str] = ("host",), time_col: str = "window_start") -> DataFrame:
    """Per key: windows by status and the first anomalous window."""
    status = F.col("status")
    return (verdicts.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_windows"),
                 F.count(F.when(status == "normal", 1)).alias("n_normal"),
                 F.count(F.when(status == "anomaly", 1)).alias("n_anomaly"),
                 F.count(F.when(status == "incomplete", 1)).alias("n_incomplete"),
                 F.min(F.when(status == "anomaly", F.col(time_col))).alias("first_anomaly")))


def alert_episodes(verdicts: DataFrame, keys: Sequence[str] = ("host",), start_col: str = "window_start",
                   end_col: str = "window_end") -> DataFrame:
    """Merge back-to-back anomalous windows of a key into episodes.

    An episode is a run of anomalous windows in which each starts where the
    previous one ended; a normal, incomplete or missing window ends it.  The
    ordered window runs per key over verdict rows (one per key and window),
    not raw readings, so even the busiest host holds only its own windows.
    Returns keys, ``episode_start``, ``episode_end``, ``n_windows``,
    ``peak_distance`` and the distinct ``clusters`` seen.
    """
    anomalous = verdicts.where(F.col("status") == "anomaly")
    ordered = Window.partitionBy(*keys).orderBy(start_col)
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    starts = anomalous.withColumn(
        "__new", F.coalesce((F.lag(end_col).over(ordered) != F.col(start_col)).cast("int"), F.lit(1)))
    numbered = starts.withColumn("__episode", F.sum("__new").over(running))
    return (numbered.groupBy(*keys, "__episode")
            .agg(F.min(start_col).alias("episode_start"), F.max(end_col).alias("episode_end"),
                 F.count(F.lit(1)).alias("n_windows"), F.max("distance").alias("peak_distance"),
                 F.array_sort(F.collect_set("cluster")).alias("clusters"))
            .drop("__episode"))


def blind_spells(windows: DataFrame, hosts: DataFrame, start: datetime, end: datetime, seconds: int = 3600) -> DataFrame:
    """The unbroken spells from ``start`` to ``end`` in which a host could not be judged.

    ``windows`` has one row per ``host`` and window of ``seconds`` that holds
    readings: ``window_start`` and ``complete``, whether every metric has a mean.
    A window is blind if it has no row (silent) or is not complete.  ``hosts``
    lists every host, also those without windows; a host that is never
    blind has no row.  Returns ``host, blind_from, blind_to, n_hours, n_silent,
    n_incomplete`` (windows of the given length).

    Only existing rows are ordered, never a row for each host and hour: a
    spell is what lies between one complete window and the next.
    """
    closing = hosts.select("host").distinct().select("host", F.lit(end).cast("timestamp").alias("window_start"),
                                                     F.lit(True).alias("complete"))
    ordered = Window.partitionBy("host").orderBy("window_start")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    judged = windows.select("host", "window_start", "complete").unionByName(closing)
    # Incomplete windows share a number with the complete one, or the end, that follows them.
    runs = judged.withColumn("run", F.coalesce(F.sum(F.col("complete").cast("int")).over(before), F.lit(0)))
    closed = (runs.groupBy("host", "run").agg(F.max("window_start").alias("blind_to"),
                                              F.count(F.when(~F.col("complete"), 1)).alias("n_incomplete"))
              .withColumn("blind_from", F.coalesce(F.lag("blind_to").over(Window.partitionBy("host").orderBy("run"))
                                                   + F.expr(f"INTERVAL {seconds} SECONDS"), F.lit(start).cast("timestamp"))))
    n_hours = F.floor((F.unix_seconds("blind_to") - F.unix_seconds("blind_from")) / seconds)
    return closed.where("blind_from < blind_to").withColumn("n_hours", n_hours).select(
        "host", "blind_from", "blind_to", "n_hours", (F.col("n_hours") - F.col("n_incomplete")).alias("n_silent"), "n_incomplete")
