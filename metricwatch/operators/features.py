"""Means per metric and feature rows, over any grouping: host, batch, day or event-time window.

Means are plain ``avg`` aggregates (partial on the map side, final after one
shuffle on the group key), so a host holding a tenth of all rows still sends
one partial row per task.  The same functions accept streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch import METRICS
from metricwatch.functions.metrics import is_known_metric, metric_columns
from metricwatch.operators.clustering import missing_metrics


def mean_by_metric(df: DataFrame, keys: Sequence[str] = ("host",), type_col: str = "type",
                   value_col: str = "value") -> DataFrame:
    """Mean of non-NULL values and their count per key and stored tag (NULL tags are skipped)."""
    return (df.where(F.col(type_col).isNotNull())
            .groupBy(*keys, type_col)
            .agg(F.avg(value_col).alias("mean"), F.count(value_col).alias("n")))


def mean_of_means(means: DataFrame, metrics: Sequence[str] = METRICS, type_col: str = "type") -> DataFrame:
    """Average per-group means again, unweighted: each group counts once whatever its size."""
    return (means.where(is_known_metric(F.col(type_col), metrics))
            .groupBy(type_col)
            .agg(F.avg("mean").alias("mean"), F.count("mean").alias("n_hosts")))


def event_window(ts_col: str, length: str, slide: str | None = None) -> Column:
    """Event-time window struct; tumbling when ``slide`` is None or equal to ``length``."""
    if slide and slide != length:
        return F.window(F.col(ts_col), length, slide)
    return F.window(F.col(ts_col), length)


def default_slide(seconds: int) -> int:
    """Slide of ``seconds - 2`` for windows longer than two seconds, else tumbling."""
    return seconds - 2 if seconds > 2 else seconds


def window_means(df: DataFrame, length: str, slide: str | None = None, keys: Sequence[str] = ("host",),
                 ts_col: str = "ts", type_col: str = "type", value_col: str = "value",
                 metrics: Sequence[str] = METRICS) -> DataFrame:
    """Mean per key, metric and event-time window; ``n`` counts the rows.

    Rows with unknown tags or a NULL time are ignored.  A sliding window puts
    each row in length/slide windows.
    """
    kept = df.where(is_known_metric(F.col(type_col), metrics) & F.col(ts_col).isNotNull())
    return (kept.groupBy(*keys, type_col, event_window(ts_col, length, slide).alias("w"))
            .agg(F.avg(value_col).alias("mean"), F.count(F.lit(1)).alias("n"))
            .select(*keys, type_col, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "mean", "n"))


def feature_rows(df: DataFrame, keys: Sequence[Column | str], type_col: str = "type", value_col: str = "value",
                 metrics: Sequence[str] = METRICS) -> DataFrame:
    """One row per key with a mean column per metric, bound by tag name.

    Rows with unknown tags are dropped first, so they never reach the shuffle.
    A metric with no non-NULL value in a group is NULL; a NaN makes it NaN.
    """
    kept = df.where(is_known_metric(F.col(type_col), metrics))
    return kept.groupBy(*keys).agg(*metric_columns(type_col, value_col, metrics))


def window_feature_rows(df: DataFrame, length: str, slide: str | None = None, keys: Sequence[str] = ("host",),
                        ts_col: str = "ts", type_col: str = "type", value_col: str = "value",
                        metrics: Sequence[str] = METRICS) -> DataFrame:
    """Feature rows per key and event-time window ``(keys, window_start, window_end, metrics...)``."""
    kept = df.where(F.col(ts_col).isNotNull())
    rows = feature_rows(kept, [*keys, event_window(ts_col, length, slide).alias("w")], type_col, value_col,
                        metrics)
    return rows.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       *metrics)


def check_completeness(rows: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Add ``missing`` (metrics that are NULL, NaN or infinite, in order) and ``complete``."""
    return (rows.withColumn("missing", missing_metrics(metrics))
            .withColumn("complete", F.size("missing") == 0))
