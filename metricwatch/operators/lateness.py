"""What a watermark costs: the watermarks of arrival batches, and the verdicts that dropped rows would have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch import METRICS
from metricwatch.functions.time import floor_time
from metricwatch.operators.clustering import CentroidModel, flag_anomalies
from metricwatch.operators.records import filter_known_metrics

BATCH_SECONDS = 3600


def arrival_watermarks(readings: DataFrame, delay_seconds: int) -> DataFrame:
    """Watermark of every arrival batch (UTC hour of ``arrived_at``) of the stream.

    A batch's watermark is the largest event time of all earlier batches minus
    the delay; the first batch has none.  One small row per arrival hour.
    """
    per_batch = (readings.groupBy(floor_time(F.col("arrived_at"), BATCH_SECONDS).alias("batch"))
                 .agg(F.max("ts").alias("max_ts")))
    # One row per arrival hour: a single ordered window over it is cheap.
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select("batch", (F.max("max_ts").over(earlier)
                                      - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")).alias("watermark"))


def _status(rows: DataFrame, model: CentroidModel, which: str) -> DataFrame:
    """Judge the means ``<which>_cpu`` and so on; the verdict becomes ``<which>_status``."""
    means = rows.withColumns({m: F.col(f"{which}_{m}") for m in METRICS})
    return flag_anomalies(means, model).withColumnRenamed("status", f"{which}_status") \
        .drop(*METRICS, "cluster", "distance", "missing")


def late_verdict_changes(readings: DataFrame, model: CentroidModel, delay_seconds: int = 600, length: int = 3,
                         slide: int = 1) -> DataFrame:
    """Per host and event-time window that lost rows to the watermark: the verdict with and without them.

    Windows are ``length`` seconds long and start every ``slide`` seconds.  A row skips
    the windows that end at or before the watermark of the batch it arrives in.
    ``n_dropped`` counts the rows lost, ``live_status`` is the verdict on the
    others (NULL if there are none), ``full_status`` the one on all, and
    ``delay_needed`` the seconds that the delay would have to exceed to lose none.

    Rows are first added up by host, second and batch, which decide alone what
    is dropped, so a window's rows are not copied into each window.
    """
    rows = filter_known_metrics(readings).where(F.col("ts").isNotNull())
    values = [F.sum(F.when(F.col("type") == m, F.col("value"))).alias(f"sum_{m}") for m in METRICS]
    counts = [F.count(F.when(F.col("type") == m, F.col("value"))).alias(f"n_{m}") for m in METRICS]
    panes = rows.groupBy("host", floor_time(F.col("ts"), slide).alias("pane"),
                         floor_time(F.col("arrived_at"), BATCH_SECONDS).alias("batch")).agg(F.count("*").alias("n"), *values, *counts)
    starts = F.explode(F.array(*(F.expr(f"pane - INTERVAL {back} SECONDS") for back in range(0, length, slide))))
    spread = (panes.join(arrival_watermarks(readings, delay_seconds), "batch").withColumn("window_start", starts)
              .withColumn("window_end", F.expr(f"window_start + INTERVAL {length} SECONDS"))
              .withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False))))
    kept = lambda column: F.sum(F.when(~F.col("late"), F.col(column)))
    windows = spread.groupBy("host", "window_start", "window_end").agg(
        F.sum(F.when(F.col("late"), F.col("n"))).alias("n_dropped"), kept("n").alias("n_kept"),
        F.max(F.when(F.col("late"), F.col("watermark"))).alias("watermark"),
        *(F.try_divide(kept(f"sum_{m}"), kept(f"n_{m}")).alias(f"live_{m}") for m in METRICS),
        *(F.try_divide(F.sum(f"sum_{m}"), F.sum(f"n_{m}")).alias(f"full_{m}") for m in METRICS)).where("n_dropped > 0")
    judged = _status(_status(windows, model, "live"), model, "full")
    live = F.when(F.col("n_kept") > 0, F.col("live_status"))
    needed = (F.unix_micros("watermark") - F.unix_micros("window_end")) / 1e6 + delay_seconds
    return judged.select("host", "window_start", "window_end", "n_dropped", live.alias("live_status"), "full_status",
                         (~live.eqNullSafe(F.col("full_status"))).alias("changed"), needed.alias("delay_needed"))
