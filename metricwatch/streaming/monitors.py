"""Streaming monitors.

Three meanings of "the mean" are offered, each one stateful step at most:

* per batch (``monitor_batches``, ``batch_means``): the files that landed in
  one slot of some seconds.  The stream holds no state; every trigger stores
  the sums of its own files.  Files of a slot that a later trigger picks up
  revise the slot's row, and ``read_newest_rows`` returns the last one;
* running (``monitor_running``, ``running_means``): everything since start-up,
  a complete-mode aggregate whose state is one row per key;
* event-time windows (``monitor_windows_live``, ``window_means_live``):
  sliding or tumbling windows with a watermark, append mode, so a window is
  emitted once when it closes and its state is then dropped.

The model is compiled to column expressions.  Scoring runs inside
``foreachBatch`` and the verdicts go to the idempotent batch sink, which also
hands anomalies to the alert hook.  A windowed monitor scores in the plan
itself and writes through Spark's exactly-once file sink; ``alert_on_verdicts``
watches what it wrote and calls the hook.  Every query checkpoints, so a
restart resumes from the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricwatch import METRICS
from metricwatch.functions.metrics import is_known_metric, metric_columns
from metricwatch.functions.time import floor_time
from metricwatch.operators.clustering import CentroidModel, flag_anomalies
from metricwatch.operators.features import event_window
from metricwatch.operators.records import filter_known_metrics, invalid_lines, parse_metric_lines
from metricwatch.streaming.sink import AlertHook, BatchSink, SlotTable

VERDICT_COLUMNS = ("cpu", "disk", "net", "cluster", "distance", "status", "missing")


def _start(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None, output_mode: str,
           query_name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings for the streams started inside; a stream keeps the settings that it started with."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def slot_sums(lines: DataFrame, seconds: int = 3, keys: Sequence[str] = ("host",), time_col: str = "arrived_at",
              metrics: Sequence[str] = METRICS) -> DataFrame:
    """``total`` and ``n`` of untimed lines per arrival slot, key and metric; zeros from bad values count."""
    parsed = filter_known_metrics(parse_metric_lines(lines), metrics=metrics)
    return parsed.groupBy(floor_time(F.col(time_col), seconds).alias("batch_start"), *keys, "type") \
        .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n"))


def _start_slots(lines: DataFrame, out_path: str, checkpoint: str, seconds: int, keys: Sequence[str], trigger: dict | None,
                 time_col: str, rows: Callable[[DataFrame], DataFrame], on_alert: AlertHook | None = None) -> StreamingQuery:
    table = SlotTable(f"{out_path.rstrip('/')}-sums", ("batch_start", *keys), ("type",))
    sink = BatchSink(out_path, rows, on_alert)

    def store(batch: DataFrame, batch_id: int) -> None:
        sink(table.add(slot_sums(batch, seconds, keys, time_col), batch_id), batch_id)

    return _start(lines, store, checkpoint, trigger or {"processingTime": f"{seconds} seconds"}, "append")


def monitor_batches(lines: DataFrame, model: CentroidModel, verdict_path: str, checkpoint: str,
                    seconds: int = 3, keys: Sequence[str] = ("host",), on_alert: AlertHook | None = None,
                    trigger: dict | None = None, time_col: str = "arrived_at") -> StreamingQuery:
    """Score every arrival slot of the untimed feed on its own.

    The default trigger is a processing-time trigger of ``seconds``; lines are
    grouped by their arrival slot and key.  If a later trigger brings more
    files of a slot, however late, it writes the verdict on all of them under
    its own batch id, and alerts again if that is an anomaly.  The sums behind
    the verdicts are kept in ``<verdict_path>-sums``.
    """
    def verdicts(sums: DataFrame) -> DataFrame:
        means = metric_columns("type", "mean", METRICS, agg=F.max)
        return flag_anomalies(sums.withColumn("mean", F.col("total") / F.col("n")).groupBy("batch_start", *keys).agg(*means), model)

    return _start_slots(lines, verdict_path, checkpoint, seconds, keys, trigger, time_col, verdicts, on_alert)


def batch_means(lines: DataFrame, out_path: str, checkpoint: str, seconds: int = 3,
                keys: Sequence[str] = ("host",), trigger: dict | None = None,
                time_col: str = "arrived_at") -> StreamingQuery:
    """Means per arrival slot, key and metric; slots shared by triggers are revised as in ``monitor_batches``."""
    def means(sums: DataFrame) -> DataFrame:
        return sums.select("batch_start", *keys, "type", (F.col("total") / F.col("n")).alias("mean"), "n")

    return _start_slots(lines, out_path, checkpoint, seconds, keys, trigger, time_col, means)


def quarantine_lines(lines: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the malformed lines of the untimed feed, with the reason, in a table of their own."""
    return copy_stream(invalid_lines(lines), out_path, checkpoint, trigger)


def running_feature_rows(readings: DataFrame, keys: Sequence[str] = ("host",),
                         metrics: Sequence[str] = METRICS) -> DataFrame:
    """Running means per key since start-up, one column per metric (a single stateful aggregate)."""
    kept = readings.where(is_known_metric(F.col("type"), metrics))
    return kept.groupBy(*keys).agg(*metric_columns("type", "value", metrics))


def monitor_running(readings: DataFrame, model: CentroidModel, verdict_path: str, checkpoint: str,
                    keys: Sequence[str] = ("host",), on_alert: AlertHook | None = None,
                    trigger: dict | None = None, metrics: Sequence[str] = METRICS) -> StreamingQuery:
    """Score running means since start-up after every batch (complete mode: every key re-scored).

    Event time plays no part; late rows and rows without a time count.
    """
    rows = running_feature_rows(readings, keys, metrics)
    sink = BatchSink(verdict_path, lambda b: flag_anomalies(b, model, metrics), on_alert)
    return _start(rows, sink, checkpoint, trigger, "complete")


def running_means(readings: DataFrame, out_path: str, checkpoint: str, keys: Sequence[str] = ("host",),
                  trigger: dict | None = None) -> StreamingQuery:
    """Running mean and count of non-NULL values per key and stored tag, complete mode."""
    rows = (readings.where(F.col("type").isNotNull()).groupBy(*keys, "type")
            .agg(F.avg("value").alias("mean"), F.count("value").alias("n")))
    return _start(rows, BatchSink(out_path), checkpoint, trigger, "complete")


#: Drop late rows by the current batch's watermark, not the previous batch's.  Spark 3.4+ uses the latter when several
#: stateful operators may be chained; a monitor has one, and a row skips every window that ends at or before the
#: watermark of the batch it arrives in.
CURRENT_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def _windowed(readings: DataFrame, length: str, slide: str | None, watermark: str):
    # The watermark follows the largest time of every row the stream delivers, so it is
    # set before any filtering.
    source = readings.withWatermark("ts", watermark)
    return source.where(F.col("ts").isNotNull()), event_window("ts", length, slide).alias("w")


def _timed_metric(metrics: Sequence[str]) -> Column:
    """The tag filter of the windowed monitors.

    It names the time column, so the optimizer keeps it above the watermark
    and rows with other tags advance the watermark too.
    """
    return F.when(F.col("ts").isNotNull(), is_known_metric(F.col("type"), metrics))


def window_means_live(readings: DataFrame, out_path: str, checkpoint: str, length: str = "3 seconds",
                      slide: str | None = "1 second", watermark: str = "10 minutes",
                      keys: Sequence[str] = ("host",), trigger: dict | None = None,
                      metrics: Sequence[str] = METRICS) -> StreamingQuery:
    """Event-time window means per key and metric; closed windows only (append), bounded state."""
    kept, w = _windowed(readings, length, slide, watermark)
    kept = kept.where(_timed_metric(metrics))
    rows = (kept.groupBy(*keys, "type", w).agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n"))
            .select(*keys, "type", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "mean", "n"))
    with session_settings(readings.sparkSession, CURRENT_WATERMARK):
        return copy_stream(rows, out_path, checkpoint, trigger)


def monitor_windows_live(readings: DataFrame, model: CentroidModel, verdict_path: str, checkpoint: str,
                         length: str = "3 seconds", slide: str | None = "1 second",
                         watermark: str = "10 minutes", keys: Sequence[str] = ("host",),
                         trigger: dict | None = None, metrics: Sequence[str] = METRICS) -> StreamingQuery:
    """Score each closed event-time window per key; late contributions behind the watermark are dropped.

    Scoring is stateless after the aggregate, so the verdicts go straight to
    the exactly-once file sink.  ``alert_on_verdicts`` watches that table and
    calls an alert hook.
    """
    kept, w = _windowed(readings, length, slide, watermark)
    kept = kept.where(_timed_metric(metrics))
    rows = (kept.groupBy(*keys, w).agg(*metric_columns("type", "value", metrics))
            .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *metrics))
    with session_settings(readings.sparkSession, CURRENT_WATERMARK):
        return copy_stream(flag_anomalies(rows, model, metrics), verdict_path, checkpoint, trigger)


def alert_on_verdicts(spark: SparkSession, verdict_path: str, checkpoint: str, on_alert: AlertHook,
                      trigger: dict | None = None) -> StreamingQuery:
    """Watch a table of verdicts and hand the anomalies of newly written rows to a hook, many files at a time."""
    verdicts = spark.readStream.schema(spark.read.parquet(verdict_path).schema).parquet(verdict_path)
    writer = (verdicts.where(F.col("status") == "anomaly").writeStream.foreachBatch(on_alert)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(**trigger) if trigger else writer).start()


def copy_stream(df: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land a stream unchanged in a Parquet file sink (exactly once through its commit log)."""
    writer = df.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
