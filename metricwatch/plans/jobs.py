"""End-to-end jobs with explicit locations: archive to model, and the monitors on live feed folders.

These are what a scheduled job or ``spark-submit`` script calls: every
location is an argument, models are saved with their feature order and
normal cluster, and every stream checkpoints so a restart resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from metricwatch import METRICS
from metricwatch.operators import clustering, series
from metricwatch.operators.clustering import CentroidModel
from metricwatch.operators.features import default_slide
from metricwatch.operators.kmeans import fit_kmeans
from metricwatch.operators.records import invalid_timed_lines, parse_timed_lines
from metricwatch.plans.reading_jobs import window_verdicts
from metricwatch.session import path_exists
from metricwatch.sources.feeds import number_lines, stream_metric_csv, stream_text_lines
from metricwatch.sources.models import load_model, save_model
from metricwatch.sources.training import read_feature_csv, write_text_rows
from metricwatch.streaming import monitors
from metricwatch.streaming.rollup import roll_up_feed
from metricwatch.streaming.sink import AlertHook


def archive_to_model(spark: SparkSession, lines: DataFrame, files: DataFrame, training_path: str, model_path: str,
                     n: int = 5000, seed: int = 42, k: int = 10, max_iter: int = 1000,
                     numeric_only: bool = True) -> dict:
    """Build the training set from archive lines, write it, fit k-means on it and save the model.

    With ``numeric_only`` the draws come from values that read as finite
    numbers, so the strict training reader accepts the written set; without
    it any non-NULL text is drawn and a junk value fails the fit, as a strict
    trainer should.

    Returns the archive profile, the fit's distance sums and sizes, and the
    model.  The model location is refused before any work if it exists.
    """
    if path_exists(spark, model_path):
        raise FileExistsError(f"model location already exists: {model_path}")
    profile = [r.asDict() for r in series.profile_archive(files, lines).collect()]
    candidates = series.archive_candidates(lines)
    if numeric_only:
        candidates = series.finite_candidates(candidates)
    sample = series.sample_exact(candidates, n, seed)
    write_text_rows(series.training_rows(sample).orderBy("pos"), training_path)
    points = read_feature_csv(spark, training_path, METRICS)
    result = fit_kmeans(points, METRICS, k=k, max_iter=max_iter)
    cost = clustering.clustering_cost(points, result.model).collect()[0]
    save_model(spark, result.model, model_path)
    return {"profile": profile, "model": load_model(spark, model_path), "iterations": result.iterations,
            "sum_distance": cost["sum_distance"], "sum_squared_distance": cost["sum_squared_distance"],
            "sizes": dict(zip(result.model.labels, result.model.sizes))}


def monitor_feed_batches(spark: SparkSession, feed_root: str, model_path: str, verdict_path: str, checkpoint: str,
                         seconds: int = 3, on_alert: AlertHook | None = None) -> StreamingQuery:
    """Per-batch monitor on untimed feed folders ``<root>/host=<h>/feed=<f>/``, one batch every ``seconds``."""
    model = load_model(spark, model_path)
    lines = stream_text_lines(spark, feed_root)
    return monitors.monitor_batches(lines, model, verdict_path, checkpoint, seconds=seconds, on_alert=on_alert)


def quarantine_feed_lines(spark: SparkSession, feed_root: str, quarantine_path: str, checkpoint: str) -> StreamingQuery:
    """Collect the malformed lines of untimed feed folders next to the per-batch monitor."""
    lines = stream_text_lines(spark, feed_root).drop("file_block_start", "file_path")
    return monitors.quarantine_lines(lines, quarantine_path, checkpoint)


def monitor_feed_running(spark: SparkSession, feed_root: str, model_path: str, verdict_path: str, checkpoint: str,
                         on_alert: AlertHook | None = None) -> StreamingQuery:
    """Running monitor on timed feed folders ``<root>/host=<h>/feed=<f>/``."""
    model = load_model(spark, model_path)
    return monitors.monitor_running(stream_metric_csv(spark, feed_root), model, verdict_path, checkpoint,
                                    on_alert=on_alert)


def monitor_feed_windows(spark: SparkSession, feed_root: str, model_path: str, verdict_path: str, checkpoint: str,
                         seconds: int = 3, watermark: str = "10 minutes") -> StreamingQuery:
    """Window monitor on timed feed folders: a verdict per host and closed window of ``seconds``.

    ``monitors.alert_on_verdicts`` calls an alert hook for the anomalies among
    them, and ``quarantine_timed_lines`` collects the lines that it cannot read.
    """
    model = load_model(spark, model_path)
    return monitors.monitor_windows_live(parse_timed_lines(stream_text_lines(spark, feed_root)), model, verdict_path, checkpoint,
                                         f"{seconds} seconds", f"{default_slide(seconds)} seconds", watermark)


def quarantine_timed_lines(spark: SparkSession, feed_root: str, quarantine_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Collect the lines of timed feed folders whose time or value cannot be read, with the reason."""
    lines = stream_text_lines(spark, feed_root).drop("file_block_start", "file_path")
    return monitors.copy_stream(invalid_timed_lines(lines), quarantine_path, checkpoint, trigger)


def archive_feed(spark: SparkSession, feed_root: str, archive_root: str, store_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Roll timed feed folders up into the metric archive, one line per five minutes.

    A reading is known by its file's name and its place in it, so a file that
    lands again under its own name counts once.
    """
    return roll_up_feed(stream_text_lines(spark, feed_root), archive_root, store_path, checkpoint,
                        ids=("feed", "file_name", "line_no"), read=lambda batch: parse_timed_lines(number_lines(batch)),
                        trigger=trigger)


def monitor_windows(readings: DataFrame, model: CentroidModel, seconds: int = 3, slide: int | None = None,
                    keys=("host",)) -> DataFrame:
    """Event-time window verdicts of a table: windows of ``seconds`` sliding by ``seconds - 2`` by default."""
    step = slide if slide is not None else default_slide(seconds)
    return window_verdicts(readings, model, f"{seconds} seconds", f"{step} seconds", keys)

