"""Feeds exported from the tables drive the streaming monitors to the same verdicts as batch scoring."""

import os

from metricwatch.operators.clustering import flag_anomalies
from metricwatch.operators.features import feature_rows
from metricwatch.plans import reading_jobs
from metricwatch.plans.model_jobs import catalog_model
from metricwatch.sources.feeds import stream_metric_csv
from metricwatch.sources.tables import read_table
from metricwatch.streaming import monitors
from metricwatch.streaming.sink import read_latest_batch
from tests.compare import assert_same_rows, spark_rows

VERDICT = ["host", "cpu", "disk", "net", "cluster", "distance", "status", "missing"]


def test_exported_timed_feed_drives_the_running_monitor(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    root = os.path.join(scratch, "timed")
    exported = reading_jobs.export_timed_feeds(spark, folder, out_root=root)
    assert exported.count() == reading_jobs.filter_known_metrics(spark, folder).count()
    model = catalog_model(spark, folder, 2)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    query = monitors.monitor_running(stream_metric_csv(spark, root), model, out, ckpt,
                                     trigger={"availableNow": True})
    query.awaitTermination()
    got = spark_rows(read_latest_batch(spark, out).select(*VERDICT))
    batch = flag_anomalies(feature_rows(read_table(spark, folder, "readings"), ["host"]), model)
    assert_same_rows(got, spark_rows(batch.select(*VERDICT)), label="running monitor on exported feeds")


def test_exported_untimed_feed_drives_the_batch_monitor(spark, data_root, scratch):
    from metricwatch.operators.records import filter_known_metrics, parse_metric_lines
    from metricwatch.plans import archive_jobs
    from metricwatch.sources.feeds import stream_text_lines
    from metricwatch.streaming.sink import read_batches

    folder = os.path.join(data_root, "sf0.01")
    root = os.path.join(scratch, "untimed")
    rows = archive_jobs.export_metric_feeds(spark, folder, out_root=root)
    # Land every exported file in the same 3-second slot.
    for base, _, files in os.walk(root):
        for name in files:
            os.utime(os.path.join(base, name), (1_704_067_200, 1_704_067_200))
    model = catalog_model(spark, folder, 2)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    lines = stream_text_lines(spark, root).drop("file_path", "file_block_start")
    query = monitors.monitor_batches(lines, model, out, ckpt, trigger={"availableNow": True})
    query.awaitTermination()
    got = spark_rows(read_batches(spark, out).select(*VERDICT))
    parsed = filter_known_metrics(parse_metric_lines(rows))
    batch = flag_anomalies(feature_rows(parsed, ["host"]), model)
    assert_same_rows(got, spark_rows(batch.select(*VERDICT)), label="batch monitor on exported feeds")
