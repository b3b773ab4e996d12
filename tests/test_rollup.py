"""The timed feed's raw lines, and the archive files rolled up from them."""

import os

from metricwatch.operators import series
from metricwatch.operators.clustering import CentroidModel
from metricwatch.operators.records import invalid_timed_lines, parse_timed_lines
from metricwatch.plans import jobs
from metricwatch.sources.archive import read_text_lines
from metricwatch.sources.models import save_model
from metricwatch.streaming import monitors
from metricwatch.streaming.rollup import write_archive_lines
from metricwatch.streaming.sink import AlertTable

ONCE = {"availableNow": True}


def _land(root, name, lines, host="h1"):
    """A feed file with lines made up for the test."""
    folder = os.path.join(root, f"host={host}", "feed=timed")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_timed_lines_keep_what_can_be_read(spark):
    lines = ["cpu,2024-01-01 00:00:01,1.5", '"net","2024-01-01 00:00:01","2"', "disk,2024-02-30 00:00:00, 3\t,ok",
             "cpu ,2024-01-01 00:00:01,", "net,20.5", "", "cpu,2024-01-01 00:00:01,1d", "cpu,01/02/2024,NaN"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [(r["type"], r["ts"] and r["ts"].strftime("%H:%M:%S"), str(r["value"])) for r in parse_timed_lines(df).collect()]
    assert got == [("cpu", "00:00:01", "1.5"), ("net", "00:00:01", "2.0"), ("disk", None, "3.0"), ("cpu ", "00:00:01", "None"),
                   ("net", None, "None"), ("", None, "None"), ("cpu", "00:00:01", "None"), ("cpu", None, "nan")]
    assert [(r["line"], r["reason"]) for r in invalid_timed_lines(df).collect()] == \
        [(lines[2], "bad_time"), (lines[3], "bad_value"), (lines[4], "bad_time"), ("", "bad_time"), (lines[6], "bad_value"),
         (lines[7], "bad_time")]


def test_late_files_revise_archive_lines_and_copies_change_nothing(spark, scratch):
    feed, archive, store, ckpt = (os.path.join(scratch, p) for p in ("feed", "archive", "store", "ckpt"))
    deliveries = [
        ("a.csv", ["cpu,2024-01-01 00:06:00,10", "cpu,2024-01-01 00:06:00,10", "cpu,2024-01-01 00:09:59,40", "net,2024-01-01 00:10:00,7",
                   "CPU,2024-01-01 00:06:00,5", "cpu,2024-01-01 00:06:00,NaN", "garbage"]),
        ("b.csv", ["cpu,2024-01-01 01:00:00,1"]),
        ("late.csv", ["cpu,2024-01-01 00:05:00,100", "cpu,2024-01-01 00:00:00,3"]),
    ]
    for name, lines in deliveries:
        _land(feed, name, lines)
        _run(jobs.archive_feed(spark, feed, archive, store, ckpt, ONCE))
    expected = "timestamp,value\n2024-01-01 00:00:00,3.0\n2024-01-01 00:05:00,40.0\n2024-01-01 01:00:00,1.0"
    assert open(os.path.join(archive, "h1", "cpu_utilization.csv")).read() == expected
    _run(jobs.archive_feed(spark, feed, archive, store, ckpt + "-again", ONCE))
    assert open(os.path.join(archive, "h1", "cpu_utilization.csv")).read() == expected
    assert sorted(os.listdir(os.path.join(archive, "h1"))) == ["cpu_utilization.csv", "network_in.csv"]
    got = series.archive_readings(read_text_lines(spark, archive)).where("type = 'net'").collect()
    assert [(r["host"], r["ts"].strftime("%H:%M"), r["value"]) for r in got] == [("h1", "00:10", 7.0)]


def test_window_monitor_job_alerts_on_raw_feed_files(spark, scratch):
    feed, model, out, alerts, bad = (os.path.join(scratch, p) for p in ("feed", "model", "out", "alerts", "bad"))
    save_model(spark, CentroidModel(("cpu", "disk", "net"), (0, 1), ((10.0, 100.0, 200.0), (90.0, 700.0, 800.0)), (2, 1)), model)
    _land(feed, "a.csv", ["cpu,2024-01-01 00:00:05,91", "disk,2024-01-01 00:00:05,700", "net,2024-01-01 00:00:05,800",
                          "cpu,2024-01-01 00:00:09,90", "mem,2024-01-01 01:00:00,1", "cpu,soon,1"])
    query = jobs.monitor_feed_windows(spark, feed, model, out, out + "-ckpt")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    _run(monitors.alert_on_verdicts(spark, out, alerts + "-ckpt", AlertTable(alerts), ONCE))
    got = sorted((r["window_start"].strftime("%S"), r["cpu"], r["cluster"]) for r in spark.read.parquet(alerts).collect())
    assert got == [("03", 91.0, 1), ("04", 91.0, 1), ("05", 91.0, 1)]
    _run(jobs.quarantine_timed_lines(spark, feed, bad, bad + "-ckpt", ONCE))
    assert [(r["line"], r["reason"]) for r in spark.read.parquet(bad).collect()] == [("cpu,soon,1", "bad_time")]


def test_all_cores_share_the_files_that_few_lines_revise(spark, scratch):
    context = spark.sparkContext
    lines = spark.createDataFrame([(f"h{n}/cpu.csv", "2024-03-04 00:00:00,1") for n in range(40)], "file_path string, line string")
    context.setJobGroup("revise", "revise archive files")
    try:
        write_archive_lines(lines, os.path.join(scratch, "archive"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("revise") for stage in tracker.getJobInfo(job).stageIds]
    last = max((stage for stage in stages if stage), key=lambda stage: stage.stageId)
    assert last.numTasks == context.defaultParallelism
    assert len(os.listdir(os.path.join(scratch, "archive"))) == 40
