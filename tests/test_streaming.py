"""The streaming monitors on real feed folders: per batch, running, windowed and restarted."""

import os

from metricwatch.operators.clustering import CentroidModel
from metricwatch.plans import reading_jobs
from metricwatch.sources.feeds import stream_metric_csv, stream_text_lines
from metricwatch.streaming import monitors
from metricwatch.streaming.sink import AlertTable, read_batches, read_latest_batch, read_newest_rows

MODEL = CentroidModel(features=("cpu", "disk", "net"), labels=(0, 1),
                      centers=((15.0, 100.0, 200.0), (90.0, 700.0, 800.0)), normal=0)

BATCHES = [
    ("2024-01-01 00:00:00", [("cpu", 10), ("cpu", 20), ("disk", 100), ("net", 200)]),
    ("2024-01-01 00:00:02", [("cpu", 90), ("disk", 700), ("net", 800), ("mem", 5)]),
    ("2024-01-01 00:00:04", [("cpu", 40), ("disk", 100)]),
]
BASE = 1_704_067_200  # 2024-01-01 00:00:00 UTC


def _land(root, index, timed=True):
    ts, rows = BATCHES[index]
    folder = os.path.join(root, "host=h1", "feed=mixed")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"b{index}.csv")
    with open(path, "w") as f:
        f.write("\n".join(f"{t},{ts},{v}" if timed else f"{t},{v}" for t, v in rows))
    stamp = BASE + 3 * index
    os.utime(path, (stamp, stamp))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_running_monitor_and_restart(spark, scratch):
    root, out, ckpt = (os.path.join(scratch, p) for p in ("feed", "out", "ckpt"))
    _land(root, 0)
    _land(root, 1)
    stream = stream_metric_csv(spark, root, max_files_per_trigger=1)
    _run(monitors.monitor_running(stream, MODEL, out, ckpt, trigger={"availableNow": True}))
    by_batch = {r["batch_id"]: (r["cpu"], r["disk"], r["net"], r["status"]) for r in read_batches(spark, out).collect()}
    assert by_batch == {0: (15.0, 100.0, 200.0, "normal"), 1: (40.0, 400.0, 500.0, "normal")}
    _land(root, 2)
    stream = stream_metric_csv(spark, root, max_files_per_trigger=1)
    _run(monitors.monitor_running(stream, MODEL, out, ckpt, trigger={"availableNow": True}))
    last = read_latest_batch(spark, out).collect()
    assert [(r["batch_id"], r["host"], r["cpu"], r["disk"], r["net"], r["status"]) for r in last] == \
        [(2, "h1", 40.0, 300.0, 500.0, "normal")]


def test_batch_monitor_scores_each_batch_alone(spark, scratch):
    root, out, ckpt, alerts, bad = (os.path.join(scratch, p) for p in ("feed", "out", "ckpt", "alerts", "bad"))
    for i in range(3):
        _land(root, i, timed=False)
    lines = stream_text_lines(spark, root, max_files_per_trigger=1).drop("file_block_start", "file_path")
    _run(monitors.monitor_batches(lines, MODEL, out, ckpt, on_alert=AlertTable(alerts), trigger={"availableNow": True}))
    _run(monitors.quarantine_lines(lines, bad, ckpt + "-bad", trigger={"availableNow": True}))
    assert spark.read.parquet(bad).count() == 0
    got = {r["batch_id"]: (r["cpu"], r["disk"], r["net"], r["status"], r["missing"])
           for r in read_batches(spark, out).collect()}
    assert got == {0: (15.0, 100.0, 200.0, "normal", []), 1: (90.0, 700.0, 800.0, "anomaly", []),
                   2: (40.0, 100.0, None, "incomplete", ["net"])}
    assert [r["batch_id"] for r in read_batches(spark, alerts).collect()] == [1]


def test_files_of_one_slot_in_two_triggers_give_one_verdict(spark, scratch):
    root, out, means = (os.path.join(scratch, p) for p in ("feed", "out", "means"))
    folder = os.path.join(root, "host=h1", "feed=mixed")
    os.makedirs(folder)
    for i, lines in enumerate(("cpu,80\ndisk,700", "cpu,100\nnet,800\nnet", "cpu,10\ndisk,100\nnet,200")):
        path = os.path.join(folder, f"{i}.csv")
        with open(path, "w") as f:
            f.write(lines)
        os.utime(path, (BASE + (0, 1, 3)[i],) * 2)
    lines = stream_text_lines(spark, root, max_files_per_trigger=1)
    once = {"availableNow": True}
    _run(monitors.monitor_batches(lines, MODEL, out, out + "-ckpt", trigger=once))
    got = read_newest_rows(spark, out, ["batch_start", "host"]).orderBy("batch_start").collect()
    assert [(r["batch_id"], r["cpu"], r["disk"], r["net"], r["status"]) for r in got] == \
        [(1, 90.0, 700.0, 800.0, "anomaly"), (2, 10.0, 100.0, 200.0, "normal")]
    _run(monitors.batch_means(lines, means, means + "-ckpt", trigger=once))
    got = read_newest_rows(spark, means, ["batch_start", "host", "type"]).where("type = 'cpu'").orderBy("batch_start").collect()
    assert [(r["mean"], r["n"]) for r in got] == [(90.0, 2), (10.0, 1)]
    _run(monitors.quarantine_lines(lines.drop("file_block_start", "file_path"), out + "-bad", out + "-bad-ckpt", once))
    assert [r["line"] for r in spark.read.parquet(out + "-bad").collect()] == ["net"]


def test_a_file_two_hours_late_revises_its_slot(spark, scratch):
    root, out, means = (os.path.join(scratch, p) for p in ("feed", "out", "means"))
    folder = os.path.join(root, "host=h1", "feed=mixed")
    os.makedirs(folder)
    once = {"availableNow": True}
    for name, age, text in (("a", 7200, "cpu,10\ndisk,100\nnet,200"), ("b", 0, "cpu,10\ndisk,100\nnet,200"), ("c", 7200, "cpu,990\ndisk,1900")):
        path = os.path.join(folder, f"{name}.csv")
        with open(path, "w") as f:
            f.write(text)
        os.utime(path, (BASE - age,) * 2)
        lines = stream_text_lines(spark, root)
        _run(monitors.monitor_batches(lines, MODEL, out, out + "-ckpt", on_alert=AlertTable(out + "-alerts"), trigger=once))
        _run(monitors.batch_means(lines, means, means + "-ckpt", trigger=once))
    got = read_newest_rows(spark, out, ["batch_start", "host"]).orderBy("batch_start").collect()
    assert [(r["batch_id"], r["cpu"], r["disk"], r["status"]) for r in got] == \
        [(2, 500.0, 1000.0, "anomaly"), (1, 10.0, 100.0, "normal")]
    assert [r["cpu"] for r in read_batches(spark, out + "-alerts").collect()] == [500.0]
    got = read_newest_rows(spark, means, ["batch_start", "host", "type"]).where("type = 'cpu'").orderBy("batch_start").collect()
    assert [(r["mean"], r["n"]) for r in got] == [(500.0, 2), (10.0, 1)]


def test_window_monitor_emits_closed_windows(spark, scratch):
    root, out, ckpt = (os.path.join(scratch, p) for p in ("feed", "out", "ckpt"))
    for i in range(3):
        _land(root, i)
    stream = stream_metric_csv(spark, root, max_files_per_trigger=1)
    _run(monitors.monitor_windows_live(stream, MODEL, out, ckpt, watermark="0 seconds",
                                       trigger={"availableNow": True}))
    got = sorted((r["window_start"].strftime("%H:%M:%S"), r["cpu"], r["disk"], r["net"], r["status"])
                 for r in spark.read.parquet(out).collect())
    assert got == [("00:00:00", 40.0, 400.0, 500.0, "normal"), ("00:00:01", 90.0, 700.0, 800.0, "anomaly"),
                   ("23:59:58", 15.0, 100.0, 200.0, "normal"), ("23:59:59", 15.0, 100.0, 200.0, "normal")]


def test_window_verdicts_of_a_table(spark, scratch):
    rows = [("h1", t, ts, float(v)) for ts, batch in BATCHES for t, v in batch]
    df = spark.createDataFrame(rows, "host string, type string, ts string, value double") \
        .selectExpr("host", "type", "CAST(ts AS TIMESTAMP) AS ts", "value")
    got = sorted((r["window_start"].strftime("%H:%M:%S"), r["cpu"], r["disk"], r["net"], r["status"])
                 for r in reading_jobs.window_verdicts(df, MODEL, "3 seconds", "1 second").collect())
    assert got == [("00:00:00", 40.0, 400.0, 500.0, "normal"), ("00:00:01", 90.0, 700.0, 800.0, "anomaly"),
                   ("00:00:02", 65.0, 400.0, 800.0, "anomaly"), ("00:00:03", 40.0, 100.0, None, "incomplete"),
                   ("00:00:04", 40.0, 100.0, None, "incomplete"),
                   ("23:59:58", 15.0, 100.0, 200.0, "normal"), ("23:59:59", 15.0, 100.0, 200.0, "normal")]


def test_malformed_timed_rows_stay_null(spark, scratch):
    root = os.path.join(scratch, "feed")
    folder = os.path.join(root, "host=h1", "feed=stream_cpu")
    os.makedirs(folder)
    with open(os.path.join(folder, "x.csv"), "w") as f:
        f.write("cpu,2024-01-01 00:00:00,value\ncpu,bad,20\ncpu,5.0\ndisk,2024-01-01 00:00:00,1,extra")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _run(monitors.copy_stream(stream_metric_csv(spark, root), out, ckpt, trigger={"availableNow": True}))
    got = sorted(((r["type"], r["ts"] is None, r["value"]) for r in spark.read.parquet(out).collect()),
                 key=repr)
    assert got == sorted([("cpu", False, None), ("cpu", True, 20.0), ("cpu", True, None), ("disk", False, 1.0)],
                         key=repr)


def test_live_batch_monitor_job_with_saved_model(spark, scratch):
    from metricwatch.plans import jobs
    from metricwatch.sources.models import save_model

    root, out, ckpt, model_path = (os.path.join(scratch, p) for p in ("feed", "out", "ckpt", "model"))
    save_model(spark, MODEL, model_path)
    for i in range(3):
        _land(root, i, timed=False)
    query = jobs.monitor_feed_batches(spark, root, model_path, out, ckpt)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted((r["cpu"], r["disk"], r["net"], r["status"]) for r in read_batches(spark, out).collect())
    assert got == sorted([(15.0, 100.0, 200.0, "normal"), (90.0, 700.0, 800.0, "anomaly"),
                          (40.0, 100.0, None, "incomplete")])


def test_timed_feed_times_are_utc_in_any_session(spark, scratch):
    root, out, ckpt = (os.path.join(scratch, p) for p in ("feed", "out", "ckpt"))
    _land(root, 0)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        _run(monitors.copy_stream(stream_metric_csv(spark, root), out, ckpt, trigger={"availableNow": True}))
        stamps = {r["t"] for r in spark.read.parquet(out).selectExpr("unix_seconds(ts) AS t").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert stamps == {BASE}


def test_replayed_batch_realerts_without_duplicating_rows(spark, scratch):
    root, out, ckpt, alerts = (os.path.join(scratch, p) for p in ("feed", "out", "ckpt", "alerts"))
    # Land the anomalous batch last, so it is the one a crash leaves uncommitted.
    for order, index in enumerate((0, 2, 1)):
        ts, rows = BATCHES[index]
        folder = os.path.join(root, "host=h1", "feed=mixed")
        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, f"b{index}.csv")
        with open(path, "w") as f:
            f.write("\n".join(f"{t},{v}" for t, v in rows))
        os.utime(path, (BASE + 3 * order, BASE + 3 * order))
    calls = []
    table = AlertTable(alerts)

    def hook(anomalies, batch_id):
        calls.append((batch_id, anomalies.count()))
        table(anomalies, batch_id)

    def run():
        lines = stream_text_lines(spark, root, max_files_per_trigger=1).drop("file_block_start", "file_path")
        _run(monitors.monitor_batches(lines, MODEL, out, ckpt, on_alert=hook, trigger={"availableNow": True}))

    run()
    for name in ("2", ".2.crc"):
        path = os.path.join(ckpt, "commits", name)
        if os.path.exists(path):
            os.remove(path)
    run()
    assert calls == [(0, 0), (1, 0), (2, 1), (2, 1)]
    assert read_batches(spark, out).count() == 3
    assert [r["batch_id"] for r in read_batches(spark, alerts).collect()] == [2]


def test_rows_of_other_tags_advance_the_watermark(spark, scratch):
    root, out, ckpt = (os.path.join(scratch, p) for p in ("feed", "out", "ckpt"))
    schema = "host string, type string, ts timestamp, value double"
    batches = [[("h1", "mem", "2024-01-01 01:00:00", 1.0)], [("h1", "cpu", "2024-01-01 00:00:00", 5.0)],
               [("h1", "cpu", "2024-01-01 01:00:00", 7.0)], [("h1", "mem", "2024-01-01 03:00:00", 1.0)]]
    for rows in batches:
        frame = spark.createDataFrame(rows, "host string, type string, ts string, value double")
        frame.withColumn("ts", frame.ts.cast("timestamp")).coalesce(1).write.mode("append").parquet(root)
        _run(monitors.window_means_live(spark.readStream.schema(schema).parquet(root), out, ckpt,
                                        trigger={"availableNow": True}))
    assert {r["mean"] for r in spark.read.parquet(out).collect()} == {7.0}


def test_a_replay_without_rows_clears_its_batch(spark, scratch):
    from metricwatch.streaming.sink import write_batch

    rows = spark.range(3)
    write_batch(rows, scratch + "/t", 0)
    write_batch(rows, scratch + "/t", 1)
    write_batch(rows.where("id > 5"), scratch + "/t", 1)
    assert spark.read.parquet(scratch + "/t").groupBy("batch_id").count().collect() == [(0, 3)]
    write_batch(rows.where("id > 5"), scratch + "/none", 0)
    assert spark.read.parquet(scratch + "/none").count() == 0
