"""Reports on small hand-made feeds: blind spells, verdicts that late rows change, and models judged on history."""

from datetime import datetime, timezone

from metricwatch.operators import lateness, quality, series
from metricwatch.operators.clustering import CentroidModel
from metricwatch.plans import model_jobs

MODEL = CentroidModel(("cpu", "disk", "net"), (0, 1), ((10.0, 10.0, 10.0), (90.0, 90.0, 90.0)), (5, 2)).with_normal()


def at(hour, minute=0, second=0, day=4):
    return datetime(2024, 3, day, hour, minute, second, tzinfo=timezone.utc)


def plain(value):
    return value.replace(tzinfo=timezone.utc) if isinstance(value, datetime) else value


def test_blind_spells_reach_the_ends_of_the_span(spark):
    # Host a is judged all the time, b falls silent, c starts late and lacks a metric, d never sends a usable row.
    hours = [("a", h, True) for h in range(6)] + [("b", 0, True), ("b", 1, False), ("b", 2, True)] + \
        [("c", 3, False), ("c", 4, True), ("c", 5, True)]
    windows = spark.createDataFrame([(host, at(h), complete) for host, h, complete in hours],
                                    "host string, window_start timestamp, complete boolean")
    hosts = spark.createDataFrame([(h,) for h in "aabccd"], "host string")
    got = {tuple(map(plain, r)) for r in quality.blind_spells(windows, hosts, at(0), at(6)).collect()}
    assert got == {("b", at(1), at(2), 1, 0, 1), ("b", at(3), at(6), 3, 3, 0), ("c", at(0), at(4), 4, 3, 1),
                   ("d", at(0), at(6), 6, 6, 0)}


def test_late_rows_change_a_verdict(spark):
    def rows(host, ts, arrived, **values):
        return [(host, metric, ts, value, arrived) for metric, value in values.items()]

    table = rows("h", at(1), at(1, 5), cpu=10.0, disk=10.0, net=10.0)
    table += rows("h", at(2), at(2, 1), cpu=10.0, disk=10.0, net=10.0)
    # Two hours late: with this reading, the first window's means are nearer to the other centre.
    table += rows("h", at(1), at(3, 1), cpu=400.0)
    # All of this host's rows come too late; rows with other tags or no time are never counted.
    table += rows("silent", at(1, 0, 10), at(3, 2), cpu=1.0, disk=1.0, net=1.0, mem=1.0) + rows("h", None, at(3, 1), cpu=5.0)
    readings = spark.createDataFrame(table, "host string, type string, ts timestamp, value double, arrived_at timestamp")
    got = [tuple(map(plain, r)) for r in lateness.late_verdict_changes(readings, MODEL).orderBy("host", "window_start").collect()]
    seen = [(r[0], r[1], r[3], r[4], r[5], r[6], r[7]) for r in got]
    assert seen[:3] == [("h", at(0, 59, 58 + i) if i < 2 else at(1), 1, "normal", "anomaly", True, 3600.0 - 1 - i) for i in range(3)]
    assert seen[3:] == [("silent", at(1, 0, 8 + i), 3, None, "normal", True, 3600.0 - 11 - i) for i in range(3)]
    assert lateness.late_verdict_changes(readings, MODEL, delay_seconds=3600).isEmpty()


def test_archive_lines_become_timed_readings(spark):
    lines = ["timestamp,value", '"2024-02-01 00:00:00"," 7.5"', "2024-02-01 00:05:00,\t8", "2024-02-30 00:00:00,1", "2024-02-01 00:10,1",
             "2024-02-01 00:15:00,1.5d", "2024-02-01 00:20:00,NaN", "2024-02-01 00:25:00", "", "2024-02-01 00:30:00,9,ok"]
    table = spark.createDataFrame([("h1/cpu_disk.csv", i, line) for i, line in enumerate(lines)],
                                  "file_path string, line_no int, line string")
    got = {(r.host, r.type, plain(r.ts).minute, r.value) for r in series.archive_readings(table).collect()}
    assert got == {("h1", metric, minute, value) for metric in ("cpu", "disk") for minute, value in ((0, 7.5), (5, 8.0), (30, 9.0))}


def test_every_model_judges_the_same_hours(spark, scratch):
    lines = [(f"h1/{name}.csv", i, "timestamp,value" if i == 0 else f"2024-02-01 0{i}:00:00,{value}")
             for name, values in {"cpu": "1 9", "disk": "1 9 5", "network_in": "1 9"}.items()
             for i, value in enumerate(["", *values.split()])]
    tables = {"archive_lines": spark.createDataFrame(lines, "file_path string, line_no int, line string"),
              "models": spark.createDataFrame([(1, "low", 2, ["cpu", "disk", "net"], None), (2, "high", 2, ["net", "disk", "cpu"], 1)],
                                              "model_id long, name string, k int, features array<string>, normal_label int"),
              "centroids": spark.createDataFrame([(m, c, [v] * 3, 5 - c) for m in (1, 2) for c, v in ((0, 1.0), (1, 9.0))],
                                                 "model_id long, cluster int, center array<double>, size long")}
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    got = model_jobs.backtest_models(spark, scratch).orderBy("model_id").collect()
    assert [tuple(r) for r in got] == [(1, "h1", 3, 1, 1, 1, 0.5), (2, "h1", 3, 1, 1, 1, 0.5)]
