"""What large tables rely on: which rows a job sends between tasks."""

import datetime as dt

import pytest

from metricwatch.operators import group_kmeans
from metricwatch.operators.quality import readings_quality_report
from metricwatch.plans import reading_jobs
from metricwatch.schemas import READINGS


@pytest.fixture(scope="module")
def readings(spark):
    at = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i // 2, "h", "cpu", at, 1.0, "f", at) for i in range(6)], READINGS)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_group_models_go_to_the_points(spark):
    points = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0)], "g string, x double")
    models = points.groupBy("g").agg({"x": "min"}).selectExpr("g", "array(named_struct('cluster', 0, 'x', `min(x)`, 'size', 0L)) AS centres")
    moved = group_kmeans._move(points, models, ["g"], ["x"], 1, True)
    assert "BroadcastHashJoin" in plan(moved) and "SortMergeJoin" not in plan(moved)
    assert {(r.g, r.centres[0].x) for r in moved.collect()} == {("a", 2.0), ("b", 5.0)}


def test_quality_report_counts_ids_after_dealing_them(readings):
    report = readings_quality_report(readings)
    assert "hashpartitioning(host" in plan(report).rsplit("HashAggregate", 1)[1]
    assert [(r.n_rows, r.n_repeated, r.n_late) for r in report.collect()] == [(6, 3, 0)]


def test_exported_lines_get_their_ids_without_a_join(spark, readings, tmp_path):
    readings.write.parquet(f"{tmp_path}/readings.parquet")
    exported = reading_jobs.export_timed_feeds(spark, str(tmp_path), out_root=f"{tmp_path}/feeds")
    assert "Join" not in plan(exported)
    assert sorted(r.reading_id for r in exported.collect()) == [0, 0, 1, 1, 2, 2]
