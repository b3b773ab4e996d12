"""Plan checks: no Python in the plans, filters and projections reach the scan, no global sort."""

import os

import pytest

from metricwatch.plans import archive_jobs, event_jobs, model_jobs, reading_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [event_jobs.events_hourly_verdicts, reading_jobs.monitor_windows_hourly, reading_jobs.monitor_windows,
        reading_jobs.flag_anomalies_daily, reading_jobs.parse_metric_lines, reading_jobs.readings_quality_report,
        reading_jobs.late_readings, archive_jobs.scan_metric_archive, archive_jobs.align_and_pad,
        archive_jobs.sample_exact, model_jobs.score_training_points, model_jobs.evaluate_saved_models,
        reading_jobs.format_timed_lines]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_tag_filter_and_columns_reach_the_scan(spark, folder):
    plan = _plan(reading_jobs.mean_by_metric(spark, folder))
    assert "PushedFilters: [IsNotNull(type)]" in plan
    assert "ReadSchema: struct<host:string,type:string,value:double>" in plan
    known = _plan(reading_jobs.filter_known_metrics(spark, folder))
    assert "In(type" in known


def test_hourly_verdicts_read_only_what_they_need(spark, folder):
    plan = _plan(reading_jobs.monitor_windows_hourly(spark, folder))
    assert "ReadSchema: struct<host:string,type:string,ts:timestamp,value:double>" in plan
    assert plan.count("Exchange") == 1


def test_sampling_never_sorts_a_whole_metric(spark, folder):
    plan = _plan(archive_jobs.sample_exact(spark, folder, n=100))
    # The rank runs after the hash cut: the filter sits below the exchange that feeds the window.
    exchange = plan.index("Exchange hashpartitioning(type")
    assert "xxhash64" in plan[exchange:]
