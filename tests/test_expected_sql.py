"""Each table job equals the SQL statement of its expected result, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from metricwatch.plans import archive_jobs, event_jobs, model_jobs, reading_jobs
from tests.compare import assert_same_rows, spark_rows

TABLES = ["readings", "feed_lines", "archive_files", "archive_lines", "training_points", "models", "centroids",
          "events"]

CASES = {
    "events_hourly_verdicts": (event_jobs.events_hourly_verdicts, event_jobs.EVENTS_HOURLY_VERDICTS_SQL),
    "filter_known_metrics": (reading_jobs.filter_known_metrics, reading_jobs.FILTER_KNOWN_METRICS_SQL),
    "mean_by_metric": (reading_jobs.mean_by_metric, reading_jobs.MEAN_BY_METRIC_SQL),
    "mean_of_means": (reading_jobs.mean_of_means, reading_jobs.MEAN_OF_MEANS_SQL),
    "tumbling_means_hourly": (reading_jobs.tumbling_means_hourly, reading_jobs.TUMBLING_MEANS_HOURLY_SQL),
    "sliding_means": (reading_jobs.sliding_means, reading_jobs.SLIDING_MEANS_SQL),
    "to_feature_row": (reading_jobs.to_feature_row, reading_jobs.TO_FEATURE_ROW_SQL),
    "check_completeness": (reading_jobs.check_completeness, reading_jobs.CHECK_COMPLETENESS_SQL),
    "monitor_windows_hourly": (reading_jobs.monitor_windows_hourly, reading_jobs.MONITOR_WINDOWS_HOURLY_SQL),
    "monitor_windows": (reading_jobs.monitor_windows, reading_jobs.MONITOR_WINDOWS_SQL),
    "anomaly_hours_by_host": (reading_jobs.anomaly_hours_by_host, reading_jobs.ANOMALY_HOURS_BY_HOST_SQL),
    "alert_episodes": (reading_jobs.alert_episodes, reading_jobs.ALERT_EPISODES_SQL),
    "explain_anomalies": (reading_jobs.explain_anomalies, reading_jobs.EXPLAIN_ANOMALIES_SQL),
    "monitor_drift": (reading_jobs.monitor_drift, reading_jobs.MONITOR_DRIFT_SQL),
    "flag_anomalies": (reading_jobs.flag_anomalies_daily, reading_jobs.FLAG_ANOMALIES_DAILY_SQL),
    "readings_quality_report": (reading_jobs.readings_quality_report, reading_jobs.READINGS_QUALITY_REPORT_SQL),
    "late_readings": (reading_jobs.late_readings, reading_jobs.LATE_READINGS_SQL),
    "parse_metric_lines": (reading_jobs.parse_metric_lines, reading_jobs.PARSE_METRIC_LINES_SQL),
    "invalid_lines": (reading_jobs.invalid_lines, reading_jobs.INVALID_LINES_SQL),
    "feed_quality_report": (reading_jobs.feed_quality_report, reading_jobs.FEED_QUALITY_REPORT_SQL),
    "scan_metric_archive": (archive_jobs.scan_metric_archive, archive_jobs.SCAN_METRIC_ARCHIVE_SQL),
    "classify_by_path": (archive_jobs.classify_by_path, archive_jobs.CLASSIFY_BY_PATH_SQL),
    "classify_by_full_path": (archive_jobs.classify_by_full_path, archive_jobs.CLASSIFY_BY_FULL_PATH_SQL),
    "extract_value_field": (archive_jobs.extract_value_field, archive_jobs.EXTRACT_VALUE_FIELD_SQL),
    "scan_series": (archive_jobs.scan_series, archive_jobs.SCAN_SERIES_SQL),
    "series_lengths": (archive_jobs.series_lengths, archive_jobs.SERIES_LENGTHS_SQL),
    "align_and_pad": (archive_jobs.align_and_pad, archive_jobs.ALIGN_AND_PAD_SQL),
    "align_and_pad_nulls": (archive_jobs.align_and_pad_nulls, archive_jobs.ALIGN_AND_PAD_NULLS_SQL),
    "zip_by_position": (archive_jobs.zip_by_position, archive_jobs.ZIP_BY_POSITION_SQL),
    "to_long": (archive_jobs.to_long, archive_jobs.TO_LONG_SQL),
    "format_metric_lines": (archive_jobs.format_metric_lines, archive_jobs.FORMAT_METRIC_LINES_SQL),
    "profile_archive": (archive_jobs.profile_archive, archive_jobs.PROFILE_ARCHIVE_SQL),
    "assign_cluster": (model_jobs.assign_cluster, model_jobs.ASSIGN_CLUSTER_SQL),
    "centroid_distance": (model_jobs.centroid_distance, model_jobs.CENTROID_DISTANCE_SQL),
    "clustering_cost": (model_jobs.clustering_cost, model_jobs.CLUSTERING_COST_SQL),
    "cluster_sizes": (model_jobs.cluster_sizes, model_jobs.CLUSTER_SIZES_SQL),
    "normal_cluster": (model_jobs.normal_cluster, model_jobs.NORMAL_CLUSTER_SQL),
    "score_training_points": (model_jobs.score_training_points, model_jobs.SCORE_TRAINING_POINTS_SQL),
    "model_catalog": (model_jobs.model_catalog, model_jobs.MODEL_CATALOG_SQL),
    "scan_feature_table": (model_jobs.scan_feature_table, model_jobs.SCAN_FEATURE_TABLE_SQL),
    "load_model": (model_jobs.load_model, model_jobs.LOAD_MODEL_SQL),
    "write_training_set": (model_jobs.write_training_set, model_jobs.WRITE_TRAINING_SET_SQL),
    "evaluate_saved_models": (model_jobs.evaluate_saved_models, model_jobs.EVALUATE_SAVED_MODELS_SQL),
    "format_timed_lines": (reading_jobs.format_timed_lines, reading_jobs.FORMAT_TIMED_LINES_SQL),
    "export_timed_feeds": (reading_jobs.export_timed_feeds, reading_jobs.EXPORT_TIMED_FEEDS_SQL),
    "export_metric_feeds": (archive_jobs.export_metric_feeds, archive_jobs.EXPORT_METRIC_FEEDS_SQL),
    "write_metric_feeds": (archive_jobs.write_metric_feeds, archive_jobs.WRITE_METRIC_FEEDS_SQL),
    "backtest_models": (model_jobs.backtest_models, model_jobs.BACKTEST_MODELS_SQL),
    "blind_spells": (reading_jobs.blind_spells, reading_jobs.BLIND_SPELLS_SQL),
    "late_verdict_changes": (reading_jobs.late_verdict_changes, reading_jobs.LATE_VERDICT_CHANGES_SQL),
    "save_model": (model_jobs.save_model, model_jobs.SAVE_MODEL_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    got = spark_rows(job(spark, folder))
    want = [tuple(r) for r in con.execute(sql).fetchall()]
    assert_same_rows(got, want, label=name)
