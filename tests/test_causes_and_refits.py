"""Explained anomalies on hand-made hours, and models fitted again from their old centres."""

from datetime import datetime, timezone

import numpy as np
import pytest

from metricwatch.operators.causes import explain_anomalies
from metricwatch.operators.clustering import CentroidModel
from metricwatch.operators.kmeans import refit_kmeans
from metricwatch.operators.series import finite_candidates
from metricwatch.plans import model_jobs, reading_jobs

MODEL = CentroidModel(("net", "cpu", "disk"), (0, 1), ((30.0, 10.0, 20.0), (90.0, 90.0, 90.0)), (5, 2)).with_normal()


def at(hour, minute):
    return datetime(2024, 3, 4, hour, minute, tzinfo=timezone.utc)


def test_the_reading_behind_an_anomaly_is_named(spark):
    usual = {"cpu": 10.0, "disk": 20.0, "net": 30.0}
    rows = [(h * 100 + i * 10 + n, "h", metric, at(h, n), value) for h in range(5) for i, (metric, value) in enumerate(usual.items())
            for n in range(2) if (h, metric) != (3, "net")]
    rows += [(900, "h", "cpu", at(1, 9), 900.0)] * 2                                        # one reading, delivered twice
    rows += [(910, "h", "disk", at(2, 9), 700.0), (909, "h", "disk", at(2, 9), 700.0)]      # either alone would be enough
    rows += [(920, "h", "net", at(3, 1), 900.0)]                                            # the hour's only net reading
    rows += [(930, "h", "mem", at(4, 1), 9e9), (931, "h", "cpu", None, 9e9), (932, "h", "cpu", at(4, 3), None)]
    readings = spark.createDataFrame(rows, "reading_id long, host string, type string, ts timestamp, value double")
    verdicts = reading_jobs.window_verdicts(readings, MODEL, "1 hour")
    got = [(r.window_start.minute, r.metric, r.mean, r.expected, r.reading_id, r.reading_value, r.one_off)
           for r in explain_anomalies(verdicts, readings, MODEL).orderBy("window_start").collect()]
    assert got == [(0, "cpu", 455.0, 10.0, 900, 900.0, True), (0, "disk", 360.0, 20.0, 909, 700.0, False),
                   (0, "net", 900.0, 30.0, 920, 900.0, False)]


def test_only_plain_finite_numbers_are_drawn_for_training(spark):
    texts = ["1", "-2.5", "3e2", "1.5d", ".5", "5.", "NaN", "Infinity", "1e999", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "raw_value string")
    assert [r.raw_value for r in finite_candidates(rows).collect()] == ["1", "-2.5", "3e2"]


def test_k_sweep_reports_every_k(spark, scratch):
    values = np.array([float(i // 10 * 100 + i % 3) for i in range(40)])
    spark.createDataFrame([(i, v, v, v) for i, v in enumerate(values.tolist())], "point_id long, cpu double, disk double, net double") \
        .write.parquet(f"{scratch}/training_points.parquet")
    rows = model_jobs.k_sweep(spark, scratch, range(2, 5)).orderBy("k").collect()
    assert [r.k for r in rows] == [2, 3, 4] and all(2 <= r.n_centers <= r.k and r.converged for r in rows)
    assert all(0 < r.sum_squared_distance < 3 * len(values) * values.var() for r in rows)


def test_refit_matches_plain_rounds(spark):
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(c, 3, size=(n, 3)) for c, n in ((10, 60), (50, 90), (80, 30))])
    old = CentroidModel(("net", "cpu", "disk"), (0, 1, 2, 3), ((12.0,) * 3, (30.0,) * 3, (60.0,) * 3, (9e3,) * 3), (9, 1, 1, 1))
    centres, moved = np.array(old.centers), 1.0
    while moved > 1e-4:
        nearest = np.linalg.norm(points[:, None] - centres, axis=2).argmin(axis=1)
        new = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        centres, moved = new, np.linalg.norm(new - centres, axis=1).max()
    gaps = np.linalg.norm(points[:, None] - centres, axis=2)
    got = refit_kmeans(spark.createDataFrame(points.tolist(), "net double, cpu double, disk double"), old)
    assert np.allclose(got.model.centers, centres) and got.model.features == old.features
    assert got.model.sizes == tuple(np.bincount(gaps.argmin(axis=1), minlength=4)) and got.model.sizes[3] == 0
    assert got.model.normal == int(np.argmax(got.model.sizes)) and got.moved[3] == 0
    assert np.isclose(got.sum_distance, gaps.min(axis=1).sum())


def test_refreshed_model_is_saved_once(spark, data_root, scratch):
    report = {}
    folder, path = f"{data_root}/sf0.001", f"{scratch}/refreshed"
    rows = model_jobs.refresh_model(spark, folder, model_path=path, report=report).collect()
    assert sum(r["size"] for r in rows) == spark.read.parquet(f"{folder}/training_points.parquet").count()
    assert [r.cluster for r in rows if r.is_normal] == [model_jobs.load_saved_model(spark, path).normal]
    assert report["path"] == path and report["sum_distance"] > 0
    with pytest.raises(FileExistsError):
        model_jobs.refresh_model(spark, folder, model_path=path)
    with pytest.raises(LookupError):
        model_jobs.refresh_model(spark, folder, model_id=-1)
