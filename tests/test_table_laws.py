"""Laws of the jobs whose rows are not fixed: k-means fits and the sampled training set."""

import os

import numpy as np

from metricwatch.plans import archive_jobs, model_jobs
from metricwatch.sources.tables import read_table


def _points(spark, folder):
    return np.array([tuple(r) for r in read_table(spark, folder, "training_points").select("cpu", "disk", "net")
                     .collect()])


def _check_fit(rows, points, k):
    centres = np.array([r["center"] for r in rows])
    sizes = np.array([r["size"] for r in rows])
    assert len(rows) <= k and [r["cluster"] for r in rows] == list(range(len(rows)))
    assert sizes.sum() == len(points)
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    labels = d.argmin(axis=1)
    assert (np.bincount(labels, minlength=len(rows)) == sizes).all()
    for i in range(len(rows)):
        mean = points[labels == i].mean(axis=0)
        assert np.allclose(centres[i], mean, rtol=1e-4, atol=1e-9)


def test_fit_kmeans_laws_on_the_training_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = sorted(model_jobs.fit_kmeans(spark, folder).collect(), key=lambda r: r["cluster"])
    _check_fit(rows, _points(spark, folder), 10)


def test_train_baseline_marks_the_largest_cluster(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    report = {}
    rows = sorted(model_jobs.train_baseline(spark, folder, report=report).collect(), key=lambda r: r["cluster"])
    _check_fit(rows, _points(spark, folder), 10)
    normal = [r for r in rows if r["is_normal"]]
    assert len(normal) == 1
    best = max(rows, key=lambda r: (r["size"], -r["cluster"]))
    assert normal[0]["cluster"] == best["cluster"]
    assert report["sum_squared_distance"] > 0 and report["sum_distance"] > 0


def test_training_set_laws(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = archive_jobs.build_training_set(spark, folder).collect()
    assert sorted(r["pos"] for r in rows) == list(range(5000))
    cands = {}
    for r in archive_jobs.classify_by_path(spark, folder).where("raw_value IS NOT NULL").collect():
        cands.setdefault(r["type"], []).append(r["raw_value"])
    from collections import Counter
    for m in ("cpu", "disk", "net"):
        drawn, pool = Counter(r[m] for r in rows), Counter(cands[m])
        assert all(pool[v] >= n for v, n in drawn.items()), m
    again = archive_jobs.build_training_set(spark, folder).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
