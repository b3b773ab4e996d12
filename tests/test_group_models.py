"""k-means models by group: the laws of a fit, and what a fleet of very different groups gives."""

import math
import os
from collections import Counter

import pytest

from metricwatch.operators import group_kmeans
from metricwatch.plans import model_jobs
from metricwatch.sources.models import load_group_models, save_group_models

FEATURES = ["x", "y"]


def distance(point, centre):
    return math.sqrt(sum((point[f] - centre[f]) ** 2 for f in FEATURES))


def check_laws(points, models, k):
    """Every fit has at most k clusters, sizes that add up, and centres that are the means of the nearest points."""
    for group, rows in points.items():
        centres = models[group].centres
        assert len(centres) <= min(k, len({(r["x"], r["y"]) for r in rows}))
        near = [min(range(len(centres)), key=lambda i: distance(row, centres[i])) for row in rows]
        sizes = Counter(near)
        assert [c["size"] for c in centres] == [sizes[i] for i in range(len(centres))]
        assert models[group].normal == max(sizes, key=lambda i: (sizes[i], -i))
        for i, centre in enumerate(centres):
            for f in FEATURES:
                mean = sum(r[f] for r, n in zip(rows, near) if n == i) / sizes[i]
                assert math.isclose(mean, centre[f], rel_tol=2e-4)


@pytest.fixture(scope="module")
def fleet(spark):
    """Made-up groups: two clouds, one value only, fewer values than clusters, one without a name."""
    points = {"web": [{"x": 10.0 * (i % 2) + i % 7 / 10 + 1, "y": i % 5 / 10 + 1} for i in range(70)],
              "idle": [{"x": 0.0, "y": 0.0}] * 9,
              "few": [{"x": float(i % 2), "y": 5.0} for i in range(5)],
              None: [{"x": -float(i * i), "y": float(i)} for i in range(12)]}
    rows = [(group, r["x"], r["y"]) for group, rows in points.items() for r in rows]
    return points, spark.createDataFrame(rows, "host_group string, x double, y double")


@pytest.mark.parametrize("start", [4, 1000])
def test_each_group_has_its_own_fit(fleet, monkeypatch, start):
    monkeypatch.setattr(group_kmeans, "START_VALUES", start)
    points, df = fleet
    models = {r.host_group: r for r in group_kmeans.fit_groups(df, ["host_group"], FEATURES, k=3).collect()}
    assert set(models) == set(points) and all(m.converged for m in models.values())
    check_laws(points, models, 3)
    # Settled groups drop out while others go on.
    assert models["idle"].iterations == group_kmeans.STEPS_TOGETHER


def test_steps_are_bounded(fleet):
    models = group_kmeans.fit_groups(fleet[1], ["host_group"], FEATURES, k=3, max_iter=1).collect()
    assert len(models) == 4 and all(m.iterations == 1 for m in models) and not all(m.converged for m in models)


def test_saved_models_score_by_feature_name(spark, fleet, scratch):
    df = fleet[1]
    models = group_kmeans.fit_groups(df, ["host_group"], FEATURES, k=2)
    save_group_models(models, ["host_group"], ["y", "x"], f"{scratch}/models")
    loaded = load_group_models(spark, f"{scratch}/models", ["host_group"], FEATURES)
    got = group_kmeans.score_groups(df, loaded, ["host_group"], FEATURES, k=2)
    want = group_kmeans.score_groups(df, models, ["host_group"], FEATURES, k=2)
    assert got.count() == df.count() and got.exceptAll(want).isEmpty()
    assert group_kmeans.group_costs(got, ["host_group"]).where("host_group = 'idle'").first()["size"] == 9
    with pytest.raises(FileExistsError):
        save_group_models(models, ["host_group"], FEATURES, f"{scratch}/models")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_host_models_of_the_training_table(spark, data_root, folder):
    scored = model_jobs.host_models(spark, os.path.join(data_root, folder)).collect()
    points = spark.read.parquet(os.path.join(data_root, folder, "group_training_points.parquet"))
    assert len(scored) == len({r.point_id for r in scored}) == points.count()
    clusters = Counter((r.host_group, r.cluster) for r in scored)
    for r in scored:
        largest = max(n for (group, _), n in clusters.items() if group == r.host_group)
        assert r.status == "anomaly" or clusters[r.host_group, r.cluster] == largest
