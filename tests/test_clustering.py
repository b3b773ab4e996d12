"""Scoring, the model catalog, saving and loading, the strict reader and the k-means laws."""

import os

import pytest
from pyspark.sql import functions as F

from metricwatch.operators import clustering
from metricwatch.operators.clustering import CentroidModel
from metricwatch.operators.kmeans import fit_kmeans
from metricwatch.sources.models import load_model, save_model
from metricwatch.sources.training import read_feature_csv

TWO = CentroidModel(features=("cpu", "disk", "net"), labels=(0, 1),
                    centers=((0.0, 0.0, 0.0), (100.0, 100.0, 100.0)), sizes=(3, 2)).with_normal()


def _points(spark):
    rows = [(1, 3.0, 4.0, 0.0), (2, -3.0, -4.0, 0.0), (3, 0.0, 0.0, 0.0), (4, 100.0, 100.0, 112.0),
            (5, 100.0, 100.0, 88.0)]
    return spark.createDataFrame(rows, "point_id long, cpu double, disk double, net double")


def test_labels_distances_and_sums(spark):
    scored = clustering.centroid_distance(_points(spark), TWO).orderBy("point_id").collect()
    assert [r["cluster"] for r in scored] == [0, 0, 0, 1, 1]
    assert [r["distance"] for r in scored] == [5.0, 5.0, 0.0, 12.0, 12.0]
    cost = clustering.clustering_cost(_points(spark), TWO).collect()[0]
    assert (cost["sum_distance"], cost["sum_squared_distance"]) == (34.0, 338.0)
    sizes = {r["cluster"]: r["size"] for r in clustering.cluster_sizes(_points(spark), TWO).collect()}
    assert sizes == {0: 3, 1: 2}
    assert TWO.normal == 0 and TWO.normal_source == "largest"


def test_exact_tie_goes_to_lowest_label(spark):
    df = spark.createDataFrame([(50.0, 50.0, 50.0)], "cpu double, disk double, net double")
    assert clustering.assign_cluster(df, TWO).collect()[0]["cluster"] == 0
    swapped = CentroidModel(features=TWO.features, labels=(1, 0), centers=tuple(reversed(TWO.centers)))
    assert clustering.assign_cluster(df, swapped).collect()[0]["cluster"] == 0


def test_features_bound_by_name(spark):
    net_first = CentroidModel(features=("net", "cpu", "disk"), labels=(0, 1),
                              centers=((200.0, 10.0, 20.0), (900.0, 90.0, 80.0)), normal=0)
    df = spark.createDataFrame([(11.0, 19.0, 210.0), (90.0, 80.0, 880.0)], "cpu double, disk double, net double")
    assert [r["cluster"] for r in clustering.assign_cluster(df, net_first).collect()] == [0, 1]


def test_flag_anomalies_statuses(spark):
    rows = [(0.0, 1.0, 1.0), (100.0, 99.0, 100.0), (None, 1.0, 1.0), (float("nan"), 1.0, float("inf"))]
    df = spark.createDataFrame(rows, "cpu double, disk double, net double")
    out = clustering.flag_anomalies(df, TWO).collect()
    assert [r["status"] for r in out] == ["normal", "anomaly", "incomplete", "incomplete"]
    assert [r["missing"] for r in out] == [[], [], ["cpu"], ["cpu", "net"]]
    assert out[2]["cluster"] is None and out[2]["distance"] is None


def _catalog(spark):
    models = spark.createDataFrame(
        [(1, "a", 2, ["cpu", "disk", "net"], None), (2, "b", 3, ["net", "cpu", "disk"], 1),
         (3, "c", 4, ["cpu", "disk", "net"], 9)],
        "model_id long, name string, k int, features array<string>, normal_label int")
    centroids = spark.createDataFrame(
        [(1, 1, 0, [0.0, 0.0, 0.0], 5), (2, 1, 1, [1.0, 1.0, 1.0], 5), (3, 2, 0, [1.0, 2.0, 3.0], 9),
         (4, 2, 1, [4.0, 5.0, 6.0], 1), (5, 3, 0, [0.0, 0.0, 0.0], 1)],
        "centroid_id long, model_id long, cluster int, center array<double>, size long")
    return models, centroids


def test_normal_cluster_and_catalog(spark):
    models, centroids = _catalog(spark)
    got = {r["model_id"]: (r["normal"], r["size"]) for r in clustering.normal_cluster(models, centroids).collect()}
    assert got == {1: (0, 5), 2: (1, 1), 3: (9, None)}
    cat = {r["model_id"]: (r["n_centers"], r["normal_source"])
           for r in clustering.model_catalog(models, centroids).collect()}
    assert cat == {1: (2, "largest"), 2: (2, "hand"), 3: (1, "hand")}
    m2 = clustering.model_from_catalog(models, centroids, 2)
    assert m2.center_by_name(0) == {"net": 1.0, "cpu": 2.0, "disk": 3.0} and m2.normal == 1
    with pytest.raises(LookupError):
        clustering.model_from_catalog(models, centroids, 99)


def test_save_refuses_existing_and_load_round_trips(spark, scratch):
    path = os.path.join(scratch, "model")
    save_model(spark, TWO, path)
    with pytest.raises(FileExistsError):
        save_model(spark, TWO, path)
    back = load_model(spark, path)
    assert back.centers == TWO.centers and back.features == TWO.features and back.normal == 0
    with pytest.raises(FileNotFoundError):
        load_model(spark, os.path.join(scratch, "absent"))


@pytest.mark.parametrize("bad", ["1,x,3", "1,,3", "1,2"])
def test_strict_reader_fails_on_bad_rows(spark, scratch, bad):
    path = os.path.join(scratch, "train.csv")
    with open(path, "w") as f:
        f.write("3,4,0\n-3,-4,0\n" + bad + "\n")
    with pytest.raises(Exception):
        read_feature_csv(spark, path).collect()


def test_strict_reader_accepts_clean_rows(spark, scratch):
    path = os.path.join(scratch, "train.csv")
    with open(path, "w") as f:
        f.write("3,4,0\n-3,-4,0\n0,0,0\n100,100,112\n100,100,88\n")
    assert read_feature_csv(spark, path).count() == 5


def test_fit_kmeans_laws(spark):
    # Three well-separated blobs with repeated values.
    rows = [(float(c + (i % 5)), float(c + (i % 3)), float(2 * c + (i % 4))) for c in (0, 100, 300)
            for i in range(60)]
    df = spark.createDataFrame(rows, "cpu double, disk double, net double")
    result = fit_kmeans(df, k=3, max_iter=100, seed=1)
    model = result.model
    assert len(model.labels) <= 3 and list(model.labels) == list(range(len(model.labels)))
    assert sum(model.sizes) == 180
    scored = clustering.nearest_centre(df, model)
    means = {r["cluster"]: (r["a"], r["b"], r["c"], r["n"]) for r in scored.groupBy("cluster").agg(
        F.avg("cpu").alias("a"), F.avg("disk").alias("b"), F.avg("net").alias("c"), F.count("*").alias("n")).collect()}
    for i, label in enumerate(model.labels):
        a, b, c, n = means[label]
        assert n == model.sizes[i]
        for got, want in zip(model.centers[i], (a, b, c)):
            assert abs(got - want) <= 1e-4 * max(1.0, abs(want))


def test_alert_episodes_merge_back_to_back_hours(spark):
    from metricwatch.operators.quality import alert_episodes

    rows = [("h", f"2024-01-01 0{i}:00:00", f"2024-01-01 0{i + 1}:00:00", s, float(i), c)
            for i, (s, c) in enumerate([("anomaly", 1), ("anomaly", 2), ("normal", 0), ("anomaly", 1),
                                        ("incomplete", None), ("anomaly", 3)])]
    rows.append(("g", "2024-01-01 00:00:00", "2024-01-01 01:00:00", "anomaly", 9.0, 1))
    rows.append(("g", "2024-01-01 02:00:00", "2024-01-01 03:00:00", "anomaly", 1.0, 1))
    df = spark.createDataFrame(rows, "host string, window_start string, window_end string, status string, "
                                     "distance double, cluster int")
    got = sorted((r["host"], r["episode_start"], r["n_windows"], r["peak_distance"], r["clusters"])
                 for r in alert_episodes(df).collect())
    assert got == [("g", "2024-01-01 00:00:00", 1, 9.0, [1]), ("g", "2024-01-01 02:00:00", 1, 1.0, [1]),
                   ("h", "2024-01-01 00:00:00", 2, 1.0, [1, 2]), ("h", "2024-01-01 03:00:00", 1, 3.0, [1]),
                   ("h", "2024-01-01 05:00:00", 1, 5.0, [3])]


def test_distance_quantiles_match_exact_ones(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    pts = [(float(x), 0.0, 0.0) for x in rng.normal(0, 5, 2000)] + [(100.0 + float(x), 100.0, 100.0)
                                                                     for x in rng.normal(0, 2, 500)]
    df = spark.createDataFrame(pts, "cpu double, disk double, net double")
    got = {r["cluster"]: r for r in clustering.distance_quantiles(df, TWO).collect()}
    for label, sel in ((0, slice(0, 2000)), (1, slice(2000, 2500))):
        d = np.array([np.sqrt(sum((a - b) ** 2 for a, b in zip(p, TWO.centers[label]))) for p in pts[sel]])
        row = got[label]
        assert row["n_points"] == len(d) and abs(row["max_distance"] - d.max()) < 1e-9
        assert abs(row["mean_distance"] - d.mean()) < 1e-9
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = np.searchsorted(np.sort(d), row[name], side="right") / len(d)
            assert abs(ranks - q) <= 0.01, (label, name)


def test_iterations_are_bounded(spark):
    from metricwatch.operators.kmeans import fit_kmeans

    points = spark.range(500).selectExpr("rand(1) * 100 AS cpu", "rand(2) * 100 AS disk", "rand(3) * 100 AS net")
    short = fit_kmeans(points, k=8, max_iter=1, seed=1)
    assert short.iterations + short.settle_steps == 1 and not short.converged
    assert fit_kmeans(points, k=8, seed=1).converged
