"""Fitting k-means on unscaled metric features with ``pyspark.ml``.

Spark's distributed Lloyd iterations do the fit.  The result is then settled
with a few more Lloyd steps written as DataFrame aggregates until every centre
is the mean of the points nearest to it, so the returned centres, sizes and
labels agree exactly with how ``clustering.nearest_centre`` scores points.
Empty clusters are dropped and the rest relabelled 0, 1, ... in order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import dist

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch import METRICS
from metricwatch.operators.clustering import CentroidModel, nearest_centre


@dataclass(frozen=True)
class FitResult:
    model: CentroidModel
    iterations: int
    converged: bool
    settle_steps: int


def _cluster_stats(points: DataFrame, model: CentroidModel, cols: Sequence[str]):
    scored = nearest_centre(points, model, distance_col=None)
    stats = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(c) for c in cols])
    return {int(r["cluster"]): (int(r["size"]), tuple(float(r[c]) for c in cols)) for r in stats.collect()}


def _close(a: Sequence[float], b: Sequence[float], rel: float) -> bool:
    return all(abs(x - y) <= rel * max(1.0, abs(x), abs(y)) for x, y in zip(a, b))


@dataclass(frozen=True)
class Refit:
    """A model fitted again from its old centres; ``moved`` is each centre's way, in the order of its labels."""

    model: CentroidModel
    moved: tuple[float, ...]
    rounds: int
    sum_distance: float
    sum_squared_distance: float


def refit_kmeans(df: DataFrame, old: CentroidModel, tol: float = 1e-4, max_rounds: int = 1000) -> Refit:
    """Move a model's centres to fit ``df``, keeping their labels and feature order.

    Every round assigns the points to their nearest centre and moves each
    centre to the mean of its points; a centre without points stays.  The last
    round is the first that moves no centre by more than ``tol``.  Nothing is
    drawn at random, so equal rows give equal models.  The normal cluster is
    the largest one of the new model.
    """
    points = df.select(*(F.col(c).cast("double").alias(c) for c in old.features)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model, rounds, step = replace(old, sizes=()), 0, float("inf")
        while step > tol and rounds < max_rounds:
            means = {label: mean for label, (_, mean) in _cluster_stats(points, model, old.features).items()}
            centers = tuple(means.get(label, center) for label, center in zip(model.labels, model.centers))
            step = max(map(dist, model.centers, centers))
            model, rounds = replace(model, centers=centers), rounds + 1
        scored = nearest_centre(points, model, squared_col="squared").groupBy("cluster").agg(
            F.count("*").alias("size"), F.sum("distance").alias("distance"), F.sum("squared").alias("squared")).collect()
    finally:
        points.unpersist()
    sizes = {r["cluster"]: r["size"] for r in scored}
    model = replace(model, sizes=tuple(sizes.get(label, 0) for label in model.labels)).with_normal()
    return Refit(model, tuple(map(dist, old.centers, model.centers)), rounds, sum(r["distance"] for r in scored),
                 sum(r["squared"] for r in scored))


def fit_kmeans(df: DataFrame, cols: Sequence[str] = METRICS, k: int = 10, max_iter: int = 1000,
               seed: int | None = None, tol: float = 1e-4, init_mode: str = "random",
               settle_rel: float = 1e-4, persist: bool = True) -> FitResult:
    """Euclidean k-means with random initial centres on the raw feature columns.

    The points are persisted for the iterations and released afterwards
    (``persist=False`` when the caller already holds them persisted).  A fit
    may return fewer than k centres (repeated values make repeated starts).
    ``max_iter`` bounds all steps together; ``converged`` says whether every
    centre is the mean of its points within ``settle_rel``.
    """
    cols = list(cols)
    points = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    if persist:
        points = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vectors = VectorAssembler(inputCols=cols, outputCol="__features").transform(points)
        km = KMeans(k=k, maxIter=max_iter, tol=tol, initMode=init_mode, featuresCol="__features",
                    predictionCol="__prediction")
        if seed is not None:
            km = km.setSeed(int(seed))
        fitted = km.fit(vectors)
        iterations = int(fitted.summary.numIter)
        centers = [tuple(float(x) for x in c) for c in fitted.clusterCenters()]
        model = CentroidModel(features=tuple(cols), labels=tuple(range(len(centers))), centers=tuple(centers))
        steps = 0
        while True:
            stats = _cluster_stats(points, model, cols)
            labels = sorted(stats)
            means = [stats[lab][1] for lab in labels]
            current = [model.centers[model.labels.index(lab)] for lab in labels]
            settled = len(labels) == len(model.labels) and all(
                _close(m, c, settle_rel) for m, c in zip(means, current))
            if settled or iterations + steps >= max_iter:
                final = CentroidModel(features=tuple(cols), labels=tuple(range(len(labels))),
                                      centers=tuple(current), sizes=tuple(stats[lab][0] for lab in labels),
                                      k=k)
                break
            model = CentroidModel(features=tuple(cols), labels=tuple(range(len(labels))), centers=tuple(means))
            steps += 1
        return FitResult(final.with_normal(None), iterations, settled, steps)
    finally:
        if persist:
            points.unpersist()
