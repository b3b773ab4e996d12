"""One k-means model per group of rows, all fitted together.

Every step labels the points of all groups and averages them by group and
cluster, so a thousand groups take as many Spark jobs as one.  Groups whose
centres have settled drop out of the next steps.  Centres stay in tables; their
number may grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch import METRICS
from metricwatch.session import fresh_dir

#: Steps planned as one Spark job; centres are written and compared after each job.
STEPS_TOGETHER = 2
#: Different values of a group, at most, that its first centres are fitted to.
START_VALUES = 1000
#: The models of up to so many groups are sent to every executor, so a step shuffles no points, only partial means.
SENT_GROUPS = 50_000


def _join_groups(points: DataFrame, models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each point with its group's row of ``models``; NULL is a group like any other."""
    own = models.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = reduce(and_, (points[key].eqNullSafe(own[f"_{key}"]) for key in keys))
    return points.join(own, same).drop(*(f"_{key}" for key in keys))


def _label(points: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Add ``cluster``, the place of the nearest of a row's ``centres`` (the first of equally near ones), and ``squared``."""
    # One SQL text: built from single columns, this expression would take longer to plan than a step takes to run.
    squares = ", ".join(" + ".join(f"power(`{f}` - get(centres, {i}).`{f}`, 2)" for f in features) for i in range(k))
    return (points.withColumn("_squares", F.expr(f"array({squares})")).withColumn("squared", F.array_min("_squares"))
            .withColumn("cluster", F.expr("cast(array_position(_squares, squared) - 1 AS int)")).drop("_squares"))


def _move(points: DataFrame, models: DataFrame, keys: Sequence[str], features: Sequence[str], k: int, send: bool) -> DataFrame:
    """One step: the means and sizes of the points nearest to each centre."""
    models = models.select(*keys, "centres")
    labelled = _label(_join_groups(points, F.broadcast(models) if send else models, keys), features, k)
    means = labelled.groupBy(*keys, "cluster").agg(*(F.avg(f).alias(f) for f in features), F.count("*").alias("size"))
    return means.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("cluster", *features, "size"))).alias("centres"))


def _settled(features: Sequence[str], rel: float) -> Column:
    """No cluster has lost all its points and every centre is the mean of its points."""
    close = " AND ".join(f"abs(p.centres.`{f}` - p.moved.`{f}`) <= {rel} * greatest(abs(p.centres.`{f}`), abs(p.moved.`{f}`))"
                         for f in features)
    return F.expr(f"size(centres) = size(moved) AND forall(arrays_zip(centres, moved), p -> {close})")


def _first_centres(points: DataFrame, keys: Sequence[str], features: Sequence[str], k: int, seed: int, max_iter: int) -> DataFrame:
    """Centres fitted to at most START_VALUES different values of each group, from k of them drawn by a seeded hash.

    They are where the steps over all rows begin, so those are few.
    """
    values = points.groupBy(*keys, *features).agg(F.count("*").alias("size")).withColumn("_draw", F.xxhash64(F.lit(seed), *features))
    drawn = values.withColumn("cluster", F.row_number().over(Window.partitionBy(*keys).orderBy("_draw", *features)))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("cluster")
        at, weight = group[features].to_numpy(), group["size"].to_numpy()
        centres = at[:k]
        for _ in range(max_iter):
            near = np.argmin(sum((at[:, [j]] - centres[:, j]) ** 2 for j in range(at.shape[1])), axis=1)
            sizes = np.bincount(near, weight)
            sums = np.stack([np.bincount(near, weight * at[:, j]) for j in range(at.shape[1])], axis=1)
            moved = sums[sizes > 0] / sizes[sizes > 0, None]
            if moved.shape == centres.shape and np.allclose(moved, centres, rtol=1e-9, atol=0):
                break
            centres = moved
        fitted = pd.DataFrame(centres, columns=features).assign(cluster=range(len(centres)), size=0)
        return fitted.assign(**{key: group[key].iloc[0] for key in keys})[group.columns]

    features = list(features)
    drawn = drawn.where(F.col("cluster") <= START_VALUES).select(*keys, *features, "cluster", "size")
    fitted = drawn.groupBy(*keys).applyInPandas(fit, drawn.schema)
    return fitted.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("cluster", *features, "size"))).alias("centres"))


def fit_groups(df: DataFrame, keys: Sequence[str], features: Sequence[str] = METRICS, k: int = 10, max_iter: int = 1000,
               seed: int = 42, rel: float = 1e-4) -> DataFrame:
    """Euclidean k-means on the raw features of each group by itself.

    One row per group: its ``keys``, ``centres`` (an array, by label, of the
    features and the ``size`` of the cluster), ``normal`` (the label of the
    largest cluster, the lowest of equally large ones), ``iterations`` and
    ``converged``.  A group has at most ``k`` clusters and never more than
    it has different points; clusters without points are left out.  Features
    must not be NULL.  ``seed`` decides the start.
    """
    points = df.select(*keys, *(F.col(f).cast("double").alias(f) for f in features)).persist(StorageLevel.MEMORY_AND_DISK)
    root = fresh_dir(df.sparkSession, "group-steps")
    try:
        starts = fresh_dir(df.sparkSession, "group-starts")
        _first_centres(points, keys, features, k, seed, max_iter).write.parquet(starts)
        now, steps = df.sparkSession.read.parquet(starts), 0
        send = now.count() <= SENT_GROUPS
        while True:
            ahead = min(STEPS_TOGETHER, max_iter - steps)
            for _ in range(ahead - 1):
                now = _move(points, now, keys, features, k, send)
            moved = _move(points, now, keys, features, k, send).withColumnRenamed("centres", "moved")
            steps += ahead
            _join_groups(now, moved, keys).withColumn("converged", _settled(features, rel)) \
                .write.parquet(f"{root}/iterations={steps}")
            state = df.sparkSession.read.parquet(f"{root}/iterations={steps}")
            now = state.where("NOT converged").select(*keys, F.col("moved").alias("centres"))
            if steps >= max_iter or now.isEmpty():
                break
    finally:
        points.unpersist()
    last = df.sparkSession.read.parquet(root).where(F.col("converged") | (F.col("iterations") == steps))
    centre = lambda m: F.struct(*(F.get("centres", m["cluster"])[f].alias(f) for f in features), m["size"].alias("size"))
    sizes = F.transform("centres", lambda c: c["size"])
    return (last.withColumn("centres", F.transform("moved", centre))
            .withColumn("normal", (F.array_position(sizes, F.array_max(sizes)) - 1).cast("int"))
            .select(*keys, "centres", "normal", "iterations", "converged"))


def score_groups(df: DataFrame, models: DataFrame, keys: Sequence[str], features: Sequence[str] = METRICS,
                 k: int = 10) -> DataFrame:
    """Add ``cluster``, ``distance`` and ``status`` (normal or anomaly) by the model of each row's own group.

    Rows of groups without a model are left out.
    """
    scored = _label(_join_groups(df, models.select(*keys, "centres", "normal"), keys), features, k)
    return (scored.withColumn("distance", F.sqrt("squared"))
            .withColumn("status", F.when(F.col("cluster") == F.col("normal"), "normal").otherwise("anomaly"))
            .drop("centres", "normal", "squared"))


def group_costs(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group and cluster: ``size``, ``sum_distance`` and ``sum_squared_distance``."""
    return scored.groupBy(*keys, "cluster").agg(F.count("*").alias("size"), F.sum("distance").alias("sum_distance"),
                                                F.sum(F.col("distance") * F.col("distance")).alias("sum_squared_distance"))
