"""Saving and loading models.

A saved model is a small Parquet folder, one row per centre, carrying the
feature order and the normal cluster with it, so a scorer binds features by
name and never relies on a hand-copied label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.operators.clustering import CentroidModel
from metricwatch.session import path_exists

MODEL_SCHEMA = ("cluster int, center array<double>, size bigint, features array<string>, normal int, "
                "normal_source string, k int, name string")


def model_frame(spark: SparkSession, model: CentroidModel) -> DataFrame:
    rows = [(int(label), [float(x) for x in model.centers[i]],
             model.sizes[i] if model.sizes else None, list(model.features),
             None if model.normal is None else int(model.normal), model.normal_source, model.k, model.name)
            for i, label in enumerate(model.labels)]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def save_model(spark: SparkSession, model: CentroidModel, path: str) -> None:
    """Save centres, feature order and normal cluster; refuse a location that already exists."""
    if path_exists(spark, path):
        raise FileExistsError(f"model location already exists: {path}")
    model_frame(spark, model).coalesce(1).write.mode("errorifexists").parquet(path)


def read_model_frame(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no model at {path}; train one first")
    return spark.read.parquet(path)


def load_model(spark: SparkSession, path: str) -> CentroidModel:
    """Load a saved model once (its k rows); fails when it is absent."""
    rows = read_model_frame(spark, path).orderBy("cluster").collect()
    if not rows:
        raise FileNotFoundError(f"model at {path} has no centres")
    first = rows[0]
    model = CentroidModel(features=tuple(first["features"]), labels=tuple(int(r["cluster"]) for r in rows),
                          centers=tuple(tuple(r["center"]) for r in rows),
                          sizes=tuple(r["size"] for r in rows), k=first["k"], name=first["name"])
    if first["normal"] is not None:
        return CentroidModel(**{**{f: getattr(model, f) for f in model.__dataclass_fields__},
                                "normal": int(first["normal"]), "normal_source": first["normal_source"]})
    return model.with_normal(None)


def saved_centres(spark: SparkSession, path: str) -> DataFrame:
    """The saved model read back: ``(cluster, center, size, features, normal)``."""
    return read_model_frame(spark, path).select("cluster", "center", "size", "features", "normal")


def save_group_models(models: DataFrame, keys: Sequence[str], features: Sequence[str], path: str) -> None:
    """Save the models of ``fit_groups`` as one table, a row per group and centre; refuse a location that exists."""
    if path_exists(models.sparkSession, path):
        raise FileExistsError(f"model location already exists: {path}")
    centres = models.select(*keys, "normal", F.posexplode("centres").alias("cluster", "centre"))
    centres.select(*keys, "cluster", F.array(*(F.col("centre")[f] for f in features)).alias("center"), "centre.size",
                   F.array(*map(F.lit, features)).alias("features"), "normal").write.parquet(path)


def load_group_models(spark: SparkSession, path: str, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Read saved group models as ``score_groups`` takes them, coordinates bound to ``features`` by name."""
    saved = read_model_frame(spark, path)
    value = lambda f: F.element_at("center", F.array_position("features", F.lit(f)).cast("int")).alias(f)
    centre = F.struct("cluster", *(value(f) for f in features), "size")
    return saved.groupBy(*keys).agg(F.array_sort(F.collect_list(centre)).alias("centres"), F.max("normal").alias("normal"))
