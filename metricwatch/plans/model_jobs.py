"""Jobs over the training table and the model catalog: fit, evaluate, score, save and load.

The catalog is two tables: ``models`` (one row per model, with its feature
order and an optional hand-set normal label) and ``centroids`` (one row per
centre).  A model is loaded once per job (k rows to the driver) and compiled
into column expressions.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch import METRICS
from metricwatch.functions.time import floor_time
from metricwatch.operators import clustering, series
from metricwatch.operators.clustering import CentroidModel, catalog_models, model_from_catalog, nearest_centre
from metricwatch.operators.features import feature_rows
from metricwatch.operators.group_kmeans import fit_groups, group_costs, score_groups
from metricwatch.operators.kmeans import fit_kmeans as fit
from metricwatch.operators.kmeans import refit_kmeans as refit
from metricwatch.plans.archive_jobs import CLASSIFY_BY_PATH_SQL
from metricwatch.plans.expected_sql import NORMALS, NUMBER_REGEX, point_scores_sql
from metricwatch.session import fresh_dir, path_exists
from metricwatch.sources.models import load_group_models, save_group_models, saved_centres
from metricwatch.sources.models import load_model as load_saved
from metricwatch.sources.models import save_model as save_saved
from metricwatch.sources.tables import read_table
from metricwatch.sources.training import scan_feature_table as strict_rows
from metricwatch.sources.training import training_lines

LOG = logging.getLogger("metricwatch")

K = 10
MAX_ITER = 1000
SCORING_MODEL = 2
NET_FIRST_MODEL = 3


def catalog_model(spark: SparkSession, data_dir: str, model_id: int) -> CentroidModel:
    """Load one model of the catalog in a data folder."""
    return model_from_catalog(read_table(spark, data_dir, "models"), read_table(spark, data_dir, "centroids"),
                              model_id)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_points")


def scan_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table read strictly: a missing or non-finite feature fails the job."""
    return strict_rows(_points(spark, data_dir)).select("point_id", "cpu", "disk", "net")


def write_training_set(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the training table as headerless ``cpu,disk,net`` lines (replacing the target), read them back."""
    path = out_path or fresh_dir(spark, "training-lines")
    training_lines(strict_rows(_points(spark, data_dir))).write.mode("overwrite").text(path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def _fit_frame(spark: SparkSession, model: CentroidModel) -> DataFrame:
    return clustering.centres_frame(spark, model).select("cluster", "center", "size")


def fit_kmeans(spark: SparkSession, data_dir: str, k: int = K, max_iter: int = MAX_ITER) -> DataFrame:
    """k-means (random start) on every training row: one row per non-empty cluster."""
    result = fit(strict_rows(_points(spark, data_dir)), METRICS, k=k, max_iter=max_iter)
    return _fit_frame(spark, result.model)


def train_baseline(spark: SparkSession, data_dir: str, k: int = K, max_iter: int = MAX_ITER,
                   model_path: str | None = None, report: dict | None = None) -> DataFrame:
    """Fit, report distance sums and sizes, call the largest cluster normal, save the model.

    An existing ``model_path`` is refused before training starts.  ``report``
    receives the sums, sizes, iteration count and the saved path.
    """
    path = model_path or fresh_dir(spark, "model")
    if path_exists(spark, path):
        raise FileExistsError(f"model location already exists: {path}")
    points = strict_rows(_points(spark, data_dir))
    result = fit(points, METRICS, k=k, max_iter=max_iter)
    model = result.model
    cost = clustering.clustering_cost(points, model).collect()[0]
    summary = dict(sum_distance=cost["sum_distance"], sum_squared_distance=cost["sum_squared_distance"],
                   sizes=dict(zip(model.labels, model.sizes)), normal=model.normal, iterations=result.iterations,
                   converged=result.converged, path=path)
    LOG.info("trained k-means: %s", summary)
    if report is not None:
        report.update(summary)
    save_saved(spark, model, path)
    saved = saved_centres(spark, path)
    return saved.select("cluster", "center", "size", (F.col("cluster") == F.col("normal")).alias("is_normal"))


def refresh_model(spark: SparkSession, data_dir: str, model_id: int = SCORING_MODEL, model_path: str | None = None,
                  report: dict | None = None) -> DataFrame:
    """Fit a saved model again to the current training table and show how far each of its clusters has moved.

    Starts from the old centres, so that retraining is repeatable.  A missing
    model and an existing ``model_path`` are refused before the fit; the new
    model is saved there.  ``report`` receives the distance sums, the number of
    rounds and the path.
    """
    path = model_path or fresh_dir(spark, "model")
    if path_exists(spark, path):
        raise FileExistsError(f"model location already exists: {path}")
    old = catalog_model(spark, data_dir, model_id)
    new = refit(strict_rows(_points(spark, data_dir)), old)
    summary = dict(sum_distance=new.sum_distance, sum_squared_distance=new.sum_squared_distance, rounds=new.rounds, path=path)
    LOG.info("refreshed model %s: %s", model_id, summary)
    if report is not None:
        report.update(summary)
    save_saved(spark, new.model, path)
    before = spark.createDataFrame(list(zip(old.labels, map(list, old.centers), new.moved)),
                                   "cluster int, old_center array<double>, moved double")
    return saved_centres(spark, path).join(before, "cluster").select(
        "cluster", "old_center", "center", "moved", "size", (F.col("cluster") == F.col("normal")).alias("is_normal"))


def k_sweep(spark: SparkSession, data_dir: str, ks: range = range(2, 13), max_iter: int = MAX_ITER,
            parallel_fits: int = 4) -> DataFrame:
    """Fit k-means for every k and report each fit's distance sums and centre count, to choose k.

    The points are persisted once and the fits run as concurrent Spark jobs
    (``parallel_fits`` at a time), so small fits fill the cluster together.
    """
    points = strict_rows(_points(spark, data_dir)).select(*METRICS).persist(StorageLevel.MEMORY_AND_DISK)

    def one(k: int):
        result = fit(points, METRICS, k=k, max_iter=max_iter, persist=False)
        cost = clustering.clustering_cost(points, result.model).collect()[0]
        return (k, len(result.model.labels), float(cost["sum_distance"]), float(cost["sum_squared_distance"]),
                result.iterations, result.converged)

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
            rows = list(pool.map(one, ks))
    finally:
        points.unpersist()
    return spark.createDataFrame(rows, "k int, n_centers int, sum_distance double, sum_squared_distance double, "
                                       "iterations int, converged boolean")


def host_models(spark: SparkSession, data_dir: str, k: int = K, max_iter: int = MAX_ITER, seed: int = 42,
                model_path: str | None = None) -> DataFrame:
    """One k-means model per host group, fitted together, and every training row judged by its group's model.

    For fleets whose machines have different normal loads.  The models are
    saved under ``<model_path>/centres`` (an existing one is refused before the
    fit) and each cluster's size and distance sums under
    ``<model_path>/costs``.  The rows are scored with the saved models.
    """
    path = model_path or fresh_dir(spark, "group-models")
    if path_exists(spark, path):
        raise FileExistsError(f"model location already exists: {path}")
    keys = ["host_group"]
    points = strict_rows(read_table(spark, data_dir, "group_training_points"))
    save_group_models(fit_groups(points, keys, METRICS, k, max_iter, seed), keys, METRICS, f"{path}/centres")
    scored = score_groups(points, load_group_models(spark, f"{path}/centres", keys, METRICS), keys, METRICS, k)
    group_costs(scored, keys).write.parquet(f"{path}/costs")
    return scored.select("point_id", "host_group", "cluster", "distance", "status")


def assign_cluster(spark: SparkSession, data_dir: str, model_id: int = SCORING_MODEL) -> DataFrame:
    """Nearest centre of a catalog model for every training point."""
    model = catalog_model(spark, data_dir, model_id)
    return clustering.assign_cluster(_points(spark, data_dir), model).select("point_id", "cluster")


def centroid_distance(spark: SparkSession, data_dir: str, model_id: int = SCORING_MODEL) -> DataFrame:
    """Nearest centre and the distance to it for every training point."""
    model = catalog_model(spark, data_dir, model_id)
    return clustering.centroid_distance(_points(spark, data_dir), model).select("point_id", "cluster", "distance")


def clustering_cost(spark: SparkSession, data_dir: str, model_id: int = SCORING_MODEL) -> DataFrame:
    """Sum of distances and of squared distances of the training points to a model."""
    return clustering.clustering_cost(_points(spark, data_dir), catalog_model(spark, data_dir, model_id))


def cluster_sizes(spark: SparkSession, data_dir: str, model_id: int = SCORING_MODEL) -> DataFrame:
    """Training points per nearest centre of a model."""
    return clustering.cluster_sizes(_points(spark, data_dir), catalog_model(spark, data_dir, model_id))


def score_training_points(spark: SparkSession, data_dir: str, model_id: int = SCORING_MODEL) -> DataFrame:
    """Every training row scored: nearest centre, distance and normal or anomaly."""
    model = catalog_model(spark, data_dir, model_id)
    return clustering.flag_anomalies(_points(spark, data_dir), model).select("point_id", "cluster", "distance",
                                                                             "status")


def distance_thresholds(spark: SparkSession, data_dir: str, model_id: int = SCORING_MODEL) -> DataFrame:
    """Per cluster of a catalog model: the training points' distance quantiles, a basis for alert thresholds."""
    model = catalog_model(spark, data_dir, model_id)
    out = clustering.distance_quantiles(_points(spark, data_dir), model)
    return out.select(F.lit(model_id).cast("long").alias("model_id"), "*")


def normal_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog model's normal cluster and its size."""
    return clustering.normal_cluster(read_table(spark, data_dir, "models"),
                                     read_table(spark, data_dir, "centroids")).select("model_id", "normal", "size")


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog listing: centre count, feature order, normal cluster and how it was chosen."""
    return clustering.model_catalog(read_table(spark, data_dir, "models"), read_table(spark, data_dir, "centroids"))


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog model evaluated on the training table in a single scan.

    Each model contributes its own distance and label expressions to one
    projection; one global aggregate then sums them all, and the result is
    unpivoted to one row per model.  The models are the catalog's few rows.
    """
    loaded = catalog_models(read_table(spark, data_dir, "models"), read_table(spark, data_dir, "centroids"))
    scored = _points(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("n_points")]
    for i, model in loaded.items():
        scored = nearest_centre(scored, model, cluster_col=f"c_{i}", distance_col=f"d_{i}", squared_col=f"s_{i}")
        aggs += [F.sum(f"d_{i}").alias(f"sd_{i}"), F.sum(f"s_{i}").alias(f"ss_{i}"),
                 F.count(F.when(F.col(f"c_{i}") == F.lit(int(model.normal)), 1)).alias(f"nn_{i}")]
    one = scored.agg(*aggs)
    per_model = F.explode(F.array(*[
        F.struct(F.lit(i).cast("long").alias("model_id"), F.col(f"sd_{i}").alias("sum_distance"),
                 F.col(f"ss_{i}").alias("sum_squared_distance"), F.lit(int(m.normal)).alias("normal"),
                 (F.col(f"nn_{i}") / F.col("n_points")).alias("normal_share"))
        for i, m in loaded.items()]))
    return (one.select("n_points", per_model.alias("m"))
            .select("m.model_id", "n_points", "m.sum_distance", "m.sum_squared_distance", "m.normal",
                    "m.normal_share"))


def backtest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each saved model would have alerted over the archive's history, per host, before one goes live.

    The archive is read and averaged once; every host's hours are then judged
    by all models of the catalog in the same pass.
    """
    loaded = catalog_models(read_table(spark, data_dir, "models"), read_table(spark, data_dir, "centroids"))
    history = series.archive_readings(read_table(spark, data_dir, "archive_lines"))
    hours = feature_rows(history, ["host", floor_time(F.col("ts"), 3600).alias("hour")])
    for i, model in loaded.items():
        hours = clustering.flag_anomalies(hours, model).withColumnRenamed("status", f"status_{i}").drop("cluster", "distance", "missing")
    counts = [F.count(F.when(F.col(f"status_{i}") == status, 1)).alias(f"{status}_{i}")
              for i in loaded for status in ("normal", "anomaly", "incomplete")]
    hosts = hours.groupBy("host").agg(F.count("*").alias("n_hours"), *counts)
    per_model = F.explode(F.array(*(F.struct(F.lit(i).cast("long").alias("model_id"), *(
        F.col(f"{status}_{i}").alias(f"n_{status}") for status in ("normal", "anomaly", "incomplete"))) for i in loaded)))
    return hosts.select("host", "n_hours", per_model.alias("m")).select(
        "m.model_id", "host", "n_hours", "m.n_normal", "m.n_anomaly", "m.n_incomplete",
        F.try_divide("m.n_anomaly", F.col("m.n_normal") + F.col("m.n_anomaly")).alias("anomaly_share"))


def save_model(spark: SparkSession, data_dir: str, model_id: int = SCORING_MODEL,
               path: str | None = None) -> DataFrame:
    """Save a catalog model to a new location (refusing an existing one) and read it back."""
    target = path or fresh_dir(spark, "saved-model")
    save_saved(spark, catalog_model(spark, data_dir, model_id), target)
    return saved_centres(spark, target)


def load_model(spark: SparkSession, data_dir: str, model_id: int = NET_FIRST_MODEL) -> DataFrame:
    """A catalog model's centres with coordinates placed by feature name, and which one is normal."""
    model = catalog_model(spark, data_dir, model_id)
    return clustering.centres_frame(spark, model, by_name=True)


def load_saved_model(spark: SparkSession, path: str) -> CentroidModel:
    """Load a model saved by ``train_baseline`` or ``save_model``."""
    return load_saved(spark, path)


# --- expected results in SQL (DuckDB) ----------------------------------------------

ASSIGN_CLUSTER_SQL = f"SELECT point_id, cluster FROM ({point_scores_sql(SCORING_MODEL)})"

CENTROID_DISTANCE_SQL = f"SELECT point_id, cluster, distance FROM ({point_scores_sql(SCORING_MODEL)})"

CLUSTERING_COST_SQL = f"""
SELECT sum(distance) AS sum_distance, sum(squared) AS sum_squared_distance
FROM ({point_scores_sql(SCORING_MODEL)})"""

CLUSTER_SIZES_SQL = f"SELECT cluster, count(*) AS size FROM ({point_scores_sql(SCORING_MODEL)}) GROUP BY cluster"

NORMAL_CLUSTER_SQL = f"""
SELECT n.model_id, n.normal, ce.size
FROM ({NORMALS}) n LEFT JOIN centroids ce ON ce.model_id = n.model_id AND ce.cluster = n.normal"""

SCORE_TRAINING_POINTS_SQL = f"""
SELECT p.point_id, p.cluster, p.distance,
       CASE WHEN p.cluster <> (SELECT normal FROM ({NORMALS}) WHERE model_id = {SCORING_MODEL})
            THEN 'anomaly' ELSE 'normal' END AS status
FROM ({point_scores_sql(SCORING_MODEL)}) p"""

MODEL_CATALOG_SQL = f"""
SELECT m.model_id, m.name, m.k, n.n_centers, m.features, n.normal,
       CASE WHEN m.normal_label IS NOT NULL THEN 'hand' ELSE 'largest' END AS normal_source
FROM models m JOIN ({NORMALS}) n USING (model_id)"""

SCAN_FEATURE_TABLE_SQL = "SELECT point_id, cpu, disk, net FROM training_points"

LOAD_MODEL_SQL = f"""
SELECT ce.cluster, ce.center[list_position(m.features, 'cpu')] AS cpu,
       ce.center[list_position(m.features, 'disk')] AS disk, ce.center[list_position(m.features, 'net')] AS net,
       ce.size, ce.cluster = n.normal AS is_normal
FROM centroids ce JOIN models m USING (model_id) JOIN ({NORMALS}) n USING (model_id)
WHERE model_id = {NET_FIRST_MODEL}"""

# DuckDB prints the training values (finite, three decimals) in the same plain decimal form.
WRITE_TRAINING_SET_SQL = """
SELECT CAST(cpu AS VARCHAR) || ',' || CAST(disk AS VARCHAR) || ',' || CAST(net AS VARCHAR) AS line
FROM training_points"""

EVALUATE_SAVED_MODELS_SQL = f"""
WITH c AS (
  SELECT ce.model_id, ce.cluster,
         ce.center[list_position(m.features, 'cpu')] AS c_cpu,
         ce.center[list_position(m.features, 'disk')] AS c_disk,
         ce.center[list_position(m.features, 'net')] AS c_net
  FROM centroids ce JOIN models m ON ce.model_id = m.model_id),
d AS (
  SELECT c.model_id, p.point_id, c.cluster,
         (p.cpu - c.c_cpu) ^ 2 + (p.disk - c.c_disk) ^ 2 + (p.net - c.c_net) ^ 2 AS d2
  FROM training_points p, c),
b AS (
  SELECT model_id, point_id, arg_min(cluster, struct_pack(d := d2, l := cluster)) AS cluster, min(d2) AS d2
  FROM d GROUP BY model_id, point_id)
SELECT b.model_id, count(*) AS n_points, sum(sqrt(b.d2)) AS sum_distance, sum(b.d2) AS sum_squared_distance,
       n.normal, avg(CASE WHEN b.cluster = n.normal THEN 1.0 ELSE 0.0 END) AS normal_share
FROM b JOIN ({NORMALS}) n ON b.model_id = n.model_id
GROUP BY b.model_id, n.normal"""

SAVE_MODEL_SQL = f"""
SELECT ce.cluster, ce.center, ce.size, m.features, n.normal
FROM centroids ce JOIN models m ON ce.model_id = m.model_id JOIN ({NORMALS}) n ON n.model_id = m.model_id
WHERE m.model_id = {SCORING_MODEL}"""

_TIME = """regexp_replace(regexp_replace(string_split(l.line, ',')[1], '^[ \\t]+|[ \\t]+$', '', 'g'), '^"(.*)"$', '\\1')"""

BACKTEST_MODELS_SQL = f"""
WITH r AS (
  SELECT split_part(t.file_path, '/', 1) AS host, t.type, CAST(t.raw_value AS DOUBLE) AS value,
         date_trunc('hour', try_strptime({_TIME}, '%Y-%m-%d %H:%M:%S')) AS hour
  FROM ({CLASSIFY_BY_PATH_SQL}) t JOIN archive_lines l USING (file_path, line_no)
  WHERE regexp_full_match(t.raw_value, '{NUMBER_REGEX}') AND t.raw_value <> 'NaN'
    AND regexp_full_match({_TIME}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')),
h AS (
  SELECT host, hour, avg(value) FILTER (type = 'cpu') AS cpu, avg(value) FILTER (type = 'disk') AS disk,
         avg(value) FILTER (type = 'net') AS net
  FROM r WHERE hour IS NOT NULL GROUP BY host, hour),
d AS (
  SELECT h.host, h.hour, m.model_id, ce.cluster,
         (h.cpu - ce.center[list_position(m.features, 'cpu')]) ^ 2 + (h.disk - ce.center[list_position(m.features, 'disk')]) ^ 2
         + (h.net - ce.center[list_position(m.features, 'net')]) ^ 2 AS d2
  FROM h, models m JOIN centroids ce ON ce.model_id = m.model_id),
b AS (
  SELECT model_id, host, hour, arg_min(cluster, struct_pack(d := d2, l := cluster)) FILTER (d2 IS NOT NULL) AS cluster
  FROM d GROUP BY model_id, host, hour)
SELECT b.model_id, b.host, count(*) AS n_hours, count(*) FILTER (b.cluster = n.normal) AS n_normal,
       count(*) FILTER (b.cluster <> n.normal) AS n_anomaly, count(*) FILTER (b.cluster IS NULL) AS n_incomplete,
       count(*) FILTER (b.cluster <> n.normal) / nullif(count(b.cluster), 0) AS anomaly_share
FROM b JOIN ({NORMALS}) n ON b.model_id = n.model_id
GROUP BY b.model_id, b.host"""
