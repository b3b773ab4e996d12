"""k-means models and anomaly scoring.

A model is a handful of centres (k rows), so it is collected once to the
driver and compiled into literal column expressions: every point's squared
distance to every centre is computed inside generated code, and the nearest
centre is an ``array_min``/``array_position`` pair.  Nothing about the points
is collected or broadcast, so scoring scales with the data and needs no
shuffle.  Features are bound to centre coordinates by name, using the feature
order stored with the model, never by position in the input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricwatch import METRICS
from metricwatch.functions.metrics import is_finite


@dataclass(frozen=True)
class CentroidModel:
    """Centres of a k-means model, their sizes and the cluster called normal.

    ``centers[i]`` holds the coordinates of cluster ``labels[i]`` in the order
    of ``features``.  ``normal`` is the cluster whose points count as normal
    behaviour; ``normal_source`` says whether it was set by hand or taken as
    the largest cluster.
    """

    features: tuple[str, ...]
    labels: tuple[int, ...]
    centers: tuple[tuple[float, ...], ...]
    sizes: tuple[int | None, ...] = ()
    normal: int | None = None
    normal_source: str | None = None
    k: int | None = None
    name: str | None = None
    model_id: int | None = None
    extra: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self):
        if not self.labels:
            raise ValueError("a model needs at least one centre")
        order = sorted(range(len(self.labels)), key=lambda i: self.labels[i])
        if order != list(range(len(self.labels))):
            object.__setattr__(self, "labels", tuple(self.labels[i] for i in order))
            object.__setattr__(self, "centers", tuple(self.centers[i] for i in order))
            if self.sizes:
                object.__setattr__(self, "sizes", tuple(self.sizes[i] for i in order))
        for c in self.centers:
            if len(c) != len(self.features):
                raise ValueError("every centre needs one coordinate per feature")

    def center_by_name(self, label: int) -> dict[str, float]:
        i = self.labels.index(label)
        return dict(zip(self.features, self.centers[i]))

    def with_normal(self, normal: int | None = None) -> "CentroidModel":
        """Resolve the normal cluster: the given label, else the largest centre (lowest label on ties)."""
        if normal is not None:
            return _replace(self, normal=int(normal), normal_source="hand")
        if not self.sizes or any(s is None for s in self.sizes):
            raise ValueError("the normal cluster needs either a label or the size of every centre")
        best = max(range(len(self.labels)), key=lambda i: (self.sizes[i], -self.labels[i]))
        return _replace(self, normal=self.labels[best], normal_source="largest")


def _replace(model: CentroidModel, **changes) -> CentroidModel:
    values = {f: getattr(model, f) for f in model.__dataclass_fields__}
    values.update(changes)
    return CentroidModel(**values)


def _squared_distances(model: CentroidModel, columns: Mapping[str, str] | None) -> Column:
    columns = dict(columns or {})
    terms = []
    for center in model.centers:
        parts = []
        for feature, coordinate in zip(model.features, center):
            diff = F.col(columns.get(feature, feature)) - F.lit(float(coordinate))
            parts.append(diff * diff)
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        terms.append(total)
    return F.array(*terms)


def nearest_centre(df: DataFrame, model: CentroidModel, columns: Mapping[str, str] | None = None,
                   cluster_col: str = "cluster", distance_col: str | None = "distance",
                   squared_col: str | None = None) -> DataFrame:
    """Label each row with its nearest centre by Euclidean distance; exact ties go to the lowest label.

    ``columns`` maps a model feature to the input column holding it (default:
    the same name).  Adds ``cluster`` (int) and, unless disabled, ``distance``.
    """
    dists = _squared_distances(model, columns)
    labels = F.array(*[F.lit(int(label)) for label in model.labels])
    tmp = "__sq_dists"
    out = df.withColumn(tmp, dists)
    best = F.array_min(F.col(tmp))
    out = out.withColumn(cluster_col, F.element_at(labels, F.array_position(F.col(tmp), best).cast("int"))
                         .cast("int"))
    if squared_col:
        out = out.withColumn(squared_col, best)
    if distance_col:
        out = out.withColumn(distance_col, F.sqrt(best))
    return out.drop(tmp)


def assign_cluster(df: DataFrame, model: CentroidModel, columns: Mapping[str, str] | None = None) -> DataFrame:
    """Add the nearest centre's label as ``cluster``."""
    return nearest_centre(df, model, columns, distance_col=None)


def centroid_distance(df: DataFrame, model: CentroidModel, columns: Mapping[str, str] | None = None) -> DataFrame:
    """Add ``cluster`` and the Euclidean ``distance`` to that centre."""
    return nearest_centre(df, model, columns)


def clustering_cost(df: DataFrame, model: CentroidModel, columns: Mapping[str, str] | None = None) -> DataFrame:
    """One row: the sum of distances to the nearest centres and the sum of their squares.

    The plain sum is the figure simple k-means scripts often print as their "squared error";
    the squared sum is what Spark's ``trainingCost`` reports.  Both are one
    global aggregate with map-side partial sums.
    """
    scored = nearest_centre(df, model, columns, squared_col="__sq")
    return scored.agg(F.sum("distance").alias("sum_distance"), F.sum("__sq").alias("sum_squared_distance"))


def cluster_sizes(df: DataFrame, model: CentroidModel, columns: Mapping[str, str] | None = None) -> DataFrame:
    """Points per nearest centre; clusters that receive no point are absent."""
    return (assign_cluster(df, model, columns).groupBy("cluster").agg(F.count(F.lit(1)).alias("size")))


def missing_metrics(metrics: Sequence[str] = METRICS) -> Column:
    """The metrics whose value is NULL, NaN or infinite, in the given order."""
    return F.array_compact(F.array(*[F.when(~is_finite(F.col(m)), F.lit(m)) for m in metrics]))


def flag_anomalies(df: DataFrame, model: CentroidModel, metrics: Sequence[str] = METRICS,
                   columns: Mapping[str, str] | None = None) -> DataFrame:
    """Turn feature rows into verdicts.

    Adds ``cluster``, ``distance``, ``status`` and ``missing``.  A row with a
    NULL or non-finite feature is ``incomplete`` and gets no cluster; otherwise
    it is an ``anomaly`` exactly when its nearest centre is not the model's
    normal cluster.  There is no distance threshold.
    """
    if model.normal is None:
        raise ValueError("the model has no normal cluster; resolve it with with_normal()")
    missing_col = "__missing"
    out = df.withColumn(missing_col, missing_metrics(metrics))
    out = nearest_centre(out, model, columns, cluster_col="__cluster", distance_col="__distance")
    complete = F.size(F.col(missing_col)) == 0
    out = (out
           .withColumn("cluster", F.when(complete, F.col("__cluster")).cast("int"))
           .withColumn("distance", F.when(complete, F.col("__distance")).cast("double"))
           .withColumn("status", F.when(~complete, F.lit("incomplete"))
                       .when(F.col("cluster") != F.lit(int(model.normal)), F.lit("anomaly"))
                       .otherwise(F.lit("normal")))
           .withColumn("missing", F.col(missing_col).cast(T.ArrayType(T.StringType())))
           .drop("__cluster", "__distance", missing_col))
    return out


# --- the model catalog ---------------------------------------------------------------

def normal_cluster(models: DataFrame, centroids: DataFrame) -> DataFrame:
    """Each model's normal cluster: the hand-set label, else its largest cluster (lowest label on ties).

    ``size`` is the chosen cluster's size, NULL when a hand-set label has no
    centre.  One aggregation over the centres plus a join on ``model_id``.
    """
    largest = (centroids.groupBy("model_id")
               .agg(F.max_by(F.struct("cluster", "size"),
                             F.struct(F.col("size"), -F.col("cluster"))).alias("best"),
                    F.count(F.lit(1)).alias("n_centers")))
    sizes = centroids.select(F.col("model_id").alias("_m"), F.col("cluster").alias("_c"),
                             F.col("size").alias("_s"))
    out = (models.select("model_id", "normal_label")
           .join(largest, "model_id", "left")
           .withColumn("normal", F.coalesce(F.col("normal_label"), F.col("best.cluster")).cast("int"))
           .withColumn("normal_source", F.when(F.col("normal_label").isNotNull(), F.lit("hand"))
                       .otherwise(F.lit("largest")))
           .join(sizes, (F.col("model_id") == F.col("_m")) & (F.col("normal") == F.col("_c")), "left")
           .select("model_id", "normal", F.col("_s").alias("size"), "normal_source",
                   F.coalesce(F.col("n_centers"), F.lit(0)).cast("long").alias("n_centers")))
    return out


def model_catalog(models: DataFrame, centroids: DataFrame) -> DataFrame:
    """Saved models with their centre count, feature order and how the normal cluster is chosen."""
    normals = normal_cluster(models, centroids)
    return (models.select("model_id", "name", "k", "features")
            .join(normals, "model_id", "left")
            .select("model_id", "name", "k", "n_centers", "features", "normal", "normal_source"))


def model_from_catalog(models: DataFrame, centroids: DataFrame, model_id: int,
                       normal: int | None = None) -> CentroidModel:
    """Load one model from the catalog tables: its k centre rows are collected once.

    Fails when the model or its centres are absent.  The normal cluster is the
    override, else the hand-set label, else the largest centre.
    """
    meta = models.where(F.col("model_id") == F.lit(model_id)).limit(2).collect()
    if len(meta) != 1:
        raise LookupError(f"model {model_id} is not in the catalog")
    row = meta[0]
    rows = (centroids.where(F.col("model_id") == F.lit(model_id))
            .select("cluster", "center", "size").orderBy("cluster").collect())
    if not rows:
        raise LookupError(f"model {model_id} has no centres")
    model = CentroidModel(
        features=tuple(row["features"]),
        labels=tuple(int(r["cluster"]) for r in rows),
        centers=tuple(tuple(float(x) for x in r["center"]) for r in rows),
        sizes=tuple(None if r["size"] is None else int(r["size"]) for r in rows),
        k=row["k"], name=row["name"], model_id=int(row["model_id"]),
    )
    hand = normal if normal is not None else row["normal_label"]
    return model.with_normal(hand)


def catalog_models(models: DataFrame, centroids: DataFrame) -> dict[int, CentroidModel]:
    """Every model of the catalog by id, from one read of each table; fails when one has no centres."""
    rows = centroids.select("model_id", "cluster", "center", "size").orderBy("model_id", "cluster").collect()
    found = {}
    for row in models.orderBy("model_id").collect():
        own = [r for r in rows if r["model_id"] == row["model_id"]]
        if not own:
            raise LookupError(f"model {row['model_id']} has no centres")
        found[row["model_id"]] = CentroidModel(
            tuple(row["features"]), tuple(r["cluster"] for r in own), tuple(tuple(r["center"]) for r in own),
            tuple(r["size"] for r in own), k=row["k"], name=row["name"], model_id=row["model_id"]).with_normal(row["normal_label"])
    return found


def centres_frame(spark, model: CentroidModel, by_name: bool = False) -> DataFrame:
    """The model's centres as a small DataFrame (k rows), for reports and saving."""
    rows = []
    for i, label in enumerate(model.labels):
        size = model.sizes[i] if model.sizes else None
        center = [float(x) for x in model.centers[i]]
        if by_name:
            named = dict(zip(model.features, center))
            rows.append((int(label), *[named.get(m) for m in METRICS], size,
                         model.normal is not None and int(label) == int(model.normal)))
        else:
            rows.append((int(label), center, size, list(model.features), model.normal))
    if by_name:
        schema = "cluster int, cpu double, disk double, net double, size bigint, is_normal boolean"
    else:
        schema = "cluster int, center array<double>, size bigint, features array<string>, normal int"
    return spark.createDataFrame(rows, schema)


def distance_quantiles(df: DataFrame, model: CentroidModel, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                       accuracy: int = 10000, columns: Mapping[str, str] | None = None) -> DataFrame:
    """Per cluster: points, mean, quantiles and maximum of the distance to the centre.

    Quantiles come from ``percentile_approx``, a bounded sketch merged across
    tasks (relative rank error about 1/accuracy), so a cluster holding most
    points is never gathered in one place.  Returns ``cluster, n_points,
    mean_distance, q<pct>... , max_distance``.
    """
    scored = nearest_centre(df, model, columns)
    qs = F.percentile_approx("distance", list(quantiles), accuracy)
    out = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_points"), F.avg("distance").alias("mean_distance"),
                                        qs.alias("__q"), F.max("distance").alias("max_distance"))
    names = [f"p{round(q * 100):02d}" for q in quantiles]
    return out.select("cluster", "n_points", "mean_distance",
                      *[F.col("__q")[i].alias(n) for i, n in enumerate(names)], "max_distance")
