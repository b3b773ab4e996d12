"""Property tests: round trips and agreement with Spark ML, over generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from metricwatch.functions.text import lenient_number, plain_decimal
from metricwatch.operators import series
from metricwatch.operators.clustering import CentroidModel, nearest_centre

SLOW = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
finite = st.floats(allow_nan=False, allow_infinity=False, min_value=-1e12, max_value=1e12)


@SLOW
@given(st.lists(finite, min_size=1, max_size=300))
def test_plain_decimal_reads_back_exactly(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = df.select("x", plain_decimal(F.col("x")).alias("s")).select(
        "x", "s", lenient_number(F.col("s"), float("nan")).alias("back")).collect()
    for r in out:
        assert "E" not in r["s"] and "e" not in r["s"]
        assert r["back"] == r["x"], r


@SLOW
@given(st.integers(min_value=0, max_value=10_000))
def test_nearest_centre_agrees_with_spark_ml(spark, seed):
    df = spark.range(400).select(*[(F.rand(seed + i) * 100).alias(c) for i, c in enumerate(("cpu", "disk", "net"))])
    vec = VectorAssembler(inputCols=["cpu", "disk", "net"], outputCol="features").transform(df)
    fitted = KMeans(k=4, seed=seed, maxIter=5).fit(vec)
    centers = [tuple(float(x) for x in c) for c in fitted.clusterCenters()]
    model = CentroidModel(features=("cpu", "disk", "net"), labels=tuple(range(len(centers))), centers=tuple(centers))
    both = nearest_centre(fitted.transform(vec), model, distance_col=None)
    assert both.where(F.col("cluster") != F.col("prediction")).count() == 0


@SLOW
@given(st.integers(min_value=1, max_value=12), st.integers(min_value=0, max_value=2**31))
def test_sample_ignores_partitioning(spark, parts, seed):
    rows = [(t, f"f{i % 9}", i, str(i)) for t in ("cpu", "disk", "net") for i in range(150)]
    cands = spark.createDataFrame(rows, "type string, file_path string, line_no int, raw_value string")
    a = sorted(tuple(r) for r in series.sample_exact(cands, 40, seed).collect())
    b = sorted(tuple(r) for r in series.sample_exact(cands.repartition(parts), 40, seed).collect())
    assert a == b and len(a) == 120
