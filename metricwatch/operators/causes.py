"""Why an hour was called anomalous: the metric that left its normal level and the reading behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch import METRICS
from metricwatch.functions.time import floor_time
from metricwatch.operators.clustering import CentroidModel, flag_anomalies


def explain_anomalies(verdicts: DataFrame, readings: DataFrame, model: CentroidModel) -> DataFrame:
    """One row for each anomalous hour of ``verdicts``: what was off, and whether a single reading caused it.

    ``verdicts`` are hourly ones of ``model`` over ``readings`` (``host``,
    ``window_start``, a mean per metric, ``status``).  ``metric`` is the one whose
    mean lies furthest from the normal centre, ``expected`` its coordinate there.
    The reading given is the one furthest from ``expected``, the earliest and
    then the lowest id on ties.  ``one_off`` is true when the hour would be
    normal without that reading and its copies (rows with the same
    ``reading_id``); an hour that would lack the metric then is not.

    Only readings of anomalous hours and their metric are looked at again;
    each hour's are summed up before they are shuffled.
    """
    normal = model.center_by_name(model.normal)
    gaps = F.array(*(F.abs(F.col(m) - F.lit(normal[m])) for m in METRICS))
    place = F.array_position(gaps, F.array_max(gaps)).cast("int")
    pick = lambda values: F.element_at(F.array(*values), place)
    hours = verdicts.where("status = 'anomaly'").select(
        "host", "window_start", *METRICS, pick(map(F.lit, METRICS)).alias("metric"), pick(map(F.col, METRICS)).alias("mean"),
        pick(F.lit(normal[m]) for m in METRICS).alias("expected"))
    behind = (readings.where(F.col("type").isin(*METRICS) & F.col("ts").isNotNull() & F.col("value").isNotNull())
              .select("host", floor_time(F.col("ts"), 3600).alias("window_start"), F.col("type").alias("metric"),
                      "reading_id", "ts", "value")
              .join(hours.select("host", "window_start", "metric", "expected"), ["host", "window_start", "metric"]))
    furthest = F.struct((-F.abs(F.col("value") - F.col("expected"))).alias("gap"), "ts", "reading_id", "value")
    key = ["host", "window_start"]
    worst = behind.groupBy(*key).agg(F.min(furthest).alias("worst"))
    others = F.when(~F.col("reading_id").eqNullSafe(F.col("worst.reading_id")), F.col("value"))
    rest = behind.join(worst, key).groupBy(*key).agg(F.first("worst").alias("worst"), F.avg(others).alias("rest"))
    found = hours.join(rest, key)
    without = found.select(*key, "metric", "mean", "expected", "worst",
                           *(F.when(F.col("metric") == m, F.col("rest")).otherwise(F.col(m)).alias(m) for m in METRICS))
    return flag_anomalies(without, model).select(
        *key, "metric", "mean", "expected", "worst.reading_id", F.col("worst.ts").alias("reading_ts"),
        F.col("worst.value").alias("reading_value"), (F.col("status") == "normal").alias("one_off"))
