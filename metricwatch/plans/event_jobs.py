"""Scoring the shared ``events`` table as metrics: the hourly verdict report.

Three event types stand in for the three metrics; the event value is the
reading.  The hours are scored against a fixed four-centre model whose
centre 0 is normal behaviour and the others are one metric running high.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch import METRICS
from metricwatch.functions.time import utc_instant
from metricwatch.operators.clustering import CentroidModel, flag_anomalies
from metricwatch.operators.features import window_feature_rows
from metricwatch.sources.tables import read_table

# Event types read as metrics; other event types are ignored.
EVENT_METRICS = {"click": "cpu", "view": "disk", "purchase": "net"}

# Centres in cpu, disk, net order: 0 is normal, 1-3 are one metric running high.
HOURLY_EVENT_MODEL = CentroidModel(
    features=("cpu", "disk", "net"),
    labels=(0, 1, 2, 3),
    centers=((40.0, 40.0, 40.0), (130.0, 45.0, 45.0), (45.0, 130.0, 45.0), (45.0, 45.0, 130.0)),
    normal=0, normal_source="hand", k=4, name="events-hourly")


def events_as_readings(events: DataFrame) -> DataFrame:
    """Map event types to metric tags, read ``ts`` as UTC time, keep the value."""
    mapping = None
    for event_type, metric in EVENT_METRICS.items():
        cond = F.col("event_type") == event_type
        mapping = F.when(cond, F.lit(metric)) if mapping is None else mapping.when(cond, F.lit(metric))
    return (events.where(F.col("event_type").isin(*EVENT_METRICS))
            .select(mapping.alias("type"), utc_instant(F.col("ts")).alias("ts"), F.col("value")))


def events_hourly_verdicts(spark: SparkSession, data_dir: str,
                           model: CentroidModel = HOURLY_EVENT_MODEL) -> DataFrame:
    """Hourly means of the mapped events over the whole table, scored as verdicts."""
    readings = events_as_readings(read_table(spark, data_dir, "events"))
    rows = window_feature_rows(readings, "1 hour", keys=())
    return flag_anomalies(rows, model).select("window_start", "window_end", *METRICS, "cluster", "distance",
                                              "status", "missing")


# Expected result in SQL (DuckDB): hourly means of the mapped events scored against the fixed model.
EVENTS_HOURLY_VERDICTS_SQL = """
WITH r AS (
  SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start,
         to_timestamp(floor(epoch(ts) / 3600) * 3600) + INTERVAL 1 HOUR AS window_end,
         avg(value) FILTER (event_type = 'click') AS cpu,
         avg(value) FILTER (event_type = 'view') AS disk,
         avg(value) FILTER (event_type = 'purchase') AS net
  FROM events WHERE event_type IN ('click', 'view', 'purchase') AND ts IS NOT NULL GROUP BY 1, 2),
c(cluster, c_cpu, c_disk, c_net) AS (
  VALUES (0, 40.0, 40.0, 40.0), (1, 130.0, 45.0, 45.0), (2, 45.0, 130.0, 45.0), (3, 45.0, 45.0, 130.0)),
b AS (
  SELECT window_start, arg_min(c.cluster, struct_pack(d := (cpu - c_cpu) ^ 2 + (disk - c_disk) ^ 2
         + (net - c_net) ^ 2, l := c.cluster)) AS cluster,
         sqrt(min((cpu - c_cpu) ^ 2 + (disk - c_disk) ^ 2 + (net - c_net) ^ 2)) AS distance
  FROM r, c WHERE cpu IS NOT NULL AND disk IS NOT NULL AND net IS NOT NULL GROUP BY window_start)
SELECT r.window_start, r.window_end, r.cpu, r.disk, r.net, b.cluster, b.distance,
       CASE WHEN b.cluster IS NULL THEN 'incomplete' WHEN b.cluster <> 0 THEN 'anomaly' ELSE 'normal' END AS status,
       list_filter(['cpu', 'disk', 'net'], lambda x: (CASE x WHEN 'cpu' THEN r.cpu WHEN 'disk' THEN r.disk
                   ELSE r.net END) IS NULL) AS missing
FROM r LEFT JOIN b USING (window_start)
"""
