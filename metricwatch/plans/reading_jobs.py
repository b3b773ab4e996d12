"""Jobs over the timed readings and the untimed feed lines, read as tables.

``readings`` holds one row per line of a delivered timed-feed file, with the
host that wrote it and when the file arrived; ``feed_lines`` holds the raw
lines of the untimed feed.  These jobs score and profile them in batch; the
streaming monitors in ``metricwatch.streaming`` do the same on live folders.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch import METRICS
from metricwatch.functions.time import floor_time, utc_day
from metricwatch.operators import causes, features, lateness, quality, records
from metricwatch.operators.clustering import CentroidModel, assign_cluster, flag_anomalies
from metricwatch.plans.model_jobs import catalog_model
from metricwatch.plans.expected_sql import (HOUR, KNOWN, NORMALS, NUMBER_REGEX, hourly_feature_rows_sql,
                                            point_scores_sql, strip, verdicts_sql)
from metricwatch.session import fresh_dir
from metricwatch.sources.feeds import read_feed_folders, write_feed_folders
from metricwatch.sources.tables import read_table

SCORING_MODEL = 2
HOURLY_MODEL = 1
DAILY_MODEL = 3
WATERMARK_SECONDS = 600


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def _feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


# --- records ---------------------------------------------------------------------------

def filter_known_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings tagged exactly cpu, disk or net, all columns unchanged."""
    return records.filter_known_metrics(_readings(spark, data_dir))


def parse_metric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untimed lines parsed to tag and number (bad numbers 0.0, wrong arity dropped)."""
    return records.parse_metric_lines(_feed_lines(spark, data_dir)).select("line_id", "host", "arrived_at",
                                                                           "type", "value")


def invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined untimed lines with the reason."""
    return records.invalid_lines(_feed_lines(spark, data_dir)).select("line_id", "feed", "file_name", "line",
                                                                      "reason")


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, malformed lines and unknown tags per untimed feed folder."""
    return records.feed_quality_report(_feed_lines(spark, data_dir))


def format_timed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-tag readings rendered as ``type,yyyy-MM-dd HH:mm:ss,value`` lines."""
    kept = records.filter_known_metrics(_readings(spark, data_dir))
    return records.format_timed_lines(kept).select("reading_id", "line")


def export_timed_feeds(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write rendered timed lines into one folder per metric and return them as read back.

    The folders (``host=<h>/feed=<metric>/``) hold exactly the feed format, so
    the timed monitor's fixed schema reads them and takes the host from the
    path.  The format has no room for ids, so each line read back gets the ids
    of the readings it renders.  Equal lines of a folder are counted on both
    sides in the same pass, and any difference fails the job.  Returns
    ``(feed, reading_id, line)``.
    """
    root = out_root or fresh_dir(spark, "timed-feeds")
    kept = records.filter_known_metrics(_readings(spark, data_dir))
    rendered = records.format_timed_lines(kept).select("host", F.col("type").alias("feed"), "reading_id", "line")
    write_feed_folders(rendered, root, folder_cols=("host", "feed"), order_col=None)
    keys = ["host", "feed", "line"]
    written = read_feed_folders(spark, root).select(*keys, F.lit(None).alias("reading"))
    both = written.unionByName(rendered.select(*keys, F.struct("reading_id").alias("reading")))
    lines = both.repartition(*keys).groupBy(*keys).agg(F.collect_list("reading").alias("readings"), F.count(F.lit(1)).alias("n"))
    same = F.col("n") == 2 * F.size("readings")
    wrong = F.raise_error(F.lit(f"feed folders at {root} do not hold the rendered lines"))
    return lines.select("feed", F.explode(F.when(same, F.col("readings")).otherwise(wrong)).alias("reading"), "line") \
        .select("feed", "reading.reading_id", "line")


# --- means -----------------------------------------------------------------------------

def mean_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of non-NULL values per host and stored tag."""
    return features.mean_by_metric(_readings(spark, data_dir), ("host",))


def mean_of_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-host means averaged again across hosts, unweighted."""
    return features.mean_of_means(features.mean_by_metric(_readings(spark, data_dir), ("host",)))


def sliding_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means per host and metric over 3-second event-time windows sliding by 1 second."""
    return features.window_means(_readings(spark, data_dir), "3 seconds", "1 second")


def tumbling_means_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means per host and metric over UTC hours."""
    return features.window_means(_readings(spark, data_dir), "1 hour")


def to_feature_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and UTC hour, one feature row with a cpu, disk and net mean."""
    rows = features.window_feature_rows(_readings(spark, data_dir), "1 hour")
    return rows.select("host", "window_start", *METRICS)


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly feature rows marked with the metrics that are absent or not finite."""
    rows = features.window_feature_rows(_readings(spark, data_dir), "1 hour")
    return features.check_completeness(rows).select("host", "window_start", "missing", "complete")


# --- verdicts --------------------------------------------------------------------------

def window_verdicts(readings: DataFrame, model: CentroidModel, length: str, slide: str | None = None,
                    keys=("host",)) -> DataFrame:
    """Score every key's event-time windows (table or stream): one verdict per window with a known row."""
    rows = features.window_feature_rows(readings, length, slide, keys)
    return flag_anomalies(rows, model)


def monitor_windows(spark: SparkSession, data_dir: str, model_id: int = SCORING_MODEL) -> DataFrame:
    """Each host's 3-second windows sliding by 1 second, scored against a catalog model."""
    model = catalog_model(spark, data_dir, model_id)
    return window_verdicts(_readings(spark, data_dir), model, "3 seconds", "1 second")


def monitor_windows_hourly(spark: SparkSession, data_dir: str, model_id: int = HOURLY_MODEL) -> DataFrame:
    """Each host's UTC hours scored against a catalog model: which hours left the normal cluster."""
    model = catalog_model(spark, data_dir, model_id)
    return window_verdicts(_readings(spark, data_dir), model, "1 hour")


def anomaly_hours_by_host(spark: SparkSession, data_dir: str, model_id: int = HOURLY_MODEL) -> DataFrame:
    """Per host: hourly windows by status and the first anomalous hour."""
    return quality.verdict_summary(monitor_windows_hourly(spark, data_dir, model_id))


def alert_episodes(spark: SparkSession, data_dir: str, model_id: int = HOURLY_MODEL) -> DataFrame:
    """Per host, runs of back-to-back anomalous hours as incidents, with their peak distance."""
    return quality.alert_episodes(monitor_windows_hourly(spark, data_dir, model_id))


def explain_anomalies(spark: SparkSession, data_dir: str, model_id: int = HOURLY_MODEL) -> DataFrame:
    """For each anomalous hour, the metric and the reading that were furthest off, and whether that reading alone caused it."""
    return causes.explain_anomalies(monitor_windows_hourly(spark, data_dir, model_id), _readings(spark, data_dir),
                                    catalog_model(spark, data_dir, model_id))


def monitor_drift(spark: SparkSession, data_dir: str, model_id: int = HOURLY_MODEL) -> DataFrame:
    """Per host and UTC day: share of complete hours outside the normal cluster against the training share.

    The training share is the fraction of training points whose nearest centre
    is not the normal one; a day whose ratio is far above 1 suggests the model
    no longer describes the host.  The training share is one number from one
    global aggregate.
    """
    model = catalog_model(spark, data_dir, model_id)
    points = assign_cluster(read_table(spark, data_dir, "training_points"), model)
    share = points.agg(F.avg((F.col("cluster") != F.lit(int(model.normal))).cast("double"))).collect()[0][0]
    hours = monitor_windows_hourly(spark, data_dir, model_id).where(F.col("status") != "incomplete")
    daily = (hours.groupBy("host", utc_day(F.col("window_start")).alias("day"))
             .agg(F.count(F.lit(1)).alias("n_hours"), F.count(F.when(F.col("status") == "anomaly", 1)).alias("n_anomaly")))
    return (daily.withColumn("anomaly_share", F.col("n_anomaly") / F.col("n_hours"))
            .withColumn("training_share", F.lit(share).cast("double"))
            .withColumn("ratio", F.when(F.col("training_share") > 0, F.col("anomaly_share") / F.col("training_share"))))


def flag_anomalies_daily(spark: SparkSession, data_dir: str, model_id: int = DAILY_MODEL) -> DataFrame:
    """Per-host daily means scored against a catalog model, features bound by name."""
    model = catalog_model(spark, data_dir, model_id)
    kept = _readings(spark, data_dir).where(F.col("ts").isNotNull())
    rows = features.feature_rows(kept, ["host", utc_day(F.col("ts")).alias("day")])
    return flag_anomalies(rows, model).select("host", "day", *METRICS, "cluster", "distance", "status", "missing")


def readings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-host profile of unknown tags, missing fields, non-finite values, repeats and late rows."""
    return quality.readings_quality_report(_readings(spark, data_dir))


# --- lateness --------------------------------------------------------------------------

def late_readings(spark: SparkSession, data_dir: str, delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Known-tag readings whose event time is behind their arrival batch's watermark.

    These are the rows a windowed stream with that watermark drops.
    """
    readings = _readings(spark, data_dir)
    marks = lateness.arrival_watermarks(readings, delay_seconds)
    kept = (records.filter_known_metrics(readings).where(F.col("ts").isNotNull())
            .withColumn("batch", floor_time(F.col("arrived_at"), 3600)))
    return (kept.join(marks, "batch")
            .where(F.col("ts") < F.col("watermark"))
            .select("reading_id", "host", "type", "ts", "arrived_at", "watermark"))


def late_verdict_changes(spark: SparkSession, data_dir: str, model_id: int = SCORING_MODEL,
                         delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Per host and 3-second window that lost rows to the watermark: would they have changed the verdict?

    Helps to choose the delay: ``delay_needed`` says how long it would have to be.
    """
    return lateness.late_verdict_changes(_readings(spark, data_dir), catalog_model(spark, data_dir, model_id), delay_seconds)


def blind_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells in which a host sent nothing or lacked a metric, so that a silent machine does not pass for a healthy one.

    The span runs from the first to the last hour in which any host has a reading.
    """
    readings = _readings(spark, data_dir)
    timed = records.filter_known_metrics(readings).where(F.col("ts").isNotNull())
    hour = floor_time(F.col("ts"), 3600)
    first, last = timed.agg(F.min(hour), F.max(hour) + F.expr("INTERVAL 1 HOUR")).first()
    hours = features.check_completeness(features.window_feature_rows(readings, "1 hour"))
    return quality.blind_spells(hours, readings, first, last)


# --- expected results in SQL (DuckDB) ----------------------------------------------


FILTER_KNOWN_METRICS_SQL = f"SELECT * FROM readings WHERE {KNOWN}"

MEAN_BY_METRIC_SQL = """
SELECT host, type, avg(value) AS mean, count(value) AS n
FROM readings WHERE type IS NOT NULL GROUP BY host, type"""

MEAN_OF_MEANS_SQL = f"""
SELECT type, avg(mean) AS mean, count(mean) AS n_hosts
FROM ({MEAN_BY_METRIC_SQL}) WHERE {KNOWN} GROUP BY type"""

TUMBLING_MEANS_HOURLY_SQL = f"""
SELECT host, type, {HOUR} AS window_start, {HOUR} + INTERVAL 1 HOUR AS window_end,
       avg(value) AS mean, count(*) AS n
FROM readings WHERE {KNOWN} AND ts IS NOT NULL GROUP BY host, type, {HOUR}"""

SLIDING_MEANS_SQL = f"""
WITH w AS (
  SELECT host, type, value,
         to_timestamp(floor(epoch(ts)) - s) AS window_start
  FROM readings, range(0, 3) AS t(s)
  WHERE {KNOWN} AND ts IS NOT NULL)
SELECT host, type, window_start, window_start + INTERVAL 3 SECOND AS window_end, avg(value) AS mean,
       count(*) AS n
FROM w GROUP BY host, type, window_start"""

TO_FEATURE_ROW_SQL = f"SELECT host, window_start, cpu, disk, net FROM ({hourly_feature_rows_sql()})"

CHECK_COMPLETENESS_SQL = f"""
SELECT host, window_start,
       list_filter(['cpu', 'disk', 'net'], lambda x: NOT coalesce(isfinite(CASE x WHEN 'cpu' THEN cpu
                   WHEN 'disk' THEN disk ELSE net END), false)) AS missing,
       coalesce(isfinite(cpu), false) AND coalesce(isfinite(disk), false) AND coalesce(isfinite(net), false)
         AS complete
FROM ({hourly_feature_rows_sql()})"""

MONITOR_WINDOWS_HOURLY_SQL = verdicts_sql(hourly_feature_rows_sql(), ["host", "window_start", "window_end"],
                                          HOURLY_MODEL)

ANOMALY_HOURS_BY_HOST_SQL = f"""
SELECT host, count(*) AS n_windows, count(*) FILTER (status = 'normal') AS n_normal,
       count(*) FILTER (status = 'anomaly') AS n_anomaly, count(*) FILTER (status = 'incomplete') AS n_incomplete,
       min(window_start) FILTER (status = 'anomaly') AS first_anomaly
FROM ({MONITOR_WINDOWS_HOURLY_SQL}) GROUP BY host"""

_DAILY_ROWS = f"""
SELECT host, CAST(to_timestamp(floor(epoch(ts) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       avg(CASE WHEN type = 'cpu' THEN value END) AS cpu,
       avg(CASE WHEN type = 'disk' THEN value END) AS disk,
       avg(CASE WHEN type = 'net' THEN value END) AS net
FROM readings WHERE {KNOWN} AND ts IS NOT NULL GROUP BY 1, 2"""

FLAG_ANOMALIES_DAILY_SQL = verdicts_sql(_DAILY_ROWS, ["host", "day"], DAILY_MODEL)

_SLIDING_ROWS = f"""
SELECT host, window_start, window_start + INTERVAL 3 SECOND AS window_end,
       avg(CASE WHEN type = 'cpu' THEN value END) AS cpu,
       avg(CASE WHEN type = 'disk' THEN value END) AS disk,
       avg(CASE WHEN type = 'net' THEN value END) AS net
FROM (SELECT host, type, value, to_timestamp(floor(epoch(ts)) - s) AS window_start
      FROM readings, range(0, 3) AS t(s) WHERE {KNOWN} AND ts IS NOT NULL)
GROUP BY host, window_start"""

MONITOR_WINDOWS_SQL = verdicts_sql(_SLIDING_ROWS, ["host", "window_start", "window_end"], SCORING_MODEL)

READINGS_QUALITY_REPORT_SQL = f"""
SELECT host, count(*) AS n_rows,
       count(*) FILTER (type IS NULL OR NOT ({KNOWN})) AS n_unknown_type,
       count(*) FILTER (ts IS NULL) AS n_null_ts,
       count(*) FILTER (value IS NULL) AS n_null_value,
       count(*) FILTER (value IS NOT NULL AND NOT isfinite(value)) AS n_nonfinite,
       count(*) - count(DISTINCT reading_id) AS n_repeated,
       count(*) FILTER (ts IS NOT NULL AND arrived_at > ts + INTERVAL 10 MINUTE) AS n_late
FROM readings GROUP BY host"""

LATE_READINGS_SQL = f"""
WITH b AS (
  SELECT floor(epoch(arrived_at) / 3600) AS batch, max(ts) AS max_ts FROM readings GROUP BY 1),
w AS (
  SELECT batch, max(max_ts) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 10 MINUTE AS watermark
  FROM b)
SELECT r.reading_id, r.host, r.type, r.ts, r.arrived_at, w.watermark
FROM readings r JOIN w ON floor(epoch(r.arrived_at) / 3600) = w.batch
WHERE r.{KNOWN} AND r.ts IS NOT NULL AND r.ts < w.watermark"""

_PARTS = "string_split(line, ',')"

PARSE_METRIC_LINES_SQL = f"""
SELECT line_id, host, arrived_at, {_PARTS}[1] AS type,
       CASE WHEN regexp_full_match({strip(_PARTS + '[2]')}, '{NUMBER_REGEX}')
            THEN CAST({strip(_PARTS + '[2]')} AS DOUBLE) ELSE 0.0 END AS value
FROM feed_lines WHERE len({_PARTS}) = 2"""

INVALID_LINES_SQL = f"""
SELECT * FROM (
  SELECT line_id, feed, file_name, line,
         CASE WHEN len({_PARTS}) <> 2 THEN 'bad_arity'
              WHEN NOT regexp_full_match({strip(_PARTS + '[2]')}, '{NUMBER_REGEX}') THEN 'bad_value' END AS reason
  FROM feed_lines) WHERE reason IS NOT NULL"""

FEED_QUALITY_REPORT_SQL = f"""
SELECT feed, count(*) AS n_lines,
       count(*) FILTER (len({_PARTS}) <> 2) AS n_bad_arity,
       count(*) FILTER (len({_PARTS}) = 2 AND NOT regexp_full_match({strip(_PARTS + '[2]')}, '{NUMBER_REGEX}'))
         AS n_bad_value,
       count(*) FILTER (len({_PARTS}) = 2 AND {_PARTS}[1] NOT IN ('cpu', 'disk', 'net')) AS n_unknown_tag
FROM feed_lines GROUP BY feed"""

ALERT_EPISODES_SQL = f"""
WITH a AS (SELECT * FROM ({MONITOR_WINDOWS_HOURLY_SQL}) WHERE status = 'anomaly'),
s AS (
  SELECT *, CASE WHEN lag(window_end) OVER (PARTITION BY host ORDER BY window_start) = window_start
                 THEN 0 ELSE 1 END AS new_episode
  FROM a),
e AS (SELECT *, sum(new_episode) OVER (PARTITION BY host ORDER BY window_start
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode FROM s)
SELECT host, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS n_windows,
       max(distance) AS peak_distance, list_sort(list_distinct(list(cluster))) AS clusters
FROM e GROUP BY host, episode"""

_OFF = f"""
WITH n AS (
  SELECT ce.center[list_position(m.features, 'cpu')] AS n_cpu, ce.center[list_position(m.features, 'disk')] AS n_disk,
         ce.center[list_position(m.features, 'net')] AS n_net
  FROM models m JOIN ({NORMALS}) k USING (model_id) JOIN centroids ce ON ce.model_id = m.model_id AND ce.cluster = k.normal
  WHERE m.model_id = {HOURLY_MODEL}),
a AS (
  SELECT v.host, v.window_start, v.cpu, v.disk, v.net, n.*,
         CASE WHEN abs(cpu - n_cpu) >= greatest(abs(disk - n_disk), abs(net - n_net)) THEN 'cpu'
              WHEN abs(disk - n_disk) >= abs(net - n_net) THEN 'disk' ELSE 'net' END AS metric
  FROM ({MONITOR_WINDOWS_HOURLY_SQL}) v, n WHERE v.status = 'anomaly'),
e AS (
  SELECT *, CASE metric WHEN 'cpu' THEN cpu WHEN 'disk' THEN disk ELSE net END AS mean,
         CASE metric WHEN 'cpu' THEN n_cpu WHEN 'disk' THEN n_disk ELSE n_net END AS expected
  FROM a),
o AS (
  SELECT e.*, r.reading_id, r.ts, r.value, row_number() OVER own AS place, first(r.reading_id) OVER own AS worst
  FROM e JOIN readings r ON r.host = e.host AND r.type = e.metric AND {HOUR} = e.window_start
  WHERE r.value IS NOT NULL
  WINDOW own AS (PARTITION BY e.host, e.window_start ORDER BY abs(r.value - e.expected) DESC, r.ts, r.reading_id))
SELECT *, avg(value) FILTER (reading_id <> worst) OVER (PARTITION BY host, window_start) AS rest FROM o QUALIFY place = 1"""

_WITHOUT_WORST = "SELECT host, window_start, " + ", ".join(
    f"CASE WHEN metric = '{m}' THEN rest ELSE {m} END AS {m}" for m in METRICS) + f" FROM ({_OFF})"

EXPLAIN_ANOMALIES_SQL = f"""
SELECT o.host, o.window_start, o.metric, o.mean, o.expected, o.reading_id, o.ts AS reading_ts, o.value AS reading_value,
       w.status = 'normal' AS one_off
FROM ({_OFF}) o JOIN ({verdicts_sql(_WITHOUT_WORST, ["host", "window_start"], HOURLY_MODEL)}) w USING (host, window_start)"""

_TIMED_LINE = ("type || ',' || coalesce(strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), '') || ',' || "
               "coalesce(CASE WHEN isnan(value) THEN 'NaN' ELSE CAST(value AS VARCHAR) END, '')")

# DuckDB prints doubles in plain decimal across the readings' range, except NaN, mapped here.
FORMAT_TIMED_LINES_SQL = f"SELECT reading_id, {_TIMED_LINE} AS line FROM readings WHERE {KNOWN}"

EXPORT_TIMED_FEEDS_SQL = f"SELECT type AS feed, reading_id, {_TIMED_LINE} AS line FROM readings WHERE {KNOWN}"

MONITOR_DRIFT_SQL = f"""
WITH h AS (SELECT * FROM ({MONITOR_WINDOWS_HOURLY_SQL}) WHERE status <> 'incomplete'),
t AS (
  SELECT avg(CASE WHEN p.cluster <> (SELECT normal FROM ({NORMALS}) WHERE model_id = {HOURLY_MODEL})
                  THEN 1.0 ELSE 0.0 END) AS share
  FROM ({point_scores_sql(HOURLY_MODEL)}) p),
d AS (
  SELECT host, CAST(to_timestamp(floor(epoch(window_start) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
         count(*) AS n_hours, count(*) FILTER (status = 'anomaly') AS n_anomaly
  FROM h GROUP BY 1, 2)
SELECT host, day, n_hours, n_anomaly, n_anomaly / n_hours AS anomaly_share, t.share AS training_share,
       CASE WHEN t.share > 0 THEN (n_anomaly / n_hours) / t.share END AS ratio
FROM d, t"""

BLIND_SPELLS_SQL = f"""
WITH w AS (SELECT host, window_start, complete FROM ({CHECK_COMPLETENESS_SQL})),
span AS (SELECT min(window_start) AS a, max(window_start) AS b FROM w),
grid AS (
  SELECT h.host, g.hour FROM (SELECT DISTINCT host FROM readings) h,
         (SELECT unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS hour FROM span WHERE a IS NOT NULL) g),
blind AS (
  SELECT grid.host, hour, w.complete IS NULL AS silent,
         epoch(hour) / 3600 - row_number() OVER (PARTITION BY grid.host ORDER BY hour) AS run
  FROM grid LEFT JOIN w ON grid.host = w.host AND grid.hour = w.window_start
  WHERE w.complete IS DISTINCT FROM true)
SELECT host, min(hour) AS blind_from, max(hour) + INTERVAL 1 HOUR AS blind_to, count(*) AS n_hours,
       count(*) FILTER (silent) AS n_silent, count(*) FILTER (NOT silent) AS n_incomplete
FROM blind GROUP BY host, run"""

_WINDOWS_WITH_LATE_ROWS = f"""
WITH b AS (SELECT floor(epoch(arrived_at) / 3600) AS batch, max(ts) AS max_ts FROM readings GROUP BY 1),
m AS (SELECT batch, max(max_ts) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM b),
x AS (
  SELECT r.host, r.type, r.value, to_timestamp(floor(epoch(r.ts)) - t.s) AS window_start, m.seen
  FROM readings r JOIN m ON floor(epoch(r.arrived_at) / 3600) = m.batch, range(0, 3) AS t(s)
  WHERE r.{KNOWN} AND r.ts IS NOT NULL),
y AS (SELECT *, coalesce(window_start + INTERVAL 3 SECOND <= seen - INTERVAL 10 MINUTE, false) AS late FROM x)
SELECT host, window_start, count(*) FILTER (late) AS n_dropped, count(*) FILTER (NOT late) AS n_kept,
       max(epoch(seen) - epoch(window_start) - 3) FILTER (late) AS delay_needed,
       {", ".join(f"avg(value) FILTER (type = '{m}' AND NOT late) AS live_{m}, avg(value) FILTER (type = '{m}') AS full_{m}"
                  for m in METRICS)}
FROM y GROUP BY host, window_start HAVING count(*) FILTER (late) > 0"""


def _late_statuses(which: str) -> str:
    means = ", ".join(f"{which}_{m} AS {m}" for m in METRICS)
    return verdicts_sql(f"SELECT host, window_start, {means} FROM ({_WINDOWS_WITH_LATE_ROWS})", ["host", "window_start"],
                        SCORING_MODEL)


LATE_VERDICT_CHANGES_SQL = f"""
SELECT d.host, d.window_start, d.window_start + INTERVAL 3 SECOND AS window_end, d.n_dropped,
       CASE WHEN d.n_kept > 0 THEN l.status END AS live_status, f.status AS full_status,
       (CASE WHEN d.n_kept > 0 THEN l.status END) IS DISTINCT FROM f.status AS changed, d.delay_needed
FROM ({_WINDOWS_WITH_LATE_ROWS}) d JOIN ({_late_statuses("live")}) l USING (host, window_start)
JOIN ({_late_statuses("full")}) f USING (host, window_start)"""
