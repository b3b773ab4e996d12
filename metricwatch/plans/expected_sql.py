"""Building blocks of the SQL statements (DuckDB dialect) of what the table jobs return.

The statements themselves are top-level constants next to each job; each is
an independent, row-by-row statement over the same Parquet tables registered
as views under their names, and the tests compare the Spark jobs with them.
Times are bucketed on epoch seconds, so no statement depends on a session
time zone.
"""

from __future__ import annotations

NUMBER_REGEX = r"^([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN)$"
KNOWN = "type IN ('cpu', 'disk', 'net')"
HOUR = "to_timestamp(floor(epoch(ts) / 3600) * 3600)"
FINITE = ("coalesce(isfinite(r.cpu), false) AND coalesce(isfinite(r.disk), false) "
          "AND coalesce(isfinite(r.net), false)")


def strip(expr: str) -> str:
    """Remove leading and trailing spaces and tabs."""
    return f"regexp_replace({expr}, '^[ \\t]+|[ \\t]+$', '', 'g')"


def verdicts_sql(rows_sql: str, keys: list[str], model_id: int) -> str:
    """Score feature rows ``(keys, cpu, disk, net)`` against catalog model ``model_id``.

    Centre coordinates are bound by name through ``models.features``; the
    nearest centre wins with ties to the lowest label; the normal cluster is
    the hand-set label, else the largest centre.
    """
    out_keys = "".join(f"r.{k}, " for k in keys)
    row_keys = "".join(f"{k}, " for k in keys)
    group = ("GROUP BY " + ", ".join(keys)) if keys else ""
    join = " AND ".join([f"r.{k} IS NOT DISTINCT FROM b.{k}" for k in keys] + [FINITE])
    return f"""
WITH r AS ({rows_sql}),
m AS (SELECT * FROM models WHERE model_id = {model_id}),
c AS (
  SELECT ce.cluster,
         ce.center[list_position(m.features, 'cpu')] AS c_cpu,
         ce.center[list_position(m.features, 'disk')] AS c_disk,
         ce.center[list_position(m.features, 'net')] AS c_net
  FROM centroids ce JOIN m ON ce.model_id = m.model_id),
nm AS (
  SELECT coalesce(max(m.normal_label),
                  arg_max(ce.cluster, struct_pack(s := ce.size, c := -ce.cluster))) AS normal
  FROM m LEFT JOIN centroids ce ON ce.model_id = m.model_id),
ok AS (SELECT * FROM r WHERE {FINITE}),
d AS (
  SELECT {row_keys}c.cluster, (r.cpu - c.c_cpu) ^ 2 + (r.disk - c.c_disk) ^ 2 + (r.net - c.c_net) ^ 2 AS d2
  FROM ok AS r, c),
b AS (
  SELECT {row_keys}arg_min(cluster, struct_pack(d := d2, l := cluster)) AS cluster, min(d2) AS d2
  FROM d {group})
SELECT {out_keys}r.cpu, r.disk, r.net, b.cluster, sqrt(b.d2) AS distance,
       CASE WHEN NOT ({FINITE}) THEN 'incomplete'
            WHEN b.cluster <> (SELECT normal FROM nm) THEN 'anomaly' ELSE 'normal' END AS status,
       list_filter(['cpu', 'disk', 'net'],
                   lambda x: NOT coalesce(isfinite(CASE x WHEN 'cpu' THEN r.cpu WHEN 'disk' THEN r.disk
                                                     ELSE r.net END), false)) AS missing
FROM r LEFT JOIN b ON {join}
"""


def point_scores_sql(model_id: int) -> str:
    """Nearest centre and distance of every training point for catalog model ``model_id``."""
    return f"""
WITH m AS (SELECT * FROM models WHERE model_id = {model_id}),
c AS (
  SELECT ce.cluster,
         ce.center[list_position(m.features, 'cpu')] AS c_cpu,
         ce.center[list_position(m.features, 'disk')] AS c_disk,
         ce.center[list_position(m.features, 'net')] AS c_net
  FROM centroids ce JOIN m ON ce.model_id = m.model_id),
d AS (
  SELECT p.point_id, c.cluster,
         (p.cpu - c.c_cpu) ^ 2 + (p.disk - c.c_disk) ^ 2 + (p.net - c.c_net) ^ 2 AS d2
  FROM training_points p, c)
SELECT point_id, arg_min(cluster, struct_pack(d := d2, l := cluster)) AS cluster, sqrt(min(d2)) AS distance,
       min(d2) AS squared
FROM d GROUP BY point_id
"""


NORMALS = """
SELECT m.model_id,
       coalesce(m.normal_label, arg_max(ce.cluster, struct_pack(s := ce.size, c := -ce.cluster))) AS normal,
       count(ce.cluster) AS n_centers
FROM models m LEFT JOIN centroids ce ON ce.model_id = m.model_id
GROUP BY m.model_id, m.normal_label
"""


def hourly_feature_rows_sql(keys: str = "host") -> str:
    """Per key and UTC hour: mean of each known metric's non-NULL values."""
    k = f"{keys}, " if keys else ""
    return f"""
SELECT {k}{HOUR} AS window_start, {HOUR} + INTERVAL 1 HOUR AS window_end,
       avg(CASE WHEN type = 'cpu' THEN value END) AS cpu,
       avg(CASE WHEN type = 'disk' THEN value END) AS disk,
       avg(CASE WHEN type = 'net' THEN value END) AS net
FROM readings WHERE {KNOWN} AND ts IS NOT NULL
GROUP BY {k}{HOUR}"""


def series_sql() -> str:
    """Every host's cpu, disk and net series, first line included."""
    return f"""
SELECT split_part(file_path, '/', 1) AS host,
       CASE split_part(file_path, '/', 2) WHEN 'cpu_utilization.csv' THEN 'cpu'
            WHEN 'disk_write_mbps.csv' THEN 'disk' WHEN 'network_in.csv' THEN 'net' END AS type,
       CAST(line_no AS BIGINT) AS pos,
       CASE WHEN len(string_split(line, ',')) >= 2 THEN {strip("string_split(line, ',')[2]")} END AS raw_value
FROM archive_lines
WHERE len(string_split(file_path, '/')) = 2
  AND split_part(file_path, '/', 2) IN ('cpu_utilization.csv', 'disk_write_mbps.csv', 'network_in.csv')"""
