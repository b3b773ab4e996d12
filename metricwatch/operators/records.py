"""Line-level operators: field extraction, tagging, parsing, quarantine and rendering.

Each is a narrow transformation (no shuffle) built from column expressions, so
it runs at scan speed on any number of partitions and works unchanged on a
streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch import METRICS
from metricwatch.functions.metrics import is_known_metric, is_unknown_metric
from metricwatch.functions.time import read_utc, utc_text
from metricwatch.functions.text import comma_fields, is_number, lenient_number, plain_decimal, strip_blanks

# Substrings that tag an archive file with a metric, tested case-sensitively in
# this order; archive files say "network" where feeds say "net".
PATH_PATTERNS = (("cpu", "cpu"), ("disk", "disk"), ("network", "net"))


def extract_value_field(df: DataFrame, line_col: str = "line", out_col: str = "raw_value",
                        index: int = 1) -> DataFrame:
    """The ``index``-th comma field (zero-based), stripped of spaces and tabs.

    No quoting: quotes and other characters stay.  NULL when the line has too
    few fields, empty when the field is empty; extra fields are ignored.
    """
    field = F.get(comma_fields(F.col(line_col)), index)
    return df.withColumn(out_col, strip_blanks(field))


def csv_field(line_col: str = "line", index: int = 1):
    """First or second field (``index`` 0 or 1) of a CSV line as Spark's CSV reader sees it.

    Double quotes around a field are removed, then spaces and tabs are
    stripped; an empty field is NULL, and so is the second of a line without a
    comma.  Only lines with a double quote need the CSV parser.
    """
    parsed = F.from_csv(F.col(line_col), "f0 STRING, f1 STRING", {"mode": "PERMISSIVE"})
    plain = F.get(comma_fields(F.col(line_col)), index)
    return F.nullif(strip_blanks(F.when(F.contains(F.col(line_col), F.lit('"')), parsed[f"f{index}"]).otherwise(plain)), F.lit(""))


def file_name(path_col: str = "file_path"):
    """The text after the last '/'."""
    return F.substring_index(F.col(path_col), "/", -1)


def classify_by_path(df: DataFrame, match_on: str = "name", path_col: str = "file_path",
                     patterns: Sequence[tuple[str, str]] = PATH_PATTERNS, out_col: str = "type") -> DataFrame:
    """Tag rows with every metric whose pattern occurs in the file name (or whole path).

    A name matching several patterns yields one row per match; a name
    matching none yields no row.  ``match_on='path'`` tests folders too, so a
    folder called ``h07-disk`` tags all of its files as disk.
    """
    if match_on not in ("name", "path"):
        raise ValueError("match_on must be 'name' or 'path'")
    target = file_name(path_col) if match_on == "name" else F.col(path_col)
    tags = F.array_compact(F.array(*[F.when(target.contains(sub), F.lit(tag)) for sub, tag in patterns]))
    return df.withColumn(out_col, F.explode(tags))


def parse_metric_lines(df: DataFrame, line_col: str = "line", default: float = 0.0) -> DataFrame:
    """Parse untimed feed lines ``type,value``.

    Lines with exactly two comma fields are kept; the tag is the first field
    unchanged; a value that is not a number becomes ``default`` (and still
    counts in means).  Adds ``type`` and ``value``.
    """
    parts = comma_fields(F.col(line_col))
    return (df.withColumn("__parts", parts)
            .where(F.size("__parts") == 2)
            .withColumn("type", F.col("__parts")[0])
            .withColumn("value", lenient_number(F.col("__parts")[1], default))
            .drop("__parts"))


def parse_timed_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Read timed feed lines ``type,yyyy-MM-dd HH:mm:ss,value`` (UTC); every line is kept.

    Adds ``type`` as written, ``ts`` and ``value``, each NULL where the line
    has no such field or it cannot be read.  Further fields are ignored, and
    double quotes around a whole field are removed.
    """
    parts = F.transform(comma_fields(F.col(line_col)), lambda part: F.regexp_replace(part, r'(?s)^"(.*)"\z', "$1"))
    number = strip_blanks(F.get("__parts", 2))
    return (df.withColumn("__parts", parts)
            .withColumn("type", F.get("__parts", 0))
            .withColumn("ts", read_utc(F.get("__parts", 1)))
            .withColumn("value", F.when(is_number(number), number.try_cast("double")))
            .drop("__parts"))


def invalid_timed_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Quarantine of the timed feed: lines whose time (``bad_time``) or else value (``bad_value``) cannot be read."""
    read = parse_timed_lines(df, line_col)
    reason = F.when(F.col("ts").isNull(), F.lit("bad_time")).when(F.col("value").isNull(), F.lit("bad_value"))
    return read.select(*df.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def line_reason(line_col: str = "line"):
    """``bad_arity``, ``bad_value`` or NULL for a valid ``type,value`` line."""
    parts = comma_fields(F.col(line_col))
    return (F.when(F.size(parts) != 2, F.lit("bad_arity"))
            .when(~is_number(strip_blanks(F.get(parts, 1))), F.lit("bad_value")))


def invalid_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Quarantine: lines with the wrong number of fields or a value that is not a number."""
    return df.withColumn("reason", line_reason(line_col)).where(F.col("reason").isNotNull())


def filter_known_metrics(df: DataFrame, type_col: str = "type", metrics: Sequence[str] = METRICS) -> DataFrame:
    """Keep rows tagged exactly with one of ``metrics``; other, odd-cased and NULL tags go."""
    return df.where(is_known_metric(F.col(type_col), metrics))


def format_metric_lines(df: DataFrame, type_col: str = "type", value_col: str = "value",
                        out_col: str = "line") -> DataFrame:
    """Render ``type,value``; a NULL value renders as an empty field."""
    return df.withColumn(out_col, F.concat(F.col(type_col), F.lit(","),
                                           F.coalesce(F.col(value_col).cast("string"), F.lit(""))))


def format_timed_lines(df: DataFrame, type_col: str = "type", ts_col: str = "ts", value_col: str = "value",
                       out_col: str = "line") -> DataFrame:
    """Render ``type,yyyy-MM-dd HH:mm:ss,value`` with the time in UTC.

    The value is printed in plain decimal with the fewest digits that read
    back to the same double; NULL fields render empty.
    """
    zone = df.sparkSession.conf.get("spark.sql.session.timeZone", None)
    ts = F.coalesce(utc_text(F.col(ts_col), session_zone=zone), F.lit(""))
    value = F.coalesce(plain_decimal(F.col(value_col)), F.lit(""))
    return df.withColumn(out_col, F.concat(F.coalesce(F.col(type_col), F.lit("")), F.lit(","), ts,
                                           F.lit(","), value))


def feed_quality_report(lines: DataFrame, feed_col: str = "feed", line_col: str = "line",
                        metrics: Sequence[str] = METRICS) -> DataFrame:
    """Per feed folder: all lines, wrong-arity lines, bad values and well-formed lines with an unknown tag."""
    parts = comma_fields(F.col(line_col))
    reason = line_reason(line_col)
    unknown = (F.size(parts) == 2) & is_unknown_metric(parts[0], metrics)
    return (lines.groupBy(feed_col)
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count(F.when(reason == "bad_arity", 1)).alias("n_bad_arity"),
                 F.count(F.when(reason == "bad_value", 1)).alias("n_bad_value"),
                 F.count(F.when(unknown, 1)).alias("n_unknown_tag")))
