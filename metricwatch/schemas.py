"""Fixed schemas of the feeds, tables and verdicts.  Nothing is inferred."""

from pyspark.sql import types as T

# Timed feed line: type,timestamp,value.  The value is read as double, not float,
# so large counters keep their digits.
TIMED_LINE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

FEED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

VERDICT_FIELDS = [
    T.StructField("cpu", T.DoubleType()),
    T.StructField("disk", T.DoubleType()),
    T.StructField("net", T.DoubleType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("missing", T.ArrayType(T.StringType())),
]
