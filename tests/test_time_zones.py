"""Results do not depend on the session time zone: buckets and text are UTC."""

from metricwatch.operators import records
from metricwatch.operators.features import window_feature_rows
from metricwatch.plans.event_jobs import events_as_readings
from metricwatch.functions.time import utc_day


def _rows(spark):
    return spark.sql("SELECT 'cpu' AS type, TIMESTAMP'2024-03-04 23:30:00Z' AS ts, 1.0D AS value, 'h' AS host")


def test_text_days_and_hours_in_another_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = _rows(spark)
        assert records.format_timed_lines(df).collect()[0]["line"] == "cpu,2024-03-04 23:30:00,1.0"
        assert str(df.select(utc_day(df["ts"]).alias("d")).collect()[0]["d"]) == "2024-03-04"
        hour = window_feature_rows(df, "1 hour").collect()[0]["window_start"]
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert hour == window_feature_rows(_rows(spark), "1 hour").collect()[0]["window_start"]
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        naive = spark.sql("SELECT 'click' AS event_type, TIMESTAMP_NTZ'2024-01-01 00:00:00' AS ts, 5.0D AS value")
        instant = events_as_readings(naive).collect()[0]["ts"]
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = events_as_readings(spark.sql(
            "SELECT 'click' AS event_type, TIMESTAMP_NTZ'2024-01-01 00:00:00' AS ts, 5.0D AS value")).collect()[0]["ts"]
        assert instant.timestamp() == utc.timestamp()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
