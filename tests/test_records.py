"""Line-level operators on small hand-built rows, odd rows included."""

from pyspark.sql import functions as F

from metricwatch.functions.text import lenient_number, plain_decimal
from metricwatch.operators import records


def test_parse_and_quarantine_untimed_lines(spark):
    lines = ["cpu,value", "cpu,10", "cpu, 20", "disk,1e2", "disk,", "net,200", "mem,5", "net,1,2", "garbage", ""]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    parsed = {r["line_id"]: (r["type"], r["value"]) for r in records.parse_metric_lines(df).collect()}
    assert parsed == {0: ("cpu", 0.0), 1: ("cpu", 10.0), 2: ("cpu", 20.0), 3: ("disk", 100.0), 4: ("disk", 0.0),
                      5: ("net", 200.0), 6: ("mem", 5.0)}
    known = records.filter_known_metrics(records.parse_metric_lines(df))
    means = {r["type"]: r["m"] for r in known.groupBy("type").agg(F.avg("value").alias("m")).collect()}
    assert means == {"cpu": 10.0, "disk": 50.0, "net": 200.0}
    reasons = {r["line_id"]: r["reason"] for r in records.invalid_lines(df).collect()}
    assert reasons == {0: "bad_value", 4: "bad_value", 7: "bad_arity", 8: "bad_arity", 9: "bad_arity"}


def test_number_grammar_is_pinned(spark):
    cases = {"1.5": 1.5, " 2 ": 2.0, "\t3\t": 3.0, "-4e1": -40.0, "+5E-1": 0.5, "NaN": float("nan"),
             "1.5d": 0.0, "1.5f": 0.0, "0x1p3": 0.0, "1_000": 0.0, "-nan": 0.0, ".5": 0.0, "n/a": 0.0, "": 0.0}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["x"] for r in df.select("v", lenient_number(F.col("v")).alias("x")).collect()}
    for text, want in cases.items():
        if want != want:
            assert got[text] != got[text], text
        else:
            assert got[text] == want, text


def test_tags_are_exact(spark):
    tags = ["cpu", "CPU", "cpu ", "disk ", None, "mem", "net", "Net", "disk"]
    df = spark.createDataFrame([(t,) for t in tags], "type string")
    assert sorted(r["type"] for r in records.filter_known_metrics(df).collect()) == ["cpu", "disk", "net"]


def test_extract_value_field_keeps_quotes_and_strips_blanks(spark):
    lines = ["t,1.5", "t, 2.5 ", "t,\t3", "t,7,x", 'a,"4"', "garbage", "t,", ""]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")
    got = [r["raw_value"] for r in records.extract_value_field(df).orderBy("line_id").collect()]
    assert got == ["1.5", "2.5", "3", "7", '"4"', None, "", None]


def test_classify_by_name_or_path(spark):
    paths = ["h1/a_cpu.csv", "h1/b_cpu_disk.csv", "h1/c_network.csv", "h1/CPU_Utilization.csv", "h2-disk/x.csv"]
    df = spark.createDataFrame([(p,) for p in paths], "file_path string")
    by_name = sorted((r["file_path"], r["type"]) for r in records.classify_by_path(df).collect())
    assert by_name == [("h1/a_cpu.csv", "cpu"), ("h1/b_cpu_disk.csv", "cpu"), ("h1/b_cpu_disk.csv", "disk"),
                       ("h1/c_network.csv", "net")]
    by_path = sorted((r["file_path"], r["type"]) for r in records.classify_by_path(df, "path").collect())
    assert ("h2-disk/x.csv", "disk") in by_path


def test_plain_decimal_round_trips(spark):
    values = [547457001.0, 39.41, -1.0, 1e-5, 0.002, 1e7, 123456789.125, -2.5e-7, 20.0, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["s"] for r in df.select(plain_decimal(F.col("x")).alias("s")).collect()]
    assert got[:9] == ["547457001.0", "39.41", "-1.0", "0.00001", "0.002", "10000000.0", "123456789.125",
                       "-0.00000025", "20.0"]
    assert got[9] == "NaN" and got[10] is None
    for text, value in zip(got[:9], values[:9]):
        assert "E" not in text and float(text) == value


def test_format_lines(spark):
    df = spark.sql("SELECT 'cpu' AS type, TIMESTAMP'2024-01-01 00:00:02' AS ts, 547457001.0D AS value "
                   "UNION ALL SELECT 'net', NULL, NULL")
    got = sorted(r["line"] for r in records.format_timed_lines(df).collect())
    assert got == ["cpu,2024-01-01 00:00:02,547457001.0", "net,,"]
    untimed = spark.createDataFrame([("cpu", "10"), ("disk", None)], "type string, value string")
    assert sorted(r["line"] for r in records.format_metric_lines(untimed).collect()) == ["cpu,10", "disk,"]


def test_feed_quality_report(spark):
    rows = [("stream_cpu", "cpu,1"), ("stream_cpu", "cpu,x"), ("stream_cpu", "CPU,5"), ("stream_cpu", "a,b,c"),
            ("stream_mem", "mem,1"), ("stream_mem", "")]
    df = spark.createDataFrame(rows, "feed string, line string")
    got = {r["feed"]: tuple(r)[1:] for r in records.feed_quality_report(df).collect()}
    assert got == {"stream_cpu": (4, 1, 1, 1), "stream_mem": (2, 1, 0, 1)}


def test_plain_decimal_at_extreme_magnitudes(spark):
    values = [1e20, -1e20, 1e38, 1e300, 1.7976931348623157e308, 1e-21, -1e-22, 5e-324, 1.2345678901234567e-5,
              9.999999e6, 1.0000001e7, 0.0, -0.001]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", plain_decimal(F.col("x")).alias("s")).collect():
        assert "E" not in r["s"] and "." in r["s"], r
        assert float(r["s"]) == r["x"], r


def test_a_line_terminator_after_the_number_makes_it_bad(spark):
    from metricwatch.operators.records import parse_metric_lines

    lines = spark.createDataFrame([("cpu,5\r",), ("cpu,5\u0085",), ("cpu,5",)], "line string")
    assert sorted(r["value"] for r in parse_metric_lines(lines).collect()) == [0.0, 0.0, 5.0]
