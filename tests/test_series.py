"""Archive scanning, alignment by position, exact sampling and profiling on built rows."""

import pytest
from pyspark.sql import functions as F

from metricwatch.operators import series


def _archive(spark):
    # A tiny archive: (file_path, line_no, line); line 0 of each file is its header.
    files = {
        "h1/a_cpu.csv": ["timestamp,value", "t,1.5", "t, 2.5"],
        "h1/b_cpu_disk.csv": ["timestamp,value", "t,7,x"],
        "h1/c_network.csv": ["timestamp,value", "t,100", "t,200"],
        "h1/h_network.csv": ["timestamp,value"],
        "h1/notes.txt": ["timestamp,value", "t,9"],
        "h1/sub/z_cpu.csv": ["timestamp,value", "t,9"],
        "h1/_cpu_tmp.csv": ["timestamp,value", "t,9"],
    }
    rows = [(p, i, line) for p, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    listing = spark.createDataFrame([(p, 1) for p in files] + [("h1/disk_empty.csv", 0)],
                                    "file_path string, size_bytes long")
    return lines, listing


def test_scan_and_profile_archive(spark):
    lines, listing = _archive(spark)
    scanned = sorted((r["file_path"], r["line_no"], r["raw_value"])
                     for r in series.scan_metric_archive(lines).collect())
    assert scanned == [("h1/a_cpu.csv", 1, "1.5"), ("h1/a_cpu.csv", 2, "2.5"), ("h1/b_cpu_disk.csv", 1, "7"),
                       ("h1/c_network.csv", 1, "100"), ("h1/c_network.csv", 2, "200")]
    prof = {r["type"]: (r["n_files"], r["n_records"], r["total_files"])
            for r in series.profile_archive(listing, lines).collect()}
    assert prof == {"cpu": (2, 3, 5), "disk": (2, 1, 5), "net": (2, 2, 5)}


def test_csv_value_rules(spark):
    lines = spark.createDataFrame([("h/x_cpu.csv", 0, "h"), ("h/x_cpu.csv", 1, '"t","5.5"'),
                                   ("h/x_cpu.csv", 2, "t,"), ("h/x_cpu.csv", 3, "garbage"),
                                   ("h/x_cpu.csv", 4, ""), ("h/x_cpu.csv", 5, "t,\t6 ")],
                                  "file_path string, line_no int, line string")
    got = sorted((r["line_no"], r["raw_value"]) for r in series.scan_metric_archive(lines).collect())
    assert got == [(1, "5.5"), (2, None), (3, None), (5, "6")]


def _series(spark):
    rows = [("h", "cpu", 0, "10"), ("h", "cpu", 1, "20"), ("h", "cpu", 2, "30"),
            ("h", "disk", 0, "100"), ("h", "disk", 1, "200"), ("h", "net", 0, "900"),
            ("g", "cpu", 0, None), ("g", "disk", 0, "1")]
    return spark.createDataFrame(rows, "host string, type string, pos long, raw_value string")


def test_align_pad_and_zip(spark):
    s = _series(spark)
    padded = sorted(tuple(r) for r in series.align_and_pad(s).where("host = 'h'").collect())
    assert padded == [("h", 0, "10", "100", "900"), ("h", 1, "20", "200", "0"), ("h", 2, "30", "0", "0")]
    nulls = sorted(tuple(r) for r in series.align_and_pad(s, None).where("host = 'h'").collect())
    assert nulls[2] == ("h", 2, "30", None, None)
    g = [tuple(r) for r in series.align_and_pad(s).where("host = 'g'").collect()]
    assert g == [("g", 0, None, "1", "0")]
    assert [tuple(r) for r in series.zip_by_position(s).collect()] == [("h", 0, "10", "100", "900")]
    long = series.to_long(series.align_and_pad(s).where("host = 'h'"))
    means = {r["type"]: r["m"] for r in long.groupBy("type").agg(F.avg(F.col("value").cast("double")).alias("m"))
             .collect()}
    assert means == {"cpu": 20.0, "disk": 100.0, "net": 300.0}
    lengths = sorted(tuple(r) for r in series.series_lengths(s).where("host = 'h'").collect())
    assert lengths == [("h", "cpu", 3, 3), ("h", "disk", 2, 3), ("h", "net", 1, 3)]


def _candidates(spark, n_per_type=300):
    rows = [(t, f"f{i % 7}", i, str(i % 13)) for t in ("cpu", "disk", "net") for i in range(n_per_type)]
    return spark.createDataFrame(rows, "type string, file_path string, line_no int, raw_value string")


def test_sample_exact_is_exact_and_repeatable(spark):
    cands = _candidates(spark)
    a = series.sample_exact(cands, 100, 42)
    rows = a.collect()
    assert len(rows) == 300
    for t in ("cpu", "disk", "net"):
        picked = [r for r in rows if r["type"] == t]
        assert sorted(r["pos"] for r in picked) == list(range(100))
        assert len({(r["file_path"], r["line_no"]) for r in picked}) == 100
    b = series.sample_exact(cands.repartition(5).orderBy(F.rand(7)), 100, 42)
    assert sorted(tuple(r) for r in rows) == sorted(tuple(r) for r in b.collect())
    c = series.sample_exact(cands, 100, 43).collect()
    assert sorted(tuple(r) for r in rows) != sorted(tuple(r) for r in c)


def test_sample_exact_fails_when_short(spark):
    with pytest.raises(ValueError):
        series.sample_exact(_candidates(spark, 50), 100, 42)


def test_sample_exact_is_roughly_uniform(spark):
    # Each of 60 candidates should be drawn about n/60 of the time over many seeds.
    cands = spark.createDataFrame([("cpu", "f", i, "v") for i in range(60)],
                                  "type string, file_path string, line_no int, raw_value string")
    counts = [0] * 60
    for seed in range(40):
        for r in series.sample_exact(cands, 15, seed, metrics=("cpu",)).collect():
            counts[r["line_no"]] += 1
    assert sum(counts) == 600
    assert max(counts) < 25 and min(counts) > 0
