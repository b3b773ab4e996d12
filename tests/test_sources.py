"""Reading raw archive files and writing feed folders and training lines."""

import datetime as dt
import os

from metricwatch.sources.archive import list_files, read_text_lines
from metricwatch.sources.feeds import BUNDLE, number_lines, read_feed_folders, stream_text_lines, write_feed_folders
from metricwatch.streaming.sink import BatchSink, read_batches
from metricwatch.sources.training import training_lines


def test_archive_lines_keep_their_positions(spark, scratch):
    root = os.path.join(scratch, "archive")
    os.makedirs(os.path.join(root, "h1"))
    big = ["timestamp,value"] + [f"2024-02-01 00:00:00,{i}" for i in range(5000)]
    with open(os.path.join(root, "h1", "cpu_utilization.csv"), "w") as f:
        f.write("\n".join(big))
    with open(os.path.join(root, "h1", "network_in.csv"), "w") as f:
        f.write("timestamp,value\n\nt,1")
    open(os.path.join(root, "h1", "disk_empty.csv"), "w").close()
    # Small split size so the large file is read in several splits.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = read_text_lines(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    cpu = sorted((r["line_no"], r["line"]) for r in rows if r["file_path"] == "h1/cpu_utilization.csv")
    assert [line for _, line in cpu] == big and [n for n, _ in cpu] == list(range(len(big)))
    net = sorted((r["line_no"], r["line"]) for r in rows if r["file_path"] == "h1/network_in.csv")
    assert net == [(0, "timestamp,value"), (1, ""), (2, "t,1")]
    listing = {r["file_path"]: r["size_bytes"] for r in list_files(spark, root).collect()}
    assert listing["h1/disk_empty.csv"] == 0 and len(listing) == 3


def test_feed_folders_round_trip(spark, scratch):
    rows = [("h1", "cpu", i, f"cpu,{i}") for i in range(5)] + [("h1", "net", 0, "net,")]
    df = spark.createDataFrame(rows, "host string, feed string, pos long, line string")
    root = os.path.join(scratch, "feeds")
    write_feed_folders(df, root)
    assert os.path.isdir(os.path.join(root, "host=h1", "feed=cpu"))
    back = sorted((r["feed"], r["line"]) for r in read_feed_folders(spark, root).collect())
    assert back == sorted((f, line) for _, f, _, line in rows)


def test_number_lines_within_a_batch(spark, scratch):
    root = os.path.join(scratch, "lines")
    os.makedirs(root)
    for name, n in (("a.csv", 4), ("b.csv", 2)):
        with open(os.path.join(root, name), "w") as f:
            f.write("\n".join(f"{name}:{i}" for i in range(n)))
    batch = spark.read.text(root).selectExpr("value AS line", "_metadata.file_path AS file_path",
                                             "_metadata.file_block_start AS file_block_start",
                                             "monotonically_increasing_id() AS scan_id")
    got = sorted((r["line"], r["line_no"]) for r in number_lines(batch).collect())
    assert got == sorted([(f"a.csv:{i}", i) for i in range(4)] + [(f"b.csv:{i}", i) for i in range(2)])


def test_bundled_files_keep_their_names_and_line_numbers(spark, scratch):
    root, out, checkpoint = (os.path.join(scratch, name) for name in ("bundles", "out", "checkpoint"))
    at = dt.datetime(2024, 3, 4, 1, 2, 3, tzinfo=dt.timezone.utc)
    files = {("h1", "f", "a.csv"): 4, ("h1", "f", "b.csv"): 2, ("h2", "f", "a.csv"): 3}
    rows = [(*file, at, f"line {n}") for file, count in files.items() for n in range(count)]
    spark.createDataFrame(rows, BUNDLE).coalesce(1).write.parquet(root)
    lines = stream_text_lines(spark, root, bundled=True)
    lines.writeStream.foreachBatch(BatchSink(out, number_lines)).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start().awaitTermination()
    got = sorted((r.host, r.feed, r.file_name, r.arrived_at.timestamp(), r.line, r.line_no) for r in read_batches(spark, out).collect())
    assert got == sorted((*file, at.timestamp(), f"line {n}", n) for file, count in files.items() for n in range(count))


def test_training_lines_use_plain_decimals(spark):
    df = spark.createDataFrame([(33.48, 36.44, 202.91), (20.0, 96.97, 547457001.0)], "cpu double, disk double, net double")
    assert sorted(r["line"] for r in training_lines(df).collect()) == ["20.0,96.97,547457001.0", "33.48,36.44,202.91"]
