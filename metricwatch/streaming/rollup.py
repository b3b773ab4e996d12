"""Roll a timed feed up into metric archive files while it arrives.

The files are the ones that training sets are drawn from, so later models see
what the monitors saw.  The stream holds no state.  Every trigger stores its
readings, averages the slots that they fall into over all that is stored, and
revises those lines of the archive.  A late reading therefore corrects its
slot, however late; a file that is delivered again changes nothing; and a
replayed trigger writes the same lines once more.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from heapq import merge
from itertools import groupby, islice
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricwatch.functions.metrics import is_finite, is_known_metric
from metricwatch.functions.text import plain_decimal
from metricwatch.functions.time import floor_time, utc_text
from metricwatch.operators.series import SERIES_FILES
from metricwatch.session import file_uri

HEADER = "timestamp,value"
#: Stored readings lie in one folder for each hour of their times, so a trigger reads back only the hours that it touches.
HOUR = 3600


def _slot_time(line: str) -> str:
    return line.split(",", 1)[0]


def revise_file(files: fs.FileSystem, path: str, revised: Iterator[str]) -> None:
    """Put ``revised`` lines, in time order, into an archive file, each in place of the line with the same time.

    Old and new lines are merged as they are read, so neither is held whole.
    The new file is written beside the old one under a hidden name, which
    readers skip, and then takes its place.
    """
    folder, name = path.rsplit("/", 1)
    files.create_dir(folder, recursive=True)
    exists = files.get_file_info(path).type == fs.FileType.File
    partial = f"{folder}/.{name}.{uuid4().hex}"
    try:
        with closing(files.open_input_stream(path) if exists else io.BytesIO()) as old, files.open_output_stream(partial) as new:
            kept = (line.rstrip("\n") for line in islice(io.TextIOWrapper(old, "utf-8", newline="\n"), 1, None))
            new.write(HEADER.encode())
            for _, lines in groupby(merge(kept, revised, key=_slot_time), _slot_time):
                *_, newest = lines
                new.write(f"\n{newest}".encode())
        files.move(partial, path)
    except BaseException:
        if files.get_file_info(partial).type == fs.FileType.File:
            files.delete_file(partial)
        raise


def write_archive_lines(lines: DataFrame, root: str) -> None:
    """Revise archive files by ``(file_path, line)`` rows; ``file_path`` is relative to ``root``, and lines start with their time.

    Each file is written by one task, straight to the shared file system.
    """
    uri = file_uri(lines.sparkSession, root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for path, group in groupby(rows, itemgetter(0)):
            revise_file(files, f"{base}/{path}", map(itemgetter(1), group))
            yield pa.record_batch([pa.array([path])], names=["file_path"])

    # Few lines can revise many long files, so the tasks follow the cores and not the size of the lines.
    tasks = lines.sparkSession.sparkContext.defaultParallelism
    written = (lines.select("file_path", "line").repartition(tasks, "file_path").sortWithinPartitions("file_path", "line")
               .mapInArrow(write, "file_path string"))
    written.write.format("noop").mode("overwrite").save()


def slot_means(readings: DataFrame, seconds: int, ids: Sequence[str]) -> DataFrame:
    """``(host, type, slot, value)``: the mean of each slot's readings; rows that are equal in ``ids`` count once."""
    once = readings.withColumn("slot", floor_time(F.col("ts"), seconds)).dropDuplicates(["host", "type", "slot", *ids])
    return once.groupBy("host", "type", "slot").agg(F.avg("value").alias("value"))


def roll_up_feed(readings: DataFrame, archive_root: str, store_path: str, checkpoint: str, seconds: int = 300,
                 ids: Sequence[str] = ("reading_id",), files: Mapping[str, str] = SERIES_FILES,
                 read: Callable[[DataFrame], DataFrame] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep one archive file per host and metric up to date with a stream of ``(host, type, ts, value)`` and ``ids``.

    A file has a header and a line ``yyyy-MM-dd HH:mm:ss,value`` (UTC) for each
    slot of ``seconds`` with a reading, in time order.  ``files`` names each
    metric's file.  ``seconds`` must divide an hour.  Readings with another tag,
    without a time or without a finite value don't count, nor do those of a
    host whose name cannot name a folder that archive readers look into.
    ``store_path`` keeps the readings that count.  ``read`` turns each
    micro-batch into readings, if the stream brings something else.
    """
    if HOUR % seconds:
        raise ValueError("seconds must divide an hour")
    name = F.create_map(*(F.lit(text) for pair in files.items() for text in pair))

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = read(batch) if read else batch
        counted = rows.where(is_known_metric(F.col("type"), list(files)) & F.col("ts").isNotNull() & is_finite(F.col("value"))
                             & F.col("host").rlike(r"^[^/._][^/]*\z"))
        columns = dict.fromkeys(["host", "type", "ts", "value", *ids])
        counted = counted.select(*columns, F.floor(F.unix_seconds("ts") / HOUR).alias("hour"), F.lit(batch_id).alias("batch_id")) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        try:
            hours = [row.hour for row in counted.select("hour").distinct().collect()]
            if not hours:
                return
            (counted.hint("rebalance", "hour").write.partitionBy("hour", "batch_id").mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").parquet(store_path))
            touched = counted.select("host", "type", floor_time(F.col("ts"), seconds).alias("slot")).distinct()
            stored = spark.read.schema(counted.schema).option("basePath", store_path) \
                .parquet(*(f"{store_path}/hour={hour}" for hour in hours))
            means = slot_means(stored, seconds, ids).join(touched, ["host", "type", "slot"], "left_semi")
            zone = spark.conf.get("spark.sql.session.timeZone", None)
            write_archive_lines(means.select(
                F.concat_ws("/", "host", name[F.col("type")]).alias("file_path"),
                F.concat_ws(",", utc_text(F.col("slot"), session_zone=zone), plain_decimal(F.col("value"))).alias("line")), archive_root)
        finally:
            counted.unpersist()

    writer = readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return writer.trigger(**(trigger or {"processingTime": f"{seconds} seconds"})).start()
