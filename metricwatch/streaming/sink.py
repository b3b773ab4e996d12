"""The verdict sink: every micro-batch's rows in a queryable Parquet table.

Each batch has a folder of its own, ``batch_id=<id>``.  A batch replayed after
a failure replaces what its folder holds, also when it yields no rows now, and
never duplicates any.  ``foreachBatch`` delivers at least once, so the alert hook receives the
batch id and may be called again for a replayed batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AlertHook = Callable[[DataFrame, int], None]


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the rows of ``batch_id`` in the table at ``path``; without rows, a file with the columns remains."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


class BatchSink:
    """``foreachBatch`` target: transform the batch, store it by batch id, hand anomalies to a hook."""

    def __init__(self, path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                 on_alert: AlertHook | None = None):
        self.path = path
        self.transform = transform
        self.on_alert = on_alert

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.transform(batch) if self.transform else batch
        if self.on_alert is None:
            write_batch(rows, self.path, batch_id)
            return
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(rows, self.path, batch_id)
            self.on_alert(rows.where(F.col("status") == "anomaly"), batch_id)
        finally:
            rows.unpersist()


class AlertTable:
    """An alert hook that records each batch's anomalies in a table, replacing a replayed batch."""

    def __init__(self, path: str, columns: tuple[str, ...] | None = None):
        self.path = path
        self.columns = columns

    def __call__(self, anomalies: DataFrame, batch_id: int) -> None:
        rows = anomalies.select(*self.columns) if self.columns else anomalies
        write_batch(rows, self.path, batch_id)


class SlotTable:
    """Sums per time slot, written batch by batch, that add up to each slot's totals when they are read.

    The folders ``span=<n>/batch_id=<id>`` hold the slots of ten minutes each, so
    a batch reads back only the spans that it has slots in.  A replayed batch
    replaces its own sums.
    """

    SPAN_SECONDS = 600

    def __init__(self, path: str, slot: Sequence[str], parts: Sequence[str]):
        self.path = path
        self.slot = list(slot)
        self.parts = list(parts)

    def add(self, sums: DataFrame, batch_id: int) -> DataFrame:
        """Store ``total`` and ``n`` per slot and part, and return the totals over all batches of the same slots."""
        span = F.floor(F.unix_seconds(self.slot[0]) / self.SPAN_SECONDS)
        sums = sums.withColumn("span", span).withColumn("batch_id", F.lit(int(batch_id))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            spans = [row.span for row in sums.select("span").distinct().collect()]
            # Every span has a folder, and making folders takes longer than filling them; so all cores share them.
            tasks = max(1, min(len(spans), sums.sparkSession.sparkContext.defaultParallelism))
            (sums.repartition(tasks, "span").write.partitionBy("span", "batch_id").mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").parquet(self.path))
        finally:
            sums.unpersist()
        if not spans:
            return sums.drop("span", "batch_id")
        kept = sums.sparkSession.read.schema(sums.schema).option("basePath", self.path) \
            .parquet(*(f"{self.path}/span={n}" for n in spans))
        slots = kept.where(F.col("batch_id") == int(batch_id)).select(*self.slot).distinct()
        return kept.join(slots, self.slot, "left_semi").groupBy(*self.slot, *self.parts) \
            .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Every stored batch's rows."""
    return spark.read.parquet(path)


def read_latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest batch: the current state of a complete-mode query."""
    table = spark.read.parquet(path)
    last = table.agg(F.max("batch_id")).collect()[0][0]
    return table.where(F.col("batch_id") == F.lit(last))


def read_newest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The last row written for each key: the current state of an update-mode query."""
    table = spark.read.parquet(path)
    newest = table.groupBy(*keys).agg(F.max_by(F.struct(*table.columns), "batch_id").alias("newest"))
    return newest.select("newest.*")
