"""Running totals and list ranking that spread one long group or chain over all tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.llm.scratch import Scratch

#: A chain of at most so many links is walked in one task.
WALKED = 50_000
#: One in so many links of a longer chain stays for the next round.
SPACING = 8


def running(df: DataFrame, group: Sequence[str], order: Sequence[str], sums: dict[str, Column] | None = None,
            xors: dict[str, Column] | None = None) -> DataFrame:
    """``df`` with running sums and running exclusive ors of whole numbers within each group, its own row included.

    Rows are dealt into ranges by group and order, so a large group takes
    many ranges; only a range's first group has rows before the range, whose
    total is added.  Rows that are equal in ``order`` are counted in any order.
    """
    sums, xors = sums or {}, xors or {}
    values = {**sums, **xors}
    ranged = df.select("*", *(value.cast("long").alias(f"_{name}") for name, value in values.items()))
    ranged = Scratch(df.sparkSession, "ranges").save(
        ranged.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()))

    def total(name: str, column: str) -> Column:
        return F.sum(column) if name in sums else F.bit_xor(column)

    own = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy("_range", *group).agg(*(total(name, f"_{name}").alias(name) for name in values))
               .select("_range", *group, F.lag("_range").over(Window.partitionBy(*group).orderBy("_range")).alias("_before"),
                       *(total(name, name).over(earlier).alias(f"_{name}_carried") for name in values))
               .where("_before IS NOT NULL").drop("_before"))
    local = ranged.select("*", *(total(name, f"_{name}").over(own).alias(name) for name in values))
    # At most one row a range is carried.
    joined = local.join(F.broadcast(carried), ["_range", *group], "left")

    def with_carried(name: str) -> Column:
        before = F.coalesce(F.col(f"_{name}_carried"), F.lit(0))
        return (F.col(name) + before if name in sums else F.col(name).bitwiseXOR(before)).alias(name)

    return joined.select(*df.columns, *(with_carried(name) for name in values))


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Steps to the end of one chain, held whole."""
    before, last = {}, None
    for batch in batches:
        for at, to, steps in zip(*(column.to_pylist() for column in batch.columns)):
            if to is None:
                last = (at, steps)
            else:
                before[to] = (at, steps)
    found, total = {}, 0
    while last is not None:
        total += last[1]
        found[last[0]] = total
        last = before.get(last[0])
    yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["at", "steps"])


def steps_to_end(links: DataFrame, level: int = 0) -> DataFrame:
    """``(at, steps)`` of every link ``(at, next, steps)`` of a chain: the steps from there to its end, where ``next`` is NULL.

    Links jump over one another until each points to one of a few chosen
    stops, or behind the end; the stops make a shorter chain, which is ranked
    in the same way.
    """
    scratch = Scratch(links.sparkSession, "chain")
    now = scratch.save(links)
    if now.count() <= WALKED:
        return now.select("at", "next", "steps").coalesce(1).mapInArrow(_walk, "at string, steps long")

    def stops(link: str) -> Column:
        return F.pmod(F.xxhash64(link, F.lit(level)), F.lit(SPACING)) == 0

    under_way = F.col("next").isNotNull() & ~stops("next")
    while not now.where(under_way).isEmpty():
        far = now.select(F.col("at").alias("next"), F.col("next").alias("far"), F.col("steps").alias("more"))
        jumped = now.where(under_way).join(far, "next").select("at", F.col("far").alias("next"), F.expr("steps + more AS steps"))
        now = scratch.save(now.where(~under_way).select("at", "next", "steps").unionByName(jumped))
        scratch.drop_all_but_last()
    rest = steps_to_end(now.where(stops("at")), level + 1)
    rest = rest.select(F.col("at").alias("next"), F.col("steps").alias("more"))
    return now.join(rest, "next", "left").select("at", (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"))
