"""Expressions over the metric tags and metric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricwatch import METRICS


def is_known_metric(col: Column, metrics: Sequence[str] = METRICS) -> Column:
    """Exact tag match for filters: case, spaces and no-break spaces count.

    A NULL tag gives NULL, which a filter drops; kept as a plain ``IN`` so it
    is pushed into the Parquet scan.
    """
    return col.isin(*metrics)


def is_unknown_metric(col: Column, metrics: Sequence[str] = METRICS) -> Column:
    """True for any tag that is not exactly one of ``metrics``, NULL included."""
    return ~F.coalesce(col.isin(*metrics), F.lit(False))


def is_finite(col: Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    return F.coalesce(col.isNotNull() & ~F.isnan(col) & (F.abs(col) < F.lit(float("inf"))), F.lit(False))


def metric_columns(type_col: str, value_col: str, metrics: Sequence[str] = METRICS,
                   agg=F.avg) -> list[Column]:
    """One aggregate per metric over the rows carrying that tag, named after it.

    This fuses the per-tag mean and the pivot into one aggregation, which is
    the only form a streaming query accepts (``pivot`` is not allowed there),
    and binds every value to its metric by name rather than by arrival order.
    """
    return [agg(F.when(F.col(type_col) == m, F.col(value_col))).alias(m) for m in metrics]
