"""Column expressions shared by the operators."""

from metricwatch.functions.text import (
    NUMBER_PATTERN,
    comma_fields,
    is_number,
    lenient_number,
    plain_decimal,
    strip_blanks,
)
from metricwatch.functions.metrics import is_finite, is_known_metric, is_unknown_metric, metric_columns

__all__ = [
    "NUMBER_PATTERN",
    "comma_fields",
    "is_number",
    "lenient_number",
    "plain_decimal",
    "strip_blanks",
    "is_finite",
    "is_known_metric",
    "is_unknown_metric",
    "metric_columns",
]
