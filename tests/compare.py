"""Compare a Spark result with an expected result as multisets, with a relative float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def _sort_key(row):
    return repr(tuple(float(f"{v:.5g}") if isinstance(v, float) else v for v in row))


def normalise(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(got, want, rel: float = 1e-9, label: str = ""):
    g, w = normalise(got), normalise(want)
    bad = [(x, y) for x, y in zip(g, w) if not _same(x, y, rel)]
    if len(g) != len(w) or bad:
        raise AssertionError(f"{label}: {len(g)} rows vs {len(w)} expected; first differences {bad[:3]}")
