"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def _sortable(x):
    if x is None:
        return (0,)
    if isinstance(x, tuple):
        return (2, tuple(_sortable(y) for y in x))
    if isinstance(x, (int, float)) and not isinstance(x, bool):
        return (1, "number", x)
    return (1, type(x).__name__, x)


def _key(row):
    return _sortable(tuple(row))


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, duck_rows, columns=None):
    a, b = normalise(spark_rows), normalise(duck_rows)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        for j, (p, q) in enumerate(zip(x, y)):
            name = columns[j] if columns else j
            if isinstance(p, float) and isinstance(q, float):
                assert math.isclose(p, q, rel_tol=1e-6, abs_tol=1e-6), f"row {i} column {name}: {p} != {q}"
            else:
                assert p == q, f"row {i} column {name}: {p!r} != {q!r}\n{x}\n{y}"
