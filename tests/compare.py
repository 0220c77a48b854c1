"""Multiset comparison of query results with tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

REL_TOL = 1e-6
ABS_TOL = 1e-9


def normalise(value):
    """A comparable form of one cell: UTC-naive times, floats, plain containers."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def _sort_key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float) and math.isnan(value):
        return (1, "")
    if isinstance(value, bool):
        return (2, str(value))
    if isinstance(value, (int, float)):
        return (3, f"{round(value, 4):+030.6f}")
    return (4, repr(value))


def _cells_equal(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_cells_equal(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(records) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in records]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Equal as multisets of rows, floats within tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"

    def key(row):
        return tuple(_sort_key(v) for v in row)

    for i, (a, e) in enumerate(zip(sorted(actual, key=key), sorted(expected, key=key))):
        assert len(a) == len(e), f"row {i}: {a} vs {e}"
        assert all(_cells_equal(x, y) for x, y in zip(a, e)), f"row {i}: {a} != {e}"
