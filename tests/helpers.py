"""Comparison helpers for tests."""

import math


def norm(value, places: int = 6):
    """Makes a value comparable across engines: floats rounded, NaN as None, lists as tuples."""
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, places)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    return value


def rows_of(df_or_rows, places: int = 6) -> list[tuple]:
    rows = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return [tuple(norm(v, places) for v in row) for row in rows]


def same_rows(actual, expected) -> bool:
    return sorted(actual, key=repr) == sorted(expected, key=repr)
