"""Labels and value mappings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Victim age groups: upper bounds (exclusive) and their labels; 65 and over is
# elderly and a missing age is unknown.
AGE_GROUP_BOUNDS = (18, 25, 65)
AGE_GROUP_LABELS = ("children", "young adults", "adults", "elderly")
AGE_UNKNOWN = "unknown"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def range_label(
    col: Column | str,
    bounds: Sequence[float],
    labels: Sequence[str],
    default: str | None = None,
) -> Column:
    """Labels a number by the half-open range it falls in.

    ``labels[i]`` covers values below ``bounds[i]`` and at or above the bound
    before it; the last label covers everything at or above the last bound.
    Null gives ``default``.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need exactly one more label than bounds")
    value = _c(col)
    expr = F.when(value.isNull(), F.lit(default))
    for bound, label in zip(bounds, labels):
        expr = expr.when(value < bound, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def age_group(age: Column | str) -> Column:
    """Victim age group from an integer age.

    Ages of 0 and below are 'children': the feed writes 0 when the age was not
    recorded, so that group is inflated by unrecorded ages.
    """
    return range_label(age, AGE_GROUP_BOUNDS, AGE_GROUP_LABELS, AGE_UNKNOWN)


def flag(cond: Column) -> Column:
    """1 where the condition holds, 0 where it fails or is null."""
    return F.when(cond, 1).otherwise(0)


def remap(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replaces listed values; other values, null included, pass through."""
    value = _c(col)
    if not mapping:
        return value
    expr = None
    for old, new in mapping.items():
        expr = F.when(value == old, F.lit(new)) if expr is None else expr.when(value == old, F.lit(new))
    return expr.otherwise(value)
