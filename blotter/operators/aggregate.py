"""Grouped counts, rates and missing-value profiles.

Each operator is a single aggregate over its input, planned by Spark as a
partial (map-side) aggregate followed by a final one, so only one row per
group and task crosses the shuffle whatever the skew of the keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from blotter.functions.numbers import percentage


def count_where(
    df: DataFrame,
    keys: Sequence[str],
    cond: Column,
    name: str = "n_matching",
    keep_zero: bool = True,
) -> DataFrame:
    """Rows per group that meet ``cond`` (null counts as not met).

    With ``keep_zero=False`` groups without a matching row are left out.
    """
    out = df.groupBy(*keys).agg(F.count_if(cond).alias(name))
    return out if keep_zero else out.where(F.col(name) > 0)


def rate_by(
    df: DataFrame,
    keys: Sequence[str],
    cond: Column,
    keep_zero: bool = True,
    keep_null_keys: bool = False,
    matching: str = "n_matching",
    total: str = "n_total",
    pct: str = "pct",
) -> DataFrame:
    """Each group's rows meeting ``cond`` as a percentage of all its rows.

    One aggregate computes both counts, so the input is read once.  Groups with
    a null key are dropped unless ``keep_null_keys``; groups with no matching
    row are kept at 0 unless ``keep_zero`` is false.
    """
    if not keep_null_keys:
        for key in keys:
            df = df.where(F.col(key).isNotNull())
    out = df.groupBy(*keys).agg(
        F.count("*").alias(total),
        F.count_if(cond).alias(matching),
    )
    if not keep_zero:
        out = out.where(F.col(matching) > 0)
    return out.withColumn(pct, percentage(matching, total))


def _missing(field) -> Column:
    col = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def missing_value_counts(df: DataFrame) -> DataFrame:
    """Row count and missing values per column, in one pass over the table.

    A value is missing when it is null, or NaN in a float or double column;
    the text 'NaN' in a string column is not missing.  Returns one row:
    ``n_rows`` and ``columns``, an array of ``(column_name, n_missing)``.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(_missing(f)).alias(f"__m{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"__m{i}").alias("n_missing"))
        for i, f in enumerate(fields)
    ]
    return counts.select("n_rows", F.array(*entries).alias("columns"))


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column with missing values: ``n_rows, column_name, n_missing``."""
    return missing_value_counts(df).select("n_rows", F.inline("columns")).where("n_missing > 0")
