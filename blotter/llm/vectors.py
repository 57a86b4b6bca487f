"""Vectors in Spark columns and in Arrow batches."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vectors(table: DataFrame, id_col: str, vector_col: str, *others: Column | str) -> DataFrame:
    """``id``, ``vector`` and ``others`` of the rows with an id and a usable vector.

    A vector is usable if it is not null or empty and all its components are
    finite numbers.  If lengths differ, only the most common one stays (the
    longest on a tie).
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), *others)
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", number))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (length["length"] if length else 0))


def matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length as the rows of a float64 matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)
