"""Top-k rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keeps the first ``k`` rows of each group, numbered 1..k.

    Ties get different numbers (``row_number``), so give ``order_by`` a final
    tie-breaker to make the choice deterministic.  Spark plans the filter on
    the row number as a per-group limit (``WindowGroupLimit``) applied before
    and after the shuffle, so each task keeps at most ``k`` rows per group.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)
