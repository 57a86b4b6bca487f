"""Joins and lookups against small lookup tables, with checked sizes.

Lookup tables (stations, the code list) are broadcast to every task so the
large incident table is never shuffled for a join.  A table is only broadcast
after a bounded count proves it small: ``df.limit(n + 1).count()`` reads at
most ``n + 1`` rows.  Beyond the bound each operator falls back to a shuffle
join with the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.sources.workspace import shared_root

# Largest lookup table broadcast or inlined into an expression.  The
# station and code tables hold tens to hundreds of rows.
DIMENSION_MAX_ROWS = 100_000


def fits(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows, reading at most one row more."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(
    df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS, bounded_by: DataFrame | None = None
) -> DataFrame:
    """``broadcast(df)`` when it is proven small, else ``df`` for a shuffle join.

    ``bounded_by`` names a table with at least as many rows as ``df`` (the
    table ``df`` was filtered or aggregated from); checking it instead avoids
    running ``df``'s own aggregation just to count it.
    """
    return F.broadcast(df) if fits(df if bounded_by is None else bounded_by, max_rows) else df


def join_normalized(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: Column,
    dim_key: Column,
    key_name: str = "key",
    max_rows: int = DIMENSION_MAX_ROWS,
) -> DataFrame:
    """Inner join on keys normalised on each side, the dimension broadcast when small.

    ``fact_key`` and ``dim_key`` are expressions over their tables (for example
    an upper-cased name and a remapped division).  The output has the fact's
    columns, the dimension's columns and the shared key as ``key_name``; a
    fact row matching several dimension rows appears once per match.
    """
    fact = fact.withColumn(key_name, fact_key)
    dim = dim.withColumn(key_name, dim_key).where(F.col(key_name).isNotNull())
    return fact.join(broadcast_if_small(dim, max_rows), key_name, "inner")


def lookup_codes(
    df: DataFrame,
    tokens: Column,
    dictionary: DataFrame,
    code_col: str = "code",
    token_name: str = "token",
    max_rows: int = DIMENSION_MAX_ROWS,
) -> DataFrame:
    """One row per (input row, token, dictionary row) whose code equals the token.

    ``tokens`` is an array column.  Unknown tokens drop out; a token written
    twice, or a code listed twice, gives two rows.  The dictionary is broadcast
    when small, so the exploded rows are never shuffled for the lookup.
    """
    exploded = df.withColumn(token_name, F.explode(tokens))
    dictionary = broadcast_if_small(dictionary, max_rows)
    return exploded.join(dictionary, exploded[token_name] == dictionary[code_col], "inner")


def materialized(df: DataFrame) -> DataFrame:
    """Computes ``df`` once and keeps it in the session's checkpoint folder.

    For small aggregates that a plan reads several times (a size check, a
    scalar subquery and joins): the input is scanned once, and the lineage is
    cut, so a lost executor re-reads the checkpoint instead of recomputing the
    aggregate.  The checkpoint folder comes from ``spark.checkpoint.dir`` and
    must be on shared storage.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)
