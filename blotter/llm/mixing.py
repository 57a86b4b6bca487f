"""Mixing document sources to target weights.

Every source gets a share of the mix by its weight.  A source's rate is its
target divided by its size: each document is taken ``floor(rate)`` times, and
once more with the fraction as probability.  The draw is a hash of the document
id, so reruns give the same mix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.columns import unit_interval
from blotter.operators.lookup import broadcast_if_small, materialized

# Hash seeds tried for each source; the one whose draw comes closest to the target is used.
SEEDS = 24


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target size per source, from one row per source with ``source`` and ``source_size``.

    The sources in code point order, null last, take the ``weights`` in turn.
    Together they get ``share`` times the total size; no target exceeds ``most``
    times its source, and what is cut off goes to the others by weight.  That
    settles at one level: each target is ``level * weight``, or the source's
    limit where that is lower.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((turn - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    fullest = Window.orderBy(F.col("limit") / F.col("weight"), "turn")
    before = F.coalesce(F.sum("limit").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("turn", turn)
        .withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("level", (F.sum("source_size").over(everything) * share - before) / rest)
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "turn", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))
    )


def mix_to_targets(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float],
    share: float = 1.0,
    most: float = 2.0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with the columns ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` measures a document (null counts as 0), ``weights``, ``share`` and
    ``most`` are those of ``source_targets``.  ``copies`` says how often the mix
    takes the document, at most ``ceil(most)`` times.

    A null source is a source of its own.  Documents with the same id and size
    are drawn alike.  Sources without any words take no copies.  Existing
    columns with one of the four names are replaced.
    """
    size = F.coalesce(size, F.lit(0)).cast("long")
    digest = materialized(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")))
    targets = source_targets(digest.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = materialized(targets.withColumn("rate", rate))

    def taken(key: Column, words: Column, seed: Column) -> Column:
        whole = F.floor("rate")
        return whole + (unit_interval(key, words, seed) <= F.col("rate") - whole).cast("long")

    draws = [F.sum(F.col("size") * taken(F.col("id"), F.col("size"), F.lit(s))).alias(f"draw_{s}") for s in range(SEEDS)]
    drawn = _with_rates(digest, rates, "source").groupBy("source").agg(F.first("target").alias("target"), *draws)
    misses = F.array(*(F.struct(F.abs(F.col(f"draw_{s}") - F.col("target")).alias("miss"), F.lit(s).alias("seed")) for s in range(SEEDS)))
    seeds = materialized(drawn.select(F.col("source").alias("of"), F.array_min(misses)["seed"].alias("seed")))
    plan = rates.join(seeds, F.col("source").eqNullSafe(F.col("of"))).select(F.struct("source", "source_size", "target", "rate", "seed").alias("plan"))
    # The documents' own columns stay in one struct, so that no name can clash.
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
    mixed = rows.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("plan.source")))
    mixed = mixed.withColumn("rate", F.col("plan.rate"))
    added = {"size": F.col("size"), "source_size": F.col("plan.source_size"), "target": F.col("plan.target"), "copies": taken(F.col("id"), F.col("size"), F.col("plan.seed"))}
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in added]
    return mixed.select(*kept, *(v.alias(k) for k, v in added.items()))


def _with_rates(rows: DataFrame, rates: DataFrame, source: str) -> DataFrame:
    rates = rates.select(F.col("source").alias("of"), "target", "rate")
    return rows.join(broadcast_if_small(rates), F.col(source).eqNullSafe(F.col("of"))).drop("of")


def emit_copies(mixed: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Every row as often as ``copies_col`` says, without that column."""
    repeats = F.array_repeat(F.lit(0), F.col(copies_col).cast("int"))
    return mixed.withColumn(copies_col, F.explode(repeats)).drop(copies_col)
