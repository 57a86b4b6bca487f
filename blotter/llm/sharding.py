"""Stable shards by jump consistent hashing.

A key starts in shard 0 and jumps to higher shards as shards are added; where
it jumps depends on the key alone.  With ``n`` shards it stays where its last
jump below ``n`` led, so a new shard takes rows from all others and nothing
moves between old ones.  No table of shards is needed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.columns import unit_interval

# A key jumps about ln(n) times: at most 22 on average for 2**31 shards.  128
# jumps have a probability below 1e-50.
MOST_JUMPS = 128
# Each shard is numbered in so many pieces, so that no task sorts a whole shard.
PIECES = 512


def jump_shard(key: Column, n_shards: int) -> Column:
    """The shard, 0 to ``n_shards - 1``, of ``key``; all null keys share one shard."""
    start = F.struct(F.lit(0.0).alias("shard"), F.lit(0.0).alias("next"))

    def jump(at: Column, step: Column) -> Column:
        ahead = F.floor((at["next"] + 1) / unit_interval(key, step)).cast("double")
        inside = at["next"] < n_shards
        return F.struct(
            F.when(inside, at["next"]).otherwise(at["shard"]).alias("shard"),
            F.when(inside, ahead).otherwise(at["next"]).alias("next"),
        )

    steps = F.sequence(F.lit(1), F.lit(min(n_shards, MOST_JUMPS)))
    return F.aggregate(steps, start, jump, lambda at: at["shard"].cast("int"))


def assign_shards(docs: DataFrame, n_shards: int, key_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the row's number within its shard from 0.

    The shard depends on the key and ``n_shards`` alone.  Slots have no gaps;
    they follow a hash of the key, then the key, so equal rows may swap slots
    but never share one.  Columns that already have one of the two names are
    replaced.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col(key_col).alias("key"))
    placed = rows.withColumn("shard", jump_shard(F.col("key"), n_shards)).withColumn("piece", F.pmod(F.xxhash64("key", F.lit("piece")), F.lit(PIECES)))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "piece")
        .count()
        .select("shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    number = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("key")) - 1
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    # There are at most n_shards * PIECES offsets, whatever the size of the table.
    return (
        placed.withColumn("number", number)
        .join(F.broadcast(offsets) if n_shards * PIECES <= 1_000_000 else offsets, ["shard", "piece"])
        .select(*kept, "shard", (F.col("offset") + F.col("number")).cast("long").alias("slot"))
    )
