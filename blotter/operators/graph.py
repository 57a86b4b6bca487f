"""Connected groups in a table of links."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.lookup import materialized

# A node with more than this share of all links is a hub; there are under 2,000.
HUB_SHARE = 1 / 1_000
# A task follows links among so many ids at a time; they take some 200 MB.
IDS_AT_ONCE = 1_000_000


def with_least_neighbour(links: DataFrame, n_links: int) -> DataFrame:
    """``links`` (a, b) with ``least``, the smallest of ``a`` and all its ``b``.

    The links of a hub stay where they are and get its value by broadcast, so
    no task has to take in all links of a large group.
    """
    found = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.count("*").alias("degree"))
    found = materialized(found)
    hub = F.col("degree") > n_links * HUB_SHARE
    hubs = F.broadcast(found.where(hub).select("a", "least"))
    others = found.where(~hub).select("a", "least")
    return links.join(hubs, "a").unionByName(links.join(hubs, "a", "left_anti").join(others, "a"))


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id that it reaches, for every id in ``links`` (a, b).

    Each round links all larger neighbours of an id to its smallest neighbour,
    then the id and its smaller neighbours too.  It ends when every id hangs
    on its root, after about as many rounds as the longest chain has digits in
    binary.  Null ids take no part; an id linked only to itself is its root.
    """
    alone = links.where("a = b").select(F.col("a").alias("id"), F.col("b").alias("root"))
    ends = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs, state = materialized(ends.distinct()), None
    while True:
        n, digest = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if (n, digest) == state:
            hung = pairs.select(F.col("a").alias("id"), F.col("b").alias("root"))
            return hung.union(hung.select("root", "root")).union(alone.join(hung, "id", "left_anti")).distinct()
        state = n, digest
        both_ways = pairs.union(pairs.select("b", "a"))
        larger = with_least_neighbour(both_ways, 2 * n).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = materialized(larger.distinct())
        smaller = with_least_neighbour(larger, larger.count())
        smaller = smaller.select("b", "least").union(smaller.select("a", "least")).toDF("a", "b").where("a != b")
        pairs = materialized(smaller.distinct())


def task_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id`` and the smallest id that it reaches by the links (a, b) of one task, or of a part of them if they are many."""
    above: dict = {}

    def top(id):
        while above[id] != id:
            above[id] = id = above[above[id]]
        return id

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(above, kind), pa.array(map(top, above), kind)], ["id", "root"])

    for batch in batches:
        kind = batch.schema.field("a").type
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = top(above.setdefault(a, a)), top(above.setdefault(b, b))
            above[max(a, b)] = min(a, b)
        if len(above) > IDS_AT_ONCE:
            yield found()
            above.clear()
    if above:
        yield found()


def components_by_place(links: DataFrame, *place: str) -> DataFrame:
    """The same as ``connected_components``, for ``links`` that seldom lead from one ``place`` to another.

    The links of a place are brought together once and followed there.  Only
    groups that meet in an id they share then go through the rounds, so most
    links are moved once and not in every round.  The ids must not be null.
    """
    kind = links.schema["a"].dataType.simpleString()
    near = links.repartition(*place).select("a", "b").mapInArrow(task_roots, f"id {kind}, root {kind}")
    near = materialized(near.groupBy("id").agg(F.collect_set("root").alias("roots")))
    least = F.array_min("roots").alias("least")
    meeting = near.where(F.size("roots") > 1).select(F.explode("roots").alias("a"), least.alias("b")).where("a != b")
    joined = connected_components(meeting).select(F.col("id").alias("least"), "root")
    return near.select("id", least).join(joined.hint("merge"), "least", "left").select("id", F.coalesce("root", "least").alias("root"))
