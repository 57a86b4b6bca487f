"""Shards: spread, growth and gapless slots."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from blotter.llm.sharding import assign_shards, jump_shard
from tests.llm.corpora import SCHEMA, documents


def test_a_new_shard_only_takes_rows(spark):
    counts = [1, 2, 3, 16, 17, 200]
    keys = spark.range(20_000).select("id", *(jump_shard(F.col("id"), n).alias(f"n{n}") for n in counts))
    rows = keys.collect()
    for fewer, more in zip(counts, counts[1:]):
        moved = [r for r in rows if r[f"n{fewer}"] != r[f"n{more}"]]
        assert all(r[f"n{more}"] >= fewer for r in moved)
        assert abs(len(moved) / len(rows) - (1 - fewer / more)) < 0.02
    sizes = Counter(r["n16"] for r in rows)
    assert set(sizes) == set(range(16)) and max(sizes.values()) < 1.15 * min(sizes.values())


def test_slots_have_no_gaps_and_odd_rows_stay(spark):
    rows = documents()
    docs = spark.createDataFrame([r + (9, 9) for r in rows], SCHEMA + ", slot int, key int").repartition(3)
    placed = assign_shards(docs, 4)
    assert placed.columns == ["doc_id", "text", "lang", "source", "n_chars", "key", "shard", "slot"]
    found = placed.collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(r[:2] for r in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(docs.limit(0), 4).count() == 0
