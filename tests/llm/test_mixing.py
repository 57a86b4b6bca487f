"""Source targets against the written rule, and what the mix takes."""

import random

import pytest
from pyspark.sql import functions as F

from blotter.llm.columns import word_count
from blotter.llm.mixing import emit_copies, mix_to_targets, source_targets
from tests.llm.corpora import SCHEMA, documents


def plain_targets(sizes, weights, share, most):
    """Shares by weight; what exceeds a source's limit is shared again until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left = {}, share * sum(sizes.values())
    while open_ := [s for s in order if s not in target]:
        level = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if level * weight[s] >= most * sizes[s]]
        for s in full or open_:
            target[s] = most * sizes[s] if full else level * weight[s]
            left -= target[s] if full else 0
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_follow_the_rule(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i}": rng.choice([0, 10, 300, 10_000]) + rng.randint(0, 50) for i in range(9)} | {None: 70, "É": 5, "a": 0}
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_targets(df, (5, 2, 1), 1.5, 2.0).collect()}
    assert found == pytest.approx(plain_targets(sizes, (5, 2, 1), 1.5, 2.0))


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.choice([1, 5, 40, 300]), f"s{min(i % 12, 4)}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_to_targets(docs.repartition(7), word_count(F.col("text")), (5, 2, 1), 1.5, 2.0)
    first = {r["doc_id"]: r["copies"] for r in mixed.collect()}
    again = mix_to_targets(docs.repartition(3), word_count(F.col("text")), (5, 2, 1), 1.5, 2.0)
    assert first == {r["doc_id"]: r["copies"] for r in again.collect()}
    assert set(first.values()) <= {0, 1, 2}
    for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert r["taken"] == pytest.approx(r["target"], rel=0.02)
    emitted = emit_copies(mixed)
    assert emitted.count() == sum(first.values())
    assert "copies" not in emitted.columns


def test_odd_documents(spark):
    rows = documents()
    docs = spark.createDataFrame([r + (1, 2) for r in rows], SCHEMA + ", target int, id int")
    mixed = mix_to_targets(docs, word_count(F.col("text")), (1,), 1.0)
    assert mixed.count() == len(rows)
    assert {r["copies"] for r in mixed.collect()} <= {0, 1, 2}
    assert "id" in mixed.columns and mixed.columns.count("target") == 1
    assert mix_to_targets(docs.limit(0), word_count(F.col("text")), (1,), 1.0).count() == 0
    blank = docs.where("text is null")
    assert {r["copies"] for r in mix_to_targets(blank, word_count(F.col("text")), (1,), 1.0).collect()} == {0}
