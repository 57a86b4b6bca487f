"""The tree of conversation openings against plain dictionaries."""

import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from blotter.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, n_convs string, path int"


def made_up_conversations(n=320, seed=3):
    """Chat turns invented for the test: few different texts, many copies, nulls and a long conversation."""
    rng, rows = random.Random(seed), []
    for conv in range(0, n):
        if conv % 37 == 5:
            continue
        texts = ["hi", "hi", "hi"] if conv % 3 == 0 else [rng.choice(["hi", "é ß", "", None, "bye"]) for _ in range(rng.randint(1, 6))]
        rows += [(conv, i if i or conv % 5 else None, rng.choice(["user", None]) if conv % 7 == 0 else "user", t) for i, t in enumerate(texts)]
    rows += [(90_000, i, "user", str(i)) for i in range(1_500)] + [(None, 0, "user", "no id")]
    return [(*r, "x", 1) for r in rows]


def plain_nodes(rows):
    convs = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items()}
    rebuilt = {}
    for c, own in convs.items():
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = tuple(convs.get(c - c % 100, [])[:h] + own[h:])
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in rebuilt.items():
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, m in members.items()
    }


def nodes(table):
    key = F.col("conv_id")
    turns = prefix_tree.ordered_turns(table)
    return prefix_tree.prefix_nodes(prefix_tree.share_openings(turns, key - key % 100, F.crc32(key.cast("string")) % 6, 5))


def test_nodes_match_plain_dictionaries(spark, monkeypatch):
    rows = made_up_conversations()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    expected = plain_nodes(rows)
    found = nodes(table).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    monkeypatch.setattr(prefix_tree, "ID_RANGE", 7)
    assert {tuple(r) for r in nodes(table).collect()} == expected


def test_small_shards_give_the_same_nodes():
    sequences = [([bytes([c]) for c in keys], [10 * c for c in keys], n + 1, 50 - n, f"e{n}")
                 for n, keys in enumerate(sorted([[], [1], [1, 2], [1, 2, 3], [1, 2, 4], [1, 3], [2], [2, 2], [2, 2, 2, 2], [3]]))]
    names = prefix_tree.node_names()

    def whole(size):
        rows = [dict(zip(names, r)) for i in range(0, len(sequences), size) for r in prefix_tree.shard_nodes(sequences[i : i + size])]
        merged = prefix_tree.merge_boundaries([r for r in rows if r["path"] is not None])
        parents = {r["path"]: r["conv_id"] for r in merged}
        inner = [r for r in rows if r["path"] is None]
        for r in inner:
            r["parent_conv_id"] = r["parent_conv_id"] or parents[r["parent_path"]]
        return sorted([str(r[c]) for c in prefix_tree.RESULT] for r in merged + inner)

    assert whole(1) == whole(2) == whole(3) == whole(10)


def test_no_conversations_and_conversations_without_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nodes(empty).collect() == []
    alone = [(1, 0, "user", "made up", "x", 1)]
    assert {tuple(r) for r in nodes(spark.createDataFrame(alone, SCHEMA)).collect()} == plain_nodes(alone)
