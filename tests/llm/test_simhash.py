"""Fingerprints and near-duplicate groups against brute force."""

import random
import re

import xxhash

from blotter.llm import simhash
from blotter.operators.graph import connected_components
from tests.llm.corpora import SCHEMA, by_id, documents


def plain_fingerprint(text, k=3):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """Smallest reachable id for each (id, fingerprint), by comparing all pairs."""
    root = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= radius and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_documents_match_brute_force(spark):
    rows = documents()
    docs = spark.createDataFrame([r + ("x", 1) for r in rows], SCHEMA + ", fingerprint string, id int").repartition(4)
    found = by_id(simhash.near_duplicates(docs, 3, 2), "fingerprint", "component_id")
    prints = [(r[0], plain_fingerprint(r[1])) for r in rows if r[0] is not None]
    groups = plain_groups(prints, 2)
    assert {i: v for i, v in found.items() if i is not None} == {i: (f"{p:016x}", groups[i]) for i, p in prints}
    assert simhash.near_duplicates(docs, 3, 2).count() == len(rows)
    assert simhash.near_duplicates(docs.limit(0), 3, 2).count() == 0


def test_links_in_crowded_shards_are_complete(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_FINGERPRINTS", 10)
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(3)]
    values = {rng.getrandbits(64) for _ in range(100)}
    for b in base:  # clouds of fingerprints a few bits apart, some on the sign bit
        values |= {b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.choice([0, 20, 63])) for _ in range(120)}
    prints = list(enumerate(values))
    df = spark.createDataFrame([(i, simhash.signed(v)) for i, v in prints], "id long, fingerprint long")
    roots = {r["id"]: r["component_id"] for r in simhash.fingerprint_groups(df, 2).collect()}
    assert {i: roots.get(i, i) for i, _ in prints} == plain_groups(prints, 2)


def test_tree_finds_exactly_what_is_near():
    rng = random.Random(4)
    values = [rng.getrandbits(12) for _ in range(500)]
    tree = simhash.BKTree()
    for v in values:
        tree.add(v)
    for v in values[:50]:
        assert sorted(tree.within(v, 2)) == sorted({x for x in values if (x ^ v).bit_count() <= 2})


def test_long_chains_become_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (201, 200)], "a long, b long")
    roots = {r["id"]: r["root"] for r in connected_components(links).collect()}
    assert roots == dict.fromkeys(range(101), 0) | {200: 200, 201: 200}


def test_one_row_of_each_group_stays(spark):
    rows = documents()
    docs = spark.createDataFrame([r + ("x", 1) for r in rows], SCHEMA + ", fingerprint string, component_id int").repartition(4)
    kept = simhash.keep_first_of_groups(docs, 3, 2)
    assert kept.columns == docs.columns
    components = simhash.near_duplicates(docs.where("doc_id is not null"), 3, 2)
    groups = {r["component_id"] for r in components.collect()}
    left = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in left if i is not None) == sorted(groups) and left.count(None) <= 1
