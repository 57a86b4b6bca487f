"""Nearest neighbours and vector codes against brute force."""

import hashlib
import math
import random

import numpy as np

from blotter.llm import neighbours, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, leaf string, code int, score int"


def vectors(n, seed=5, odd=True):
    """Clustered vectors of 16 components, with copies, repeated rows and unusable ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + rng.normal(size=16) * 0.7).astype(np.float32).tolist(), i % 4 or None) for i in range(n)]
    if odd:
        rows += [(n + i, rows[3][1], 2) for i in range(n // 3)] + [rows[0], rows[7], rows[7]]
        bad = [None, [], [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [math.nan], [math.inf] + [1.0] * 15, [1.0] * 3]
        rows += [(100 * i + 10_000, v, 1) for i, v in enumerate(bad)] + [(None, [1.0] * 16, 1)]
    random.Random(seed).shuffle(rows)
    return [(*r, "x", 1, 2) for r in rows]


def usable(rows, zero):
    return [r for r in rows if r[0] is not None and r[1] and len(r[1]) == 16 and all(x is not None and math.isfinite(x) for x in r[1]) and (zero or any(r[1]))]


def true_neighbours(rows, k):
    points = {r[0]: np.array(r[1]) for r in usable(rows, False)}
    return {
        q: sorted((math.sqrt(((v - w) ** 2).sum()), i) for i, w in points.items() if i != q)[:k]
        for q, v in points.items() if q % 100 == 0
    }


def found_neighbours(spark, rows, k, **options):
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = {}
    for r in neighbours.nearest_neighbours(table, "id % 100 = 0", k, **options).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def recall(found, true):
    assert found.keys() == true.keys()
    hits = sum(len({i for _, i in found[q]} & {i for _, i in true[q]}) for q in true)
    return hits / sum(map(len, true.values()))


def test_full_recall_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_SAMPLE", 20)
    monkeypatch.setattr(neighbours, "PIECE_ROWS", 30)
    rows = vectors(1_200)
    found, true = found_neighbours(spark, rows, 10, recall=1.0), true_neighbours(rows, 10)
    assert {q: [i for _, i in v] for q, v in found.items()} == {q: [i for _, i in v] for q, v in true.items()}
    assert all(np.allclose([d for d, _ in found[q]], [d for d, _ in true[q]], rtol=1e-12) for q in true)


def test_recall_reaches_nine_tenths_on_queries_outside_the_calibration(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_SAMPLE", 30)
    monkeypatch.setattr(neighbours, "CALIBRATION_QUERIES", 15)
    rows = vectors(5_000, odd=False)
    assert recall(found_neighbours(spark, rows, 10), true_neighbours(rows, 10)) >= 0.9


def test_few_and_no_vectors(spark):
    rows = vectors(3, odd=False)
    assert [i for _, i in found_neighbours(spark, rows, 10)[0]] == [i for _, i in true_neighbours(rows, 10)[0]]
    assert found_neighbours(spark, [], 10) == {}
    assert found_neighbours(spark, rows[:1], 10) == {}


def test_best_leaves_visits_every_leaf_once():
    points = np.random.default_rng(1).normal(size=(900, 5))
    tree = neighbours.KMeansTree(points, branches=4, leaf_rows=10)
    assert sorted(tree.best_leaves(points[0])) == list(range(tree.n_leaves))
    assert len(set(tree.leaves_of(points).tolist())) == tree.n_leaves > 50


def plain_codes(rows, parts, n_entries, rounds):
    kept = sorted((r[0], r[1], r[2] or 0) for r in usable(rows, True))
    cut = lambda v: [tuple(math.floor(256 * x) for x in v[p * len(v) // parts : (p + 1) * len(v) // parts]) for p in range(parts)]
    points = [cut(v) for _, v, _ in kept]
    books = [[p[j] for p in points[:n_entries]] for j in range(parts)]
    near = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), n) for n, e in enumerate(book))
    for _ in range(rounds):
        for book, column in zip(books, zip(*points)):
            chosen = [near(x, book)[1] for x in column]
            for n in set(chosen):
                mine = [x for x, c in zip(column, chosen) if c == n]
                book[n] = tuple(sum(values) // len(mine) for values in zip(*mine))
    results, labels = [], {}
    for (key, _, label), point in zip(kept, points):
        found = [near(x, book) for x, book in zip(point, books)]
        error = sum(d for d, _ in found)
        labels[label] = labels.get(label, 0) + error
        results.append((key, "".join(f"{n:02x}" for _, n in found), error, label))
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return sorted((key, code, error, labels[label], digest) for key, code, error, label in results)


def test_codes_match_brute_force(spark):
    rows = vectors(300)
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = vector_codes.compress_vectors(table, 4, 32, 2, 256)
    assert sorted(tuple(r) for r in found.collect()) == plain_codes(rows, 4, 32, 2)


def test_codes_of_few_and_no_vectors(spark):
    rows = vectors(5, odd=False)
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), 4, 32, 2, 256)
    assert sorted(tuple(r) for r in found.collect()) == plain_codes(rows, 4, 32, 2)
    assert vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA), 4, 32, 2, 256).collect() == []


def test_products_are_exact_where_floating_point_is_not():
    rng = np.random.default_rng(2)
    a, b = (rng.integers(-(2**27), 2**27, (50, 64)) for _ in range(2))
    exact = [[sum(x * y for x, y in zip(r, s)) for s in b.tolist()] for r in a.tolist()]
    assert vector_codes.exact_products(a, b).tolist() == exact
    assert (a.astype(float) @ b.T.astype(float)).astype(int).tolist() != exact
