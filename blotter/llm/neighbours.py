"""Nearest neighbours by a hierarchical k-means tree.

The tree is grown on a bounded sample: the vectors are split around k-means
centres, and each part again, down to small leaves.  Every vector then belongs
to one leaf.  A query takes the leaves from a priority queue, best bin first,
and visits as many as a calibration found necessary: for some queries all true
neighbours are searched by brute force, and the visits are widened until the
wanted share of these neighbours lies in visited leaves.

Leaves with many vectors are cut into pieces, so no task holds a whole leaf,
and queries pass by a piece in small blocks.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.vectors import finite_vectors, matrix
from blotter.operators.lookup import materialized
from blotter.operators.ranking import top_k_per_group

# Vectors that the tree is grown on, and queries that calibrate the visits.
TREE_SAMPLE, CALIBRATION_QUERIES = 40_000, 200
BRANCHES, LEAF_SAMPLE, SPLIT_ROUNDS = 8, 160, 6
# Vectors that a task compares with queries at a time, and queries per block.
PIECE_ROWS, QUERY_BLOCK = 4_096, 1_000
# Distances that differ less than this, against the vectors' squared lengths, are compared exactly.
ROUNDING = 1e-12

FOUND = "query_id long, leaf int, vec_id long, score double"


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``, up to rounding."""
    with np.errstate(over="ignore", invalid="ignore"):
        found = (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)
    return np.nan_to_num(found, nan=np.inf, posinf=np.inf)


def split(rows: np.ndarray, branches: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``branches`` k-means centres of ``rows`` and the centre that each row is nearest to."""
    centres = np.unique(rows[np.linspace(0, len(rows) - 1, branches).astype(int)], axis=0)
    for _ in range(SPLIT_ROUNDS):
        nearest = squared_distances(rows, centres).argmin(1)
        centres = np.array([rows[nearest == i].mean(0) for i in np.unique(nearest)])
    nearest = squared_distances(rows, centres).argmin(1)
    used, nearest = np.unique(nearest, return_inverse=True)
    return centres[used], nearest


class KMeansTree:
    """Inner nodes hold their children's centres; leaves are numbered from 0.

    A child number below 0 stands for the leaf with the inverted number.
    """

    def __init__(self, sample: np.ndarray, branches: int, leaf_rows: int):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.n_leaves, self.root = 0, -1
        open_parts = [(None, 0, sample)]
        while open_parts:
            parent, place, rows = open_parts.pop()
            centres, nearest = split(rows, branches) if len(rows) > leaf_rows else ([], None)
            if len(centres) > 1:
                node = len(self.centres)
                self.centres.append(centres)
                self.children.append([0] * len(centres))
                open_parts += [(node, i, rows[nearest == i]) for i in range(len(centres))]
            else:
                node = ~self.n_leaves
                self.n_leaves += 1
            if parent is None:
                self.root = node
            else:
                self.children[parent][place] = node

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: down the nearest centres."""
        leaves = np.zeros(len(vectors), np.int32)
        open_nodes = [(self.root, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if node < 0:
                leaves[rows] = ~node
            elif len(rows):
                nearest = squared_distances(vectors[rows], self.centres[node]).argmin(1)
                open_nodes += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node])]
        return leaves

    def best_leaves(self, vector: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising first."""
        queue = [(0.0, self.root)]
        while queue:
            node = heapq.heappop(queue)[1]
            if node < 0:
                yield ~node
            else:
                distances = squared_distances(vector[None], self.centres[node])[0].tolist()
                for entry in zip(distances, self.children[node]):
                    heapq.heappush(queue, entry)


def nearest_in_piece(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of queries, rows of vectors and distances of each query's ``k`` nearest, itself left out."""
    near = squared_distances(queries, vectors)
    near[query_ids[:, None] == ids] = np.inf
    last = np.partition(near, k - 1, axis=1)[:, k - 1] if k < len(ids) else np.full(len(queries), np.inf)
    last = last + ROUNDING * ((queries**2).sum(1) + (vectors**2).sum(1).max(initial=0))
    q, v = np.nonzero((near <= last[:, None]) & (query_ids[:, None] != ids))
    exact = np.sqrt(((queries[q] - vectors[v]) ** 2).sum(1))
    order = np.lexsort((ids[v], exact, q))
    q, v, exact = q[order], v[order], exact[order]
    kept = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[kept], v[kept], exact[kept]


def as_batch(query_ids, leaves, ids, scores) -> pa.RecordBatch:
    columns = [pa.array(query_ids, pa.int64()), pa.array(leaves, pa.int32()), pa.array(ids, pa.int64()), pa.array(scores, pa.float64())]
    return pa.RecordBatch.from_arrays(columns, ["query_id", "leaf", "vec_id", "score"])


def place_in_leaves(rows: DataFrame, tree: KMeansTree) -> DataFrame:
    """``rows`` (id, vector) with their ``leaf``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = pa.array(tree.leaves_of(matrix(batch.column(1))), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, leaves], ["id", "vector", "leaf"])

    kind = rows.schema["vector"].dataType.simpleString()
    return rows.mapInArrow(place, f"id long, vector {kind}, leaf int")


def search_all(placed: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The ``k`` nearest of all ``placed`` vectors for a bounded number of queries, by brute force."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, leaves = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            q, v, exact = nearest_in_piece(query_ids, queries, ids, matrix(batch.column(1)), k)
            yield as_batch(query_ids[q], leaves[v], ids[v], exact)

    return top_k_per_group(placed.mapInArrow(search, FOUND), ["query_id"], [F.col("score"), F.col("vec_id")], k)


def visits_for_recall(placed: DataFrame, queries: DataFrame, tree: KMeansTree, k: int, recall: float) -> int:
    """The leaves that queries must visit to find the share ``recall`` of their true neighbours."""
    known = queries.orderBy(F.xxhash64("id"), "id").limit(CALIBRATION_QUERIES).toArrow()
    if not known.num_rows:
        return 1
    ids, vectors = known["id"].to_numpy(), matrix(known["vector"].combine_chunks())
    order = {key: {leaf: n for n, leaf in enumerate(tree.best_leaves(v))} for key, v in zip(ids.tolist(), vectors)}
    found = search_all(placed, ids, vectors, k).select("query_id", "leaf").collect()
    ranks = sorted(order[r["query_id"]][r["leaf"]] for r in found)
    return ranks[int(np.ceil(recall * len(ranks))) - 1] + 1 if ranks else 1


def visit_leaves(queries: DataFrame, tree: KMeansTree, visits: int, pieces: dict[int, int]) -> DataFrame:
    """Each query once for every piece of the ``visits`` leaves that suit it best."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, vector in enumerate(matrix(batch.column(1))):
                best = (leaf for leaf, _ in zip(tree.best_leaves(vector), range(visits)))
                goals = [(leaf, piece) for leaf in best for piece in range(pieces.get(leaf, 0))]
                if goals:
                    copies = batch.take(pa.array([n] * len(goals)))
                    leaf, piece = (pa.array(x, pa.int32()) for x in zip(*goals))
                    yield pa.RecordBatch.from_arrays([*copies.columns, leaf, piece], ["id", "vector", "leaf", "piece"])

    kind = queries.schema["vector"].dataType.simpleString()
    return queries.mapInArrow(route, f"id long, vector {kind}, leaf int, piece int")


def search_pieces(rows: DataFrame, visitors: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest in each piece for every query that visits it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Within a partition the vectors of a piece come first, then its visitors.
        goal, held, vectors = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for start, end in zip(starts, starts[1:]):
                if start == end:
                    continue
                leaf, piece, visitor = keys[start].tolist()
                ids, part = batch.column(3).slice(start, end - start).to_numpy(), matrix(batch.column(4).slice(start, end - start))
                if (leaf, piece) != goal:
                    goal, held, vectors = (leaf, piece), [], None
                if not visitor:
                    held.append((ids, part))
                    continue
                if not held:
                    continue
                if vectors is None:
                    vectors = [np.concatenate(x) for x in zip(*held)]
                for at in range(0, len(ids), QUERY_BLOCK):
                    some = ids[at : at + QUERY_BLOCK]
                    q, v, exact = nearest_in_piece(some, part[at : at + QUERY_BLOCK], *vectors, k)
                    yield as_batch(some[q], np.full(len(q), leaf), vectors[0][v], exact)

    both = rows.withColumn("visitor", F.lit(0)).unionByName(visitors.withColumn("visitor", F.lit(1)))
    dealt = both.select("leaf", "piece", "visitor", "id", "vector").repartition("leaf", "piece")
    return dealt.sortWithinPartitions("leaf", "piece", "visitor").mapInArrow(search, FOUND)


def nearest_neighbours(
    table: DataFrame, query_rule: str, k: int, recall: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows (``query_id``, ``rank`` from 1, ``vec_id``, ``score``) of each query.

    Queries are the rows whose ``id`` meets the SQL condition ``query_rule``;
    candidates are all rows but the query's own.  ``score`` is the Euclidean
    distance of the original vectors in double precision; ties go to the
    smaller id.  ``recall`` is the share of true neighbours that the visited
    leaves held in the calibration.

    Rows without an id take no part, nor do vectors that are null, empty, zero,
    hold null or non-finite components or have an unusual length.  Repeated
    rows count once.  An id with several vectors is a candidate with each of
    them and asks with the smallest.  An empty table has an empty result.
    """
    usable = finite_vectors(table, id_col, vector_col).where(F.exists("vector", lambda x: x != 0)).distinct()
    # Of equal vectors only the smallest ids can be among the nearest.
    rows = top_k_per_group(usable, ["vector"], [F.col("id")], k + 1).select("id", "vector")
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(TREE_SAMPLE).select("vector").toArrow()
    tree = KMeansTree(matrix(sample["vector"].combine_chunks()), BRANCHES, LEAF_SAMPLE)
    placed = materialized(place_in_leaves(rows, tree))
    queries = materialized(usable.where(query_rule).groupBy("id").agg(F.min("vector").alias("vector")))
    visits = visits_for_recall(placed, queries, tree, k, recall)

    pieces = {r["leaf"]: -(-r["count"] // PIECE_ROWS) for r in placed.groupBy("leaf").count().collect()}
    n_pieces = F.create_map(*(F.lit(x) for pair in (pieces or {0: 1}).items() for x in pair))[F.col("leaf")]
    cut = placed.withColumn("piece", F.pmod(F.xxhash64("id"), n_pieces).cast("int"))
    found = search_pieces(cut, visit_leaves(queries, tree, visits, pieces), k)
    nearest = top_k_per_group(found, ["query_id"], [F.col("score"), F.col("vec_id")], k)
    return nearest.select("query_id", "rank", "vec_id", "score")
