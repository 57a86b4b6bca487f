"""The tree of conversation openings: who shares which first turns.

Each distinct sequence of first turns is a node.  The distinct conversations
are sorted and cut into range shards.  A shard encodes its turns by a
dictionary and builds a ternary search tree, into which the conversations go
median first, so that sibling turns stay balanced.  One pass from the last
cell back to the root adds up members, leaves and savings.

Only the openings of a shard's first and last conversation can go on in
another shard.  These boundary nodes leave their shard as partial sums, and
are merged afterwards; there are few of them, whatever the number of
conversations.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.lookup import broadcast_if_small, materialized

# A shard ends with the conversation that brings it to so many turns.
SHARD_TURNS = 200_000
# Ids of equal conversations are joined to text in ranges of so many ids.
ID_RANGE = 10_000

NO_ENDS = hashlib.sha256().hexdigest()
ROOT_PATH = b""
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, chars long, path binary, parent_path binary"
)
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def ordered_turns(
    table: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, an array of (``key``, ``chars``) in turn order.

    The key is a digest of role and text, ``chars`` the length of the text.
    Null turns come first; equal turn numbers follow the key.  A null role or
    text counts as empty, and rows without a conversation id take no part.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(F.col(turn_col).alias("turn"), key.alias("key"), F.length(text).cast("long").alias("chars"))
    turns = table.select(F.col(id_col).cast("long").alias("conv_id"), turn.alias("turn")).where("conv_id is not null")
    in_order = F.sort_array(F.collect_list("turn"))
    return turns.groupBy("conv_id").agg(F.transform(in_order, lambda t: F.struct(t["key"].alias("key"), t["chars"].alias("chars"))).alias("turns"))


def share_openings(convs: DataFrame, opener: Column, n_turns: Column, most: int) -> DataFrame:
    """``convs`` with their first ``n_turns`` turns, up to ``most``, replaced by those of the conversation ``opener``.

    All turns of a shorter opener are taken, and none if there is no such
    conversation.
    """
    openings = convs.select(F.col("conv_id").alias("opener"), F.slice("turns", 1, most).alias("opening"))
    both = convs.select("conv_id", "turns", opener.alias("opener"), n_turns.cast("int").alias("n")).join(openings, "opener", "left")
    first = F.coalesce(F.slice("opening", F.lit(1), F.col("n")), F.slice("turns", 1, 0))
    return both.select("conv_id", F.concat(first, F.slice("turns", F.col("n") + 1, F.size("turns"))).alias("turns"))


class TernaryTree:
    """Turn sequences in cells with a smaller sibling, a larger sibling and a first child each.

    Cell 0 is the root.  A cell's children always have higher numbers.
    """

    def __init__(self):
        self.turn, self.chars, self.parent, self.depth = [-1], [0], [-1], [0]
        self.smaller, self.larger, self.child = [0], [0], [0]
        self.members, self.first, self.ends = [0], [None], [None]

    def child_cell(self, cell: int, turn: int, chars: int) -> int:
        """The child of ``cell`` for ``turn``, made if missing."""
        links, at = self.child, cell
        while found := links[at]:
            if turn == self.turn[found]:
                return found
            links, at = (self.smaller if turn < self.turn[found] else self.larger), found
        links[at] = new = len(self.turn)
        for column, value in (
            (self.turn, turn), (self.chars, chars), (self.parent, cell), (self.depth, self.depth[cell] + 1),
            (self.smaller, 0), (self.larger, 0), (self.child, 0), (self.members, 0), (self.first, None), (self.ends, None),
        ):
            column.append(value)
        return new

    def path(self, turns: list[int], chars: list[int]) -> list[int]:
        """The cells of a sequence from the root on, made where missing."""
        cells = [0]
        for turn, n in zip(turns, chars):
            cells.append(self.child_cell(cells[-1], turn, n))
        return cells


def median_first(n: int) -> Iterator[int]:
    """The numbers below ``n``, each range's middle before its halves."""
    ranges = [(0, n)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(middle + 1, end), (start, middle)]


def shard_nodes(sequences: list[tuple]) -> Iterator[tuple]:
    """The nodes of one shard as ``NODE`` rows; boundary nodes, with a ``path``, hold partial sums.

    ``sequences`` are sorted and distinct: turn keys, text lengths, number of
    conversations, smallest id and digest of the ids.
    """
    code = {key: n for n, key in enumerate(sorted({key for keys, *_ in sequences for key in keys}))}
    tree = TernaryTree()
    for n in median_first(len(sequences)):
        keys, chars, members, first, ends = sequences[n]
        cell = tree.path([code[key] for key in keys], chars)[-1]
        tree.members[cell], tree.first[cell], tree.ends[cell] = members, first, ends

    paths: dict[int, bytes] = {0: ROOT_PATH}
    for keys, chars, *_ in (sequences[0], sequences[-1]):
        cells = tree.path([code[key] for key in keys], chars)
        for above, cell, key in zip(cells, cells[1:], keys):
            paths[cell] = hashlib.md5(paths[above] + key).digest()

    n_cells = len(tree.turn)
    children, leaves, saved = [0] * n_cells, [0] * n_cells, [0] * n_cells
    for cell in range(n_cells - 1, 0, -1):
        above, members = tree.parent[cell], tree.members[cell]
        tree.members[above] += members
        if tree.first[above] is None or tree.first[cell] < tree.first[above]:
            tree.first[above] = tree.first[cell]
        if cell not in paths:
            leaves[cell] = leaves[cell] or 1
            saved[cell] += (members - 1) * tree.chars[cell]
            children[above] += 1
            leaves[above] += leaves[cell]
            saved[above] += saved[cell]
    for cell in range(n_cells):
        above = tree.parent[cell]
        known = above >= 0 and above not in paths
        yield (
            tree.first[cell], tree.depth[cell], tree.first[above] if known else None, tree.members[cell], children[cell], leaves[cell],
            saved[cell], tree.ends[cell], tree.chars[cell], paths.get(cell), None if known else paths.get(above),
        )


def merge_boundaries(rows: list[dict]) -> list[dict]:
    """Boundary nodes of all shards as whole nodes, one per path."""
    nodes: dict[bytes, dict] = {}
    for row in rows:
        node = nodes.setdefault(row["path"], row)
        if node is not row:
            for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[name] += row[name]
            node["conv_id"] = min(node["conv_id"], row["conv_id"])
            node["ends_sha256"] = node["ends_sha256"] or row["ends_sha256"]
    for node in sorted(nodes.values(), key=lambda node: -node["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
        if above := nodes.get(node["parent_path"]):
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    for node in nodes.values():
        if above := nodes.get(node["parent_path"]):
            node["parent_conv_id"] = above["conv_id"]
    return list(nodes.values())


def prefix_nodes(convs: DataFrame) -> DataFrame:
    """One row per distinct opening of ``convs`` (``conv_id``, ``turns``), the empty one included.

    ``conv_id`` is the smallest id of the node's members, the conversations
    that start with it; ``parent_conv_id`` that of the node one turn shorter.
    ``n_leaves`` counts the nodes below without children, or the node itself.
    ``saved_tokens`` is what storing each last text once instead of per member
    saves, in characters, over the node and all below.  ``ends_sha256`` is the
    digest of the ids of the conversations that end here, in numerical order,
    joined by commas.

    Conversations without turns are members of the root.  Without any
    conversation there is no node.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string"))
    same = (
        convs.select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.chars").alias("chars"), F.expr(f"conv_id div {ID_RANGE}").alias("part"))
        .groupBy("keys", "chars", "part")
        .agg(F.count("*").alias("n"), F.min("conv_id").alias("first"), F.array_join(ids, ",").alias("ids"))
    )

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def nodes(shard):
            columns = zip(*shard_nodes([(*s[:4], s[4].hexdigest()) for s in shard]))
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, node_types())], node_names())

        shard, n_turns = [], 0
        for batch in batches:
            for keys, chars, _, n, first, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if shard and shard[-1][0] == keys:
                    shard[-1][2] += n
                    shard[-1][3] = min(first, shard[-1][3])
                    shard[-1][4].update(f",{ids}".encode())
                    continue
                if n_turns >= SHARD_TURNS:
                    yield nodes(shard)
                    shard, n_turns = [], 0
                shard.append([keys, chars, n, first, hashlib.sha256(ids.encode())])
                n_turns += len(keys)
        if shard:
            yield nodes(shard)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = merge_boundaries([row for batch in batches for row in batch.to_pylist()])
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(node_names(), node_types()))))

    # Equal conversations share a range, so each digest is made in one place.
    shards = same.repartitionByRange("keys").sortWithinPartitions("keys", "part")
    nodes = materialized(shards.mapInArrow(grow, NODE))
    merged = materialized(nodes.where("path is not null").repartition(1).mapInArrow(merge, NODE))
    parents = broadcast_if_small(merged.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("above")))
    inner = nodes.where("path is null").join(parents, "parent_path", "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    both = inner.select(*RESULT).unionByName(merged.select(*RESULT))
    return both.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))


def node_names() -> list[str]:
    return [column.split()[0] for column in NODE.split(", ")]


def node_types() -> list[pa.DataType]:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return [kinds[column.split()[1]] for column in NODE.split(", ")]
