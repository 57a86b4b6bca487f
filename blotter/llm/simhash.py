"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; two documents are linked when their fingerprints
differ in few of them.  The distinct fingerprints are dealt into shards by
their bits: the 64 bits are cut into one more block than bits may differ, so
linked fingerprints agree on at least one whole block and meet in its shard.
A shard that many fingerprints share is cut again by its remaining bits in the
same way, which leaves few fingerprints in each shard and loses no link.

Each shard becomes a BK-tree: children are keyed by their distance to the
parent, and a search follows only edges within the radius.  A shard reports a
link from each member to one member of its group instead of all pairs; the
groups are then joined over all shards.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.graph import connected_components
from blotter.operators.lookup import broadcast_if_small, materialized

BITS = 64
HASH_SEED = 42
# A shard with more fingerprints is cut again while it has more free bits than this.
SHARD_FINGERPRINTS = 2_000
FREE_BITS = 11
# Shingles hashed at a time, so that a long text needs no more memory than a short one.
HASHED_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of the word shingles of ``text``, A-Z lower-cased, as a signed 64-bit number.

    A bit is 1 if it is set in over half of the shingles' hashes, repeats
    included.  A text with fewer words has one shingle of them all; a text
    without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = zip(*(islice(words, k, None) for k in range(size)))
    ones, n = np.zeros(BITS, np.int64), 0
    while block := list(islice(shingles, HASHED_AT_ONCE)):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in block], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(block)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """The columns ``id`` and ``fingerprint`` (long), one row per document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([fingerprint(text.as_py(), shingle) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["id", "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(hashed, f"id {id_type}, fingerprint long")


class BKTree:
    """Distinct fingerprints, searchable by the number of differing bits."""

    def __init__(self):
        self.children: dict[int, dict[int, int]] = {}
        self.root: int | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root, self.children[value] = value, {}
            return
        node = self.root
        while distance := (node ^ value).bit_count():
            below = self.children[node]
            if distance not in below:
                below[distance] = value
                self.children[value] = {}
                return
            node = below[distance]

    def within(self, value: int, radius: int) -> list[int]:
        """All members at most ``radius`` bits away."""
        found, open_nodes = [], [] if self.root is None else [self.root]
        while open_nodes:
            node = open_nodes.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            for edge, child in self.children[node].items():
                if distance - radius <= edge <= distance + radius:
                    open_nodes.append(child)
        return found


def shard_links(members: dict[int, int], radius: int) -> Iterator[tuple[int, int]]:
    """Links (id, id of its group) that connect what lies within ``radius`` in one shard.

    ``members`` maps fingerprints, as unsigned numbers, to ids.
    """
    group = {value: value for value in members}

    def head(value: int) -> int:
        while group[value] != value:
            group[value] = value = group[group[value]]
        return value

    tree = BKTree()
    for value in members:
        for near in tree.within(value, radius):
            group[head(near)] = head(value)
        tree.add(value)
    for value in members:
        if head(value) != value:
            yield members[value], members[head(value)]


def cut_masks(free: int, radius: int) -> list[int]:
    """The bits set in ``free`` as ``radius + 1`` masks of neighbouring bits, sizes nearly equal."""
    bits = [1 << b for b in range(BITS) if free >> b & 1]
    return [sum(part.tolist()) for part in np.array_split(np.array(bits, object), radius + 1)]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def deal_into_shards(values: DataFrame, radius: int) -> DataFrame:
    """``values`` (id, fingerprint) once per shard, with the shard as ``mask`` and ``bits``."""
    everything = (1 << BITS) - 1
    masks, rows = [0], values.withColumns({"mask": F.lit(0).cast("long"), "bits": F.lit(0).cast("long")})
    settled = []
    while masks:
        cuts = {m: [m | c for c in cut_masks(everything & ~m, radius)] for m in masks}
        finer = F.create_map(*(x for m, after in cuts.items() for x in (F.lit(signed(m)), F.array(*(F.lit(signed(a)) for a in after)))))
        rows = rows.withColumn("mask", F.explode(finer[F.col("mask")])).withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
        masks = [a for after in cuts.values() for a in after if (everything & ~a).bit_count() > FREE_BITS]
        crowded = rows.where(F.col("mask").isin([signed(m) for m in masks])).groupBy("mask", "bits").count()
        crowded = materialized(crowded.where(F.col("count") > SHARD_FINGERPRINTS).drop("count"))
        if crowded.isEmpty():
            break
        crowded = broadcast_if_small(crowded)
        settled.append(rows.join(crowded, ["mask", "bits"], "left_anti"))
        rows = rows.join(crowded, ["mask", "bits"], "left_semi")
        masks = [r["mask"] & everything for r in crowded.select("mask").distinct().collect()]
    for part in settled:
        rows = rows.unionByName(part)
    return rows


def fingerprint_links(values: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) between ids whose distinct fingerprints differ in up to ``radius`` bits.

    Not all pairs: enough to connect every group.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, members = None, {}

        def links(found):
            a, b = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            found = []
            for mask, bits, value, key in zip(*(c.to_pylist() for c in batch.columns)):
                if (mask, bits) != shard:
                    if len(members) > 1:
                        found += shard_links(members, radius)
                    shard, members = (mask, bits), {}
                members[value & (1 << BITS) - 1] = key
            yield links(found)
        yield links(list(shard_links(members, radius)))

    dealt = deal_into_shards(values, radius).select("mask", "bits", "fingerprint", "id")
    return dealt.repartition("mask", "bits").sortWithinPartitions("mask", "bits").mapInArrow(search, "a long, b long")


def fingerprint_groups(values: DataFrame, radius: int) -> DataFrame:
    """``values`` (distinct ``fingerprint`` and its ``id``, both long) with ``component_id``, the smallest id that links reach."""
    roots = connected_components(fingerprint_links(values, radius)).withColumnRenamed("root", "component_id")
    return values.join(roots, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))


def near_duplicates(
    docs: DataFrame, shingle: int, radius: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints over ``shingle`` words differ
    in at most ``radius`` bits; ``component_id`` is the smallest id that links
    reach from a document, itself included.  Ids are integers.

    Null, empty and blank texts share fingerprint 0 and so one component.  A
    document with a null id takes part with its text: it gets the component
    of its fingerprint, or null if no document with an id is linked to it.
    Repeated rows stay and other columns are ignored.
    """
    hashed = materialized(fingerprints(docs, shingle, id_col, text_col))
    # Copies meet here, so a group of equal texts goes on as one row.
    values = materialized(hashed.groupBy("fingerprint").agg(F.min("id").cast("long").alias("id")).where("id is not null"))
    components = fingerprint_groups(values, radius).select("fingerprint", "component_id")
    return hashed.join(components, "fingerprint", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_of_groups(docs: DataFrame, shingle: int, radius: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id, nulls last.

    Groups are those of ``near_duplicates``.  Ids may be missing or repeated:
    of several rows with the smallest id, one stays.  Only documents that are
    not alone in their group are moved.
    """
    rows = docs.select(F.struct("*").alias("doc"), text_col)
    hashed = fingerprints(rows, shingle, "doc", text_col).withColumnRenamed("id", "doc")
    counts = materialized(hashed.groupBy("fingerprint").agg(F.count("*").alias("n")))
    groups = materialized(fingerprint_groups(counts.withColumn("id", F.col("fingerprint")), radius))
    crowded = groups.groupBy("component_id").agg(F.sum("n").alias("n")).where("n > 1").select("component_id")
    members = materialized(groups.join(crowded, "component_id").select("fingerprint", "component_id"))
    known = hashed.join(broadcast_if_small(members), "fingerprint", "left")
    order = F.struct(F.col("doc")[id_col].isNull(), F.col("doc")[id_col], F.xxhash64(F.col("doc")[text_col]))
    firsts = known.where("component_id is not null").groupBy("component_id").agg(F.min_by("doc", order).alias("doc"))
    return known.where("component_id is null").select("doc.*").unionByName(firsts.select("doc.*"))
