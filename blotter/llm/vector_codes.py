"""Vectors compressed to one byte per part, in exact integer arithmetic.

Components become integers, and a vector is cut into equal parts.  Each part
position has a codebook; the code of a part is the number of the nearest entry.
Distances are exact: the integers are split into limbs so small that a
floating-point matrix product of limbs stays below 2**53, and the products are
put together again as 64-bit integers.  Reruns and any partitioning therefore
give the same codes and codebooks, bit for bit.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.vectors import finite_vectors, matrix
from blotter.operators.lookup import broadcast_if_small, materialized

EXACT_BITS = 53


def integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component.

    Components are held within the range in which the squared length of a
    difference fits 64 bits: 2**27 either way for up to 128 components.
    """
    most = 1 << (62 - (max(vectors.shape[1], 1) - 1).bit_length()) // 2 - 1
    return np.clip(np.floor(vectors * scale), -most, most).astype(np.int64)


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """``values`` as float64 digits to the base ``2**bits``, lowest first; the last one carries the sign."""
    digits = []
    while int(np.abs(values).max(initial=0)) >> bits:
        digits.append((values & (1 << bits) - 1).astype(np.float64))
        values = values >> bits
    return [*digits, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The dot products of all rows of ``a`` with all rows of ``b``, as exact 64-bit integers."""
    bits = (EXACT_BITS - a.shape[1].bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    b_limbs = limbs(b, bits)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(b_limbs):
            total += (x @ y.T).astype(np.int64) << bits * (i + j)
    return total


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of ``book`` for each row of ``parts``, and its squared distance."""
    distances = (parts**2).sum(1)[:, None] - 2 * exact_products(parts, book) + (book**2).sum(1)
    nearest = distances.argmin(1)
    return nearest, distances[np.arange(len(parts)), nearest]


class Codebooks:
    """One table of entries per part position, as an array (part, entry, position within the part)."""

    def __init__(self, entries: np.ndarray, scale: int):
        self.entries, self.scale = entries, scale

    def cut(self, column: pa.ListArray) -> np.ndarray:
        """The integer parts of a batch of vectors, as an array (part, row, position)."""
        values = integers(matrix(column), self.scale)
        return values.reshape(len(values), len(self.entries), -1).swapaxes(0, 1)

    def sha256(self) -> str:
        """The digest of all components as decimal text, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def refine(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry moved to the floor of the mean of the parts nearest to it; unused entries stay."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(books.entries)
        counts = np.zeros(books.entries.shape[:2], np.int64)
        for batch in batches:
            for part, values in enumerate(books.cut(batch.column(0))):
                nearest, _ = nearest_entries(values, books.entries[part])
                np.add.at(totals[part], nearest, values)
                np.add.at(counts[part], nearest, 1)
        part, entry = np.nonzero(counts)
        sums = pa.array(totals[part, entry].tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), sums], ["part", "entry", "n", "sums"])

    moved = rows.select("vector").mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
    moved = moved.select("part", "entry", "n", F.posexplode("sums").alias("position", "total"))
    entries = books.entries.copy()
    # At most one row per component of the codebooks.
    for r in moved.groupBy("part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        entries[r["part"], r["entry"], r["position"]] = r["total"] // r["n"]
    return Codebooks(entries, books.scale)


def learn_codebooks(rows: DataFrame, parts: int, entries: int, rounds: int, scale: int) -> Codebooks:
    """Codebooks from the vectors with the smallest ids, refined in ``rounds`` passes over all ``rows`` (id, vector)."""
    first = rows.select("id", "vector").orderBy("id", "vector").limit(entries).toArrow()
    values = integers(matrix(first["vector"].combine_chunks()), scale)
    if values.shape[1] % parts:
        raise ValueError(f"vectors of {values.shape[1]} components can't be cut into {parts} equal parts")
    books = Codebooks(values.reshape(len(values), parts, -1).swapaxes(0, 1) if len(values) else np.zeros((parts, 0, 0), np.int64), scale)
    for _ in range(rounds if len(values) else 0):
        books = refine(rows, books)
    return books


def encode(rows: DataFrame, books: Codebooks) -> DataFrame:
    """``id``, ``code`` (two hex digits per part) and ``error`` (squared distance) of ``rows`` (id, vector), other columns kept."""
    others = [c for c in rows.columns if c not in ("id", "vector")]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_entries(values, book) for values, book in zip(books.cut(batch.column(1)), books.entries)]
            codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
            codes = pa.array([row.tobytes().hex() for row in codes], pa.string())
            errors = pa.array(np.sum([error for _, error in found], axis=0), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), codes, errors, *batch.columns[2:]], ["id", "code", "error", *others])

    kinds = "".join(f", `{c}` {rows.schema[c].dataType.simpleString()}" for c in others)
    return rows.select("id", "vector", *others).mapInArrow(coded, f"id long, code string, error long{kinds}")


def compress_vectors(
    table: DataFrame, parts: int, entries: int, rounds: int, scale: int,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of every usable vector.

    ``label_error`` is the error of all vectors with the same label, those
    without one together.  Up to 256 entries fit a code.

    Rows without an id are dropped, and so are vectors that are null, empty,
    hold null or non-finite components or have an unusual length.  Repeated
    rows stay.  With fewer vectors than entries, the codebooks are shorter.  An
    empty table has an empty result.
    """
    if entries > 256:
        raise ValueError("a code has room for 256 entries")
    rows = finite_vectors(table, id_col, vector_col, F.col(label_col).alias("label"))
    books = learn_codebooks(rows, parts, entries, rounds, scale)
    coded = materialized(encode(rows, books))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )
