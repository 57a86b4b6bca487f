"""Helpers for models that look at the letters of words, in numpy.

Models score each distinct word of a block of texts once; documents then add up
the scores of their words.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LETTERS = re.compile(r"[^\W\d_]+")
# Characters of text that a task works on at a time; a longer text is a block of its own.
BLOCK_CHARS = 4_000_000

HASH_STEP = np.uint64(0x9E3779B97F4A7C15)


def blocks(batches: Iterator[pa.RecordBatch], text_column: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches with their texts, null as empty, each of about ``BLOCK_CHARS``."""
    for batch in batches:
        texts, start, size = [], 0, 0
        for i, text in enumerate(batch.column(text_column)):
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= BLOCK_CHARS or i == batch.num_rows - 1:
                yield batch.slice(start, i + 1 - start), texts
                texts, start, size = [], i + 1, 0


class WordIndex:
    """The distinct words of some texts, and the texts as numbers of words."""

    def __init__(self, texts: list[str], pattern: re.Pattern = LETTERS):
        index: dict[str, int] = {}
        coded = [np.fromiter((index.setdefault(w, len(index)) for w in pattern.findall(t.lower())), np.int32) for t in texts]
        self.words = list(index)
        self.codes = np.concatenate(coded) if coded else np.zeros(0, np.int32)
        self.sizes = np.array([len(c) for c in coded], np.int64)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of its words' ``values`` (one row per distinct word)."""
        out = np.zeros((len(self.sizes), *values.shape[1:]))
        full = self.sizes > 0
        if full.any():
            starts = (np.cumsum(self.sizes) - self.sizes)[full]
            out[full] = np.add.reduceat(values[self.codes], starts, axis=0)
        return out


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters of the words in one row of numbers, and the words' lengths."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64), np.array([len(w) for w in words], np.int64)


def run_hashes(codes: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length up to ``longest``, a hash of the run of characters from every position on."""
    value = np.full(len(codes) + 1, 1, np.uint64)
    for n in range(1, min(longest, len(codes)) + 1):
        value = (value[:-1] ^ codes[n - 1 :]) * HASH_STEP
        value ^= value >> np.uint64(32)
        yield n, value
