"""Toxicity by subword embeddings under a linear softmax.

A text is the bag of the character n-grams of its words.  Each n-gram bucket has
an embedding; the mean embedding of the bag goes through a linear softmax, and
both are trained together.  A misspelt word shares most n-grams with the right
spelling, and so its score, without having been seen.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.subwords import WordIndex, blocks, code_points, run_hashes

SIZES = (3, 4, 5)
BUCKET_BITS = 17
WORDS_AT_ONCE = 8_000
DIMENSIONS = 8
# Neutral n-grams added to every bag, so that a few odd words cannot decide about a short text.
NEUTRAL = 150
# Passes over the texts; few texts are passed more often, to make so many steps.
EPOCHS, STEPS = 8, 500
BATCH, RATE = 64, 0.3


def word_grams(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the buckets of the words' n-grams and the words they belong to."""
    codes, lengths = code_points([f"<{w}>" for w in words])
    owner = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    for n, hashes in run_hashes(codes, SIZES[-1]):
        if n in SIZES:
            inside = owner[n - 1 :] == owner[: len(hashes)]
            yield (hashes[inside] >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), owner[: len(hashes)][inside]


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + count - 1`` of every entry, one after another."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


@dataclass
class Model:
    """``weights``: what each n-gram bucket adds to the log-odds; ``bias``: those of an empty text."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability of each text to be toxic."""
        index = WordIndex(texts)
        bags = np.zeros((len(index.words), 2))
        for k in range(0, len(bags), WORDS_AT_ONCE):
            part = bags[k : k + WORDS_AT_ONCE]
            for buckets, owner in word_grams(index.words[k : k + WORDS_AT_ONCE]):
                part[:, 0] += np.bincount(owner, self.weights[buckets], len(part))
                part[:, 1] += np.bincount(owner, minlength=len(part))
        total = index.sums(bags)
        return 1 / (1 + np.exp(-(self.bias + total[:, 0] / (total[:, 1] + NEUTRAL))))


def train(texts: list[str], toxic: np.ndarray, seed: int = 0) -> Model:
    """Fits embeddings and softmax together, by small batches with step sizes per parameter."""
    rng, index = np.random.default_rng(seed), WordIndex(texts)
    grams, owner = (np.concatenate(x) for x in zip(*word_grams(index.words), (np.zeros(0, np.int32),) * 2))
    grams, counts = grams[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(index.words))
    starts, text_starts = np.cumsum(counts) - counts, np.cumsum(index.sizes) - index.sizes
    embedding = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    softmax, bias = rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    seen = [np.full_like(x, 1e-8) for x in (embedding, softmax, bias)]

    def step(value, past, gradient, at=slice(None)):
        past[at] += gradient**2
        value[at] -= RATE * gradient / np.sqrt(past[at])

    # Both classes weigh the same, however rare one is.
    weight = len(texts) / (2 * np.maximum(np.bincount(toxic, minlength=2), 1))[toxic]
    for _ in range(max(EPOCHS, STEPS * BATCH // len(texts)) if texts else 0):
        order = rng.permutation(len(texts))
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            rows = np.repeat(np.arange(len(batch)), index.sizes[batch])
            words = index.codes[_spread(text_starts[batch], index.sizes[batch])]
            # Each (text, word) pair once, with its frequency.
            pairs, frequency = np.unique(rows * len(index.words) + words, return_counts=True)
            rows, words = np.divmod(pairs, max(1, len(index.words)))
            bags = np.repeat(rows, counts[words])
            buckets = grams[_spread(starts[words], counts[words])]
            share = np.repeat(frequency, counts[words]).astype(float)
            share /= (np.bincount(bags, share, len(batch)) + NEUTRAL)[bags]
            used, slot = np.unique(buckets, return_inverse=True)
            means = np.stack([np.bincount(bags, share * embedding[buckets, d], len(batch)) for d in range(DIMENSIONS)], 1)
            logits = means @ softmax + bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(batch)), toxic[batch]] -= 1
            error *= weight[batch, None]
            back = error @ softmax.T
            step(softmax, seen[1], means.T @ error / len(batch))
            step(bias, seen[2], error.mean(0))
            step(embedding, seen[0], np.stack([np.bincount(slot, share * back[bags, d], len(used)) for d in range(DIMENSIONS)], 1) / len(batch), used)
    return Model(embedding @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, the probability of being toxic.

    Null and empty texts, and texts without letters, get the model's score for
    no evidence.  Repeated rows stay and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of buckets

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches, 1):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(shared.value.scores(texts))], ["id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"id {id_type}, score double").withColumnRenamed("id", id_col)
