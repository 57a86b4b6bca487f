"""Language identification by unigram pieces, summed over all segmentations.

A language is a distribution over the pieces of a public vocabulary.  A word's
probability is the sum over all ways to cut it into pieces, which a forward pass
over its letters adds up.  Fitting a language repeats the same sums backwards to
count how often each piece is expected.

Single letters at their overall frequency make up one more model.  It tells
texts in a learned language, whose pieces explain them better, from others.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import unit_interval
from blotter.llm.subwords import WordIndex, blocks, code_points, run_hashes
from blotter.operators.lookup import broadcast_if_small, materialized

# Longer runs of letters are scored one by one; where pieces are counted for fitting, they are cut.
WORD_LETTERS = 40
# Sums below the first are too small to go on with, those below the second lose digits.
SMALL, TINY = 1e-100, 1e-280
# The share of letters that no learned language has, in the model of single letters.
STRANGE_LETTERS = 0.02
WORDS_AT_ONCE = 8_000
PASSES = 3
SLOT_BITS = 20
# Piece 0 stands for a letter that is no piece by itself.
OTHER_LETTER = 0


class Pieces:
    """The lower-cased pieces of a SentencePiece vocabulary that are made of letters."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
        self.pieces = sorted(p for p in pieces if (p[1:] if p.startswith("▁") else p).isalpha() or p == "▁")
        self.longest = max(map(len, self.pieces))
        codes, lengths = code_points(self.pieces)
        starts, hashes = np.cumsum(lengths) - lengths, np.zeros(len(lengths), np.uint64)
        for n, runs in run_hashes(codes, self.longest):
            hashes[lengths == n] = runs[starts[lengths == n]]
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.slots = np.zeros(1 << SLOT_BITS, bool)
        self.slots[hashes >> np.uint64(64 - SLOT_BITS)] = True

    def __len__(self) -> int:
        return len(self.pieces) + 1

    def find(self, codes: np.ndarray) -> list[np.ndarray]:
        """For each length from 1, the piece that starts at every position, or -1."""
        found = []
        for n, hashes in run_hashes(codes, self.longest):
            pieces = np.full(len(codes), OTHER_LETTER if n == 1 else -1, np.int32)
            maybe = np.flatnonzero(self.slots[hashes >> np.uint64(64 - SLOT_BITS)])
            at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
            hit = self.hashes[at] == hashes[maybe]
            pieces[maybe[hit]] = self.order[at[hit]] + 1
            found.append(pieces)
        return found


class Lattice:
    """All segmentations of some words.  Words stand longest first, as ``order`` says."""

    def __init__(self, words: list[str], pieces: Pieces):
        words = ["▁" + w for w in words]
        self.order = np.array(sorted(range(len(words)), key=lambda i: -len(words[i])), np.int64)
        codes, lengths = code_points([words[i] for i in self.order])
        starts, found = np.cumsum(lengths) - lengths, pieces.find(codes)
        # long_enough[j]: how many words have at least j characters
        self.long_enough = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0] + 1 if len(lengths) else 1))
        self.edges = []
        for end in range(1, len(self.long_enough)):
            for n in range(1, min(end, len(found)) + 1):
                piece = found[n - 1][starts[: self.long_enough[end]] + end - n]
                rows = np.flatnonzero(piece >= 0)
                if len(rows):
                    self.edges.append((end - n, end, rows, piece[rows]))
        self.lengths = lengths

    def forward(self, chances: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Probabilities of all beginnings, and of the whole words; a column per language."""
        sums = [np.zeros((n, chances.shape[1])) for n in self.long_enough]
        sums[0][:] = 1
        for start, end, rows, piece in self.edges:
            sums[end][rows] += sums[start][rows] * chances[piece]
        whole = np.zeros((len(self.lengths), chances.shape[1]))
        for length, n in enumerate(self.long_enough):
            ends = slice(self.long_enough[length + 1] if length + 1 < len(self.long_enough) else 0, n)
            whole[ends] = sums[length][ends]
        return sums, whole

    def expected(self, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, which occur ``weights`` times."""
        sums, whole = self.forward(chances[:, None])
        after = [np.zeros(n) for n in self.long_enough]
        for length in range(1, len(self.long_enough)):
            after[length][self.lengths[: len(after[length])] == length] = 1
        counts, share = np.zeros(len(chances)), weights[self.order] / np.maximum(whole[:, 0], TINY)
        for start, end, rows, piece in reversed(self.edges):
            onward = chances[piece] * after[end][rows]
            after[start][rows] += onward
            counts += np.bincount(piece, share[rows] * sums[start][rows, 0] * onward, len(counts))
        return counts


def word_parts(words: list[str]) -> tuple[list[str], np.ndarray]:
    """The words in parts of at most ``WORD_LETTERS``, and the word each part belongs to."""
    parts = [(w[k : k + WORD_LETTERS], i) for i, w in enumerate(words) for k in range(0, len(w), WORD_LETTERS)]
    return [p for p, _ in parts], np.array([i for _, i in parts], np.int64)


def word_logs(word: str, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """The log probabilities of a word of any length, a value per language.

    Only the sums that the longest piece reaches back to are kept; they are
    scaled up together whenever they get small.
    """
    found = pieces.find(code_points(["▁" + word])[0])
    sums, scaled = [np.ones(chances.shape[1])], np.zeros(chances.shape[1])
    for end in range(1, len(word) + 2):
        total = np.zeros(chances.shape[1])
        for n in range(1, min(len(sums), len(found)) + 1):
            if (piece := found[n - 1][end - n]) >= 0:
                total += sums[-n] * chances[piece]
        sums = [*sums[1 - pieces.longest :], total] if pieces.longest > 1 else [total]
        if (total < SMALL).any():
            factor = np.where(total < SMALL, 1 / SMALL, 1.0)
            sums, scaled = [s * factor for s in sums], scaled + np.log(factor)
    return np.log(sums[-1]) - scaled


def letter_shares(words: list[str], counts: np.ndarray, pieces: Pieces) -> np.ndarray:
    """How often each single-letter piece occurs in the words, as shares."""
    codes, lengths = code_points(["▁" + w for w in words])
    found = np.bincount(pieces.find(codes)[0], np.repeat(counts, lengths), len(pieces)) if len(codes) else np.zeros(len(pieces))
    return found / max(found.sum(), 1)


def fit_pieces(words: list[str], counts: np.ndarray, pieces: Pieces) -> np.ndarray:
    """The piece probabilities of one language, from its words and their frequencies."""
    parts, owner = word_parts(words)
    chances = np.full(len(pieces), 1 / len(pieces))
    blocks_of_words = [slice(k, k + WORDS_AT_ONCE) for k in range(0, len(parts), WORDS_AT_ONCE)]
    lattices = [(Lattice(parts[b], pieces), counts[owner[b]]) for b in blocks_of_words]
    for _ in range(PASSES):
        expected = sum((lattice.expected(chances, n) for lattice, n in lattices), np.zeros(len(pieces))) + 0.01
        chances = expected / expected.sum()
    return chances


@dataclass
class Languages:
    """``chances``: one column of piece probabilities per language of ``names``, then one of single letters."""

    names: list[str]
    chances: np.ndarray
    pieces: Pieces

    def logs(self, words: list[str]) -> np.ndarray:
        """The log probability of each word in each model."""
        chances = np.zeros((len(words), self.chances.shape[1]))
        short = np.array([i for i, w in enumerate(words) if len(w) <= WORD_LETTERS], np.int64)
        for k in range(0, len(short), WORDS_AT_ONCE):
            some = short[k : k + WORDS_AT_ONCE]
            lattice = Lattice([words[i] for i in some], self.pieces)
            chances[some[lattice.order]] = lattice.forward(self.chances)[1]
        unsure = (chances < TINY).any(1)
        logs = np.log(np.maximum(chances, TINY))
        for i in np.flatnonzero(unsure):
            logs[i] = word_logs(words[i], self.pieces, self.chances)
        return logs

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """For each text the likeliest language, its probability among all learned ones, and its gain.

        The gain says how much better the language explains the text than
        single letters do, in powers of 10 per letter.
        """
        if not self.names:
            return ["und"] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        index = WordIndex(texts)
        letters = np.array([len(w) if any(map(str.isalpha, w)) else 0 for w in index.words], float)
        total = index.sums(np.column_stack([letters, self.logs(index.words)]))
        size, known, alone = total[:, 0], total[:, 1:-1], total[:, -1]
        top, written = known.max(1), size > 0
        best = [self.names[i] if w else "und" for i, w in zip(known.argmax(1), written)]
        score = np.where(written, 1 / np.exp(known - top[:, None]).sum(1), 0.0)
        return best, score, (top - alone) / np.maximum(size, 1) / np.log(10)


def learn_languages(
    docs: DataFrame, model_file: str, per_language: int, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> Languages:
    """Fits every language in ``lang_col`` on about ``per_language`` documents, or on all if there are fewer.

    A hash of id and text decides which ones, so each row is judged where it
    stands and no task has to rank a language.  Rows without a language are
    left out.  ``model_file`` is a SentencePiece model that every executor
    can open.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null")
    shares = materialized(named.groupBy("lang").agg((per_language / F.count("*")).alias("share")))
    sample = named.join(broadcast_if_small(shares), "lang").where(unit_interval(F.col("id"), F.col("text")) <= F.col("share")).select("lang", "text")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches, 1):
            for lang, text in zip(part.column(0).to_pylist(), texts):
                index = WordIndex([text])
                counts = pa.array(np.bincount(index.codes, minlength=len(index.words)))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(index.words), pa.string()), pa.array(index.words, pa.string()), counts], ["lang", "word", "n"])

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        words, counts, pieces = group["word"].tolist(), group["n"].to_numpy(float), Pieces(model_file)
        fitted = {"chances": [fit_pieces(words, counts, pieces)], "letters": [letter_shares(words, counts, pieces)]}
        return pd.DataFrame({"lang": [group["lang"].iloc[0]]} | fitted)

    counted = sample.mapInArrow(words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    fitted = counted.groupBy("lang").applyInPandas(fit, "lang string, chances array<double>, letters array<double>").orderBy("lang").collect()
    pieces = Pieces(model_file)
    letters = np.sum([r["letters"] for r in fitted], axis=0) * np.ones(len(pieces)) / max(len(fitted), 1) * (1 - STRANGE_LETTERS)
    letters[OTHER_LETTER] += STRANGE_LETTERS / 2
    single = np.array([False, *(len(p) == 1 for p in pieces.pieces)])
    letters[single] += STRANGE_LETTERS / 2 / single.sum()
    return Languages([r["lang"] for r in fitted], np.array([*(r["chances"] for r in fitted), letters]).T.copy(), pieces)


def identify_languages(docs: DataFrame, languages: Languages, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred``, ``score`` (0 to 1) and ``gain``.

    The score is the language's probability among all learned ones.  The gain
    is above 0 if the language explains the text better than single letters
    do; it is below in most other languages.  Texts that are null, empty or without letters get ``und`` with score 0, as
    does everything if no language was learned.  Repeated rows stay and other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)  # vocabulary times languages

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches, 1):
            names, scores, gains = shared.value.predict(texts)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(gains)], ["id", "lang_pred", "score", "gain"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(predict, f"id {id_type}, lang_pred string, score double, gain double").withColumnRenamed("id", id_col)
