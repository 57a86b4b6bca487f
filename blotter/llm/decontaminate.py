"""Benchmark passages in documents, found by latent semantic retrieval.

Passages are weighted counts of the words of the benchmark.  A randomised SVD
over all passages of all documents gives one latent space for both sides.  Its
directions are scaled to equal strength there: otherwise the few that tell
languages and topics apart would hide what is special to an item.  Passages and
items are compared by cosine; items longer than a passage are compared in pieces.
What comes close is checked word by word: the longest common subsequence with
the item must be long enough, or somewhat shorter if the item's answer is there
in full, as in a paraphrase.

An unchanged copy of a short item may be a small part of its passage, so copies
do not depend on the cosine: wherever an item's rarest word stands, the words
around it are compared with the item.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from blotter.llm.subwords import blocks

TERMS = re.compile(r"\w+")
# Passages have 2 * STEP words and start every STEP words, so each text up to STEP long lies in one.
STEP = 32
# Random sums of passages, and the main directions that are taken from them for the latent space.
RANDOM_SUMS, DIRECTIONS = 512, 192
# Unrelated passages have cosines of about 1 / sqrt(DIRECTIONS) there, on either side of 0.
MIN_COSINE = 0.4
# Words that are placed by a matrix product; they make up most of any text.
FREQUENT_TERMS = 128
# Shares of an item's words found in order: enough by itself, or with the whole answer.
MIN_COMMON, MIN_PARAPHRASE = 0.8, 0.6
# Shorter items are ordinary turns of phrase.
LEAST_WORDS = 5
# Pieces of benchmark items searched for at a time, and words placed at a time.
PIECES_AT_ONCE = 5_000
WORDS_AT_ONCE = STEP * 256


def common_length(item: dict, size: int, words: list) -> int:
    """The length of the longest common subsequence; ``item`` maps words to bit sets of places."""
    open_places = every = (1 << size) - 1
    for word in words:
        if places := item.get(word):
            matched = open_places & places
            open_places = (open_places + matched | open_places - matched) & every
    return size - open_places.bit_count()


def places(words: list) -> dict:
    found: dict = {}
    for i, word in enumerate(words):
        found[word] = found.get(word, 0) | 1 << i
    return found


def answer_of(text: str) -> list[str]:
    """The words of the last sentence, where an item asks or answers."""
    sentences = [TERMS.findall(s) for s in re.split(r"[.!?\n]+", text.lower())]
    return next((s for s in reversed(sentences) if s), [])


@dataclass
class Steps:
    """Texts as numbers of terms, cut into steps of ``STEP`` words; a passage is a step and the next of its text."""

    term_of: np.ndarray
    text_ends: np.ndarray
    owner: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: list[str], terms: dict[str, int]) -> "Steps":
        other = repeat(len(terms))  # no word of an item
        coded = [np.fromiter(map(terms.get, TERMS.findall(text.lower()), other), np.int32) for text in texts]
        sizes = np.array([len(c) for c in coded], np.int64)
        steps = -(-sizes // STEP)  # the last step of a text is shorter
        owner, text_ends = np.repeat(np.arange(len(texts)), steps), np.cumsum(sizes)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(steps) - steps, steps)
        return cls(np.concatenate(coded), text_ends, owner, (text_ends - sizes)[owner] + place * STEP)

    def blocks(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """The first step, the terms, the starts of steps and whether the next is of the same text, some steps at a time.

        Each block but the last has one step more, for its last passage.
        """
        per_block = WORDS_AT_ONCE // STEP
        for k in range(0, len(self.starts), per_block):
            part = self.starts[k : k + per_block + 1]
            stop = self.starts[k + per_block + 1] if k + per_block + 1 < len(self.starts) else len(self.term_of)
            same = self.owner[k : k + len(part) - 1] == self.owner[k + 1 : k + len(part)]
            yield k, self.term_of[part[0] : stop], part - part[0], same


def add_passages(sums: np.ndarray, steps: Steps, rng: np.random.Generator) -> None:
    """Adds the term counts of every passage, with a random sign, to a random column of ``sums``."""
    known = np.flatnonzero(steps.term_of < len(sums))
    term, step = steps.term_of[known].astype(np.int64), np.searchsorted(steps.starts, known, side="right") - 1
    column, sign = rng.integers(0, RANDOM_SUMS, len(steps.starts)), rng.choice(np.array([-1, 1], np.int32), len(steps.starts))
    # A step is part of its own passage and of the one before.
    second = (np.diff(steps.owner, prepend=-1) == 0)[step]
    for term, passage in ((term, step), (term[second], step[second] - 1)):
        np.add.at(sums.reshape(-1), term * RANDOM_SUMS + column[passage], sign[passage])


def latent_space(sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The place of each term along the main directions of all passages, each direction scaled to equal strength.

    ``sums`` is what ``add_passages`` makes of all documents, with a row per
    term.  Its main directions are nearly those of the passages themselves.
    """
    directions, strengths, _ = np.linalg.svd(weights[:, None] * sums, full_matrices=False)
    kept = np.flatnonzero(strengths[:DIRECTIONS] > 1e-6 * max(strengths[0], 1))
    return (weights[:, None] * directions[:, kept] / strengths[kept]).astype(np.float32)


@dataclass
class Search:
    """Benchmark items, ready to be looked for in texts."""

    ids: list
    words: list[list[str]]
    answers: list[list[str]]
    terms: dict[str, int]
    idf: np.ndarray
    space: np.ndarray

    def __post_init__(self):
        self.coded = [np.array([self.terms[w] for w in words]) for words in self.words]
        # Pieces of nearly equal size, none longer than a passage.
        cut = [np.array_split(coded, -(-len(coded) // (2 * STEP))) for coded in self.coded]
        self.item_of = np.repeat(np.arange(len(cut)), [len(c) for c in cut])
        pieces = [piece for c in cut for piece in c]
        self.frequent = np.argsort(self.idf, kind="stable")[:FREQUENT_TERMS]
        self.frequent_place = np.full(len(self.terms) + 1, -1)
        self.frequent_place[self.frequent] = np.arange(len(self.frequent))
        placed = np.stack([self.space[piece].sum(0) for piece in pieces])
        self.pieces = placed / np.maximum(np.linalg.norm(placed, axis=1), 1e-30)[:, None]
        # The items by their rarest word, with its first place in the item.
        self.by_rarest: dict[int, list[tuple[int, int]]] = {}
        for item, coded in enumerate(self.coded):
            at = int(np.argmax(self.idf[coded]))
            self.by_rarest.setdefault(int(coded[at]), []).append((item, at))
        self.is_rarest = np.isin(np.arange(len(self.terms) + 1), list(self.by_rarest))
        # A match needs so many of a piece's words that it holds one of these rare ones.
        rare = [piece[np.argsort(-self.idf[piece], kind="stable")][: len(piece) - int(np.ceil(MIN_PARAPHRASE * len(piece))) + 1] for piece in pieces]
        self.is_rare = np.isin(np.arange(len(self.terms) + 1), np.concatenate(rare))
        answers = [[self.terms[w] for w in a] for a in self.answers]
        self.places = [(places(w.tolist()), len(w), places(a), len(a)) for w, a in zip(self.coded, answers)]

    def placed(self, term_of: np.ndarray, places: np.ndarray, starts: np.ndarray, same: np.ndarray) -> np.ndarray:
        """Each passage in the latent space, by those of its words that stand at ``places``."""
        step, frequent = np.searchsorted(starts, places, side="right") - 1, self.frequent_place[term_of[places]]
        often, size = frequent >= 0, len(self.frequent)
        counts = np.bincount(step[often] * size + frequent[often], minlength=len(starts) * size).reshape(-1, size)
        total = counts.astype(np.float32) @ self.space[self.frequent]
        if not often.all():
            full, first = np.unique(step[~often], return_index=True)
            total[full] += np.add.reduceat(self.space[term_of[places[~often]]], first, axis=0)
        total[:-1][same] += total[1:][same]
        return total

    def passages(self, term_of: np.ndarray, starts: np.ndarray, same: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs (step, item) whose passage, this step and the next, is close to a piece of the item."""
        rare = np.zeros(len(starts) + 2, bool)
        rare[np.searchsorted(starts, np.flatnonzero(self.is_rare[term_of]), side="right")] = True
        needed = rare[:-2] | rare[1:-1] | rare[2:]  # this step or one beside it has a rare word
        known = np.flatnonzero((term_of < len(self.terms)) & np.repeat(needed, np.diff(starts, append=len(term_of))))
        placed = self.placed(term_of, known, starts, same)
        lengths = np.linalg.norm(placed, axis=1)[:, None]
        steps, pieces = np.nonzero((placed @ self.pieces.T >= MIN_COSINE * lengths) & (lengths > 0))
        yield from zip(steps.tolist(), self.item_of[pieces].tolist())

    def copies(self, term_of: np.ndarray, text_ends: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs (text, item) where the item stands in the text word for word."""
        places = np.flatnonzero(self.is_rarest[term_of])
        owners = np.searchsorted(text_ends, places, side="right")
        for place, text in zip(places.tolist(), owners.tolist()):
            text_start = text_ends[text - 1] if text else 0
            for item, at in self.by_rarest[term_of[place]]:
                start, coded = place - at, self.coded[item]
                if text_start <= start and start + len(coded) <= text_ends[text] and np.array_equal(term_of[start : start + len(coded)], coded):
                    yield text, item

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, float]]:
        """Triples (text, item, share of the item's words found in order), the best of each pair."""
        cut = Steps.of(texts, self.terms)
        term_of, text_ends, text_starts = cut.term_of, cut.text_ends, np.append(0, cut.text_ends[:-1])
        best: dict[tuple[int, int], float] = dict.fromkeys(self.copies(term_of, text_ends), 1.0)
        for k, *block in cut.blocks():
            for step, item in set(self.passages(*block)):
                text, start = cut.owner[k + step], cut.starts[k + step]
                if best.get((text, item)) == 1:
                    continue
                item_places, size, answer_places, answer_size = self.places[item]
                # Wherever in the item the passage lies, the whole item fits in.
                reach = max(STEP, size)
                around = slice(max(text_starts[text], start - reach), min(text_ends[text], start + 2 * STEP + reach))
                words = term_of[around].tolist()
                share = common_length(item_places, size, words) / size
                answered = share >= MIN_PARAPHRASE and common_length(answer_places, answer_size, words) == answer_size
                if share >= MIN_COMMON or answered:
                    best[text, item] = max(share, best.get((text, item), 0))
        return ((text, item, share) for (text, item), share in best.items())


def term_statistics(docs: DataFrame, terms: dict[str, int]) -> tuple[np.ndarray, int, np.ndarray]:
    """In how many of all documents each term occurs, the number of documents, and their passages by ``add_passages``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        found, passages = np.zeros(len(terms) + 1, np.int64), np.zeros((len(terms), RANDOM_SUMS), np.int32)
        for _, texts in blocks(batches, 0):
            steps = Steps.of(texts, terms)
            for of_text in np.split(steps.term_of, steps.text_ends[:-1]):
                found[np.unique(of_text[of_text < len(terms)])] += 1
            found[-1] += len(texts)
            add_passages(passages, steps, rng)
        yield pa.RecordBatch.from_arrays([pa.array([len(terms)], pa.int32()), pa.array(found[-1:]), pa.array([[0.0] * RANDOM_SUMS])], names)
        for some in np.array_split(np.flatnonzero(found[:-1]), len(found) // 1_000 + 1):
            sums = pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * RANDOM_SUMS, passages[some].ravel().astype(float))
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(found[some]), sums], names)

    names = ["term", "n", "passages"]
    counted = docs.select("text").mapInArrow(count, "term int, n long, passages array<double>")
    sums = counted.groupBy("term").agg(F.sum("n").alias("n"), Summarizer.sum(array_to_vector("passages")).alias("passages"))
    table = sums.select("term", "n", vector_to_array("passages", "float32").alias("passages")).toArrow()  # a row per term of the benchmark
    frequency, passages = np.zeros(len(terms) + 1), np.zeros((len(terms) + 1, RANDOM_SUMS))
    term = table["term"].to_numpy()
    frequency[term] = table["n"].to_numpy()
    passages[term] = table["passages"].combine_chunks().flatten().to_numpy().reshape(-1, RANDOM_SUMS)
    return frequency[:-1], int(frequency[-1]), passages[:-1]


def searches(docs: DataFrame, benchmark: DataFrame, text_col: str, item_col: str) -> Iterator[Broadcast[Search]]:
    """The items of ``benchmark``, ready to be looked for, in blocks of about ``PIECES_AT_ONCE`` pieces."""
    texts = docs.select(F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), "text").where(F.col("text").rlike(r"(?U)\w"))
    pieces = F.ceil(F.size(F.split("text", r"(?U)\W+")) / (2 * STEP))
    n_blocks = -(-(items.agg(F.sum(pieces)).first()[0] or 0) // PIECES_AT_ONCE)
    for block in range(n_blocks):
        some = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).collect()
        rows = [(r["item"], r["text"], words) for r in some if len(words := TERMS.findall(r["text"].lower())) >= LEAST_WORDS]
        if rows:
            terms = {w: i for i, w in enumerate(sorted({w for _, _, words in rows for w in words}))}
            frequency, n_docs, passages = term_statistics(texts, terms)
            idf = np.log((n_docs + 1) / (frequency + 1)) + 0.1
            search = Search([r[0] for r in rows], [r[2] for r in rows], [answer_of(r[1]) for r in rows], terms, idf, latent_space(passages, idf**2))
            yield docs.sparkSession.sparkContext.broadcast(search)  # one block of items


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """One row per document and benchmark item found in it, with the ``share`` of the item's words.

    ``benchmark`` has ``item_col`` and ``text``.  It is searched for in blocks,
    each against all documents.

    Items of fewer than ``LEAST_WORDS`` words, and null or empty texts, match
    nothing.  Repeated documents and items each get their rows; other columns
    are ignored.
    """
    id_type, item_type = docs.schema[id_col].dataType, benchmark.schema[item_col].dataType
    schema = StructType().add(id_col, id_type).add(item_col, item_type).add("share", "double")

    def finder(search: Broadcast[Search]) -> DataFrame:
        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, texts in blocks(batches, 1):
                hits = list(search.value.matches(texts))
                ids = part.column(0).take(pa.array([h[0] for h in hits], pa.int64()))
                items = pa.array([search.value.ids[h[1]] for h in hits], to_arrow_type(item_type))
                yield pa.RecordBatch.from_arrays([ids, items, pa.array([h[2] for h in hits], pa.float64())], schema.names)

        return docs.select(id_col, text_col).mapInArrow(look, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for search in searches(docs, benchmark, text_col, item_col):
        found = found.union(finder(search))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The rows of ``docs`` in which ``find_leaks`` finds no item, judged where they stand."""
    schema, place = docs.schema, docs.columns.index(text_col)

    def without(rows: DataFrame, search: Broadcast[Search]) -> DataFrame:
        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, texts in blocks(batches, place):
                leaks = {text for text, _, _ in search.value.matches(texts)}
                yield part.filter(pa.array([i not in leaks for i in range(part.num_rows)], pa.bool_()))

        return rows.mapInArrow(look, schema)

    kept = docs
    for search in searches(docs, benchmark, text_col, item_col):
        kept = without(kept, search)
    return kept
