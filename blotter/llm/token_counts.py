"""Token counts of whole texts under a SentencePiece model.

No piece of the model continues past a space or a line feed, so a text can be
cut there into pre-tokens whose pieces never depend on each other.  A task
counts the pieces of each distinct pre-token once and joins those counts to the
pre-token frequencies of every document.  Token ids of a text are never built.
"""

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Spaces go with the word behind them.
PRE_TOKEN = re.compile(r"\n| *[^ \n]+| +")
# Distinct pre-tokens whose counts a task keeps at a time.
KEPT_COUNTS = 1_000_000


class PieceCounter:
    """Counts the pieces of texts, remembering the count of each pre-token."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.encode = sentencepiece.SentencePieceProcessor(model_file=model_file).encode
        self.counts: dict[str, int] = {}

    def learn(self, pre_tokens: list[str]) -> None:
        # The model puts a space before every text.  Behind a line feed it stands
        # alone, so the two cost two pieces and leave the pre-token as it is.
        encoded = self.encode(["\n" + p for p in pre_tokens], num_threads=1)
        self.counts.update(zip(pre_tokens, (len(ids) - 2 for ids in encoded)))

    def count(self, text: str | None) -> int:
        """The number of pieces of ``text``; 0 for null and empty text."""
        if not text:
            return 0
        # The model writes spaces as "▁" and so takes that character for a space.
        frequencies = Counter(PRE_TOKEN.findall(" " + text.replace("▁", " ")))
        if len(self.counts) > KEPT_COUNTS:
            self.counts.clear()
        if unknown := [p for p in frequencies if p not in self.counts]:
            self.learn(unknown)
        counts = self.counts
        return sum(counts[p] * n for p, n in frequencies.items())


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``model_file`` is a SentencePiece BPE model that every executor can open.
    Counts are those of the library without begin and end tokens.  Null text
    counts as empty, repeated rows stay, and other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model_file)
        for batch in batches:
            texts = batch.column(1)
            n_tokens = [counter.count(text.as_py()) for text in texts]
            n_bytes = pc.binary_length(texts.cast(pa.binary())).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, pa.array(n_tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    counted = docs.select(id_col, text_col).mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)
