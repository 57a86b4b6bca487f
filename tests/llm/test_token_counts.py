"""Token counts against the tokenizer run on whole texts."""

import os
import random

import sentencepiece

from blotter.llm.token_counts import PieceCounter, count_tokens
from tests.llm.corpora import SCHEMA, by_id, documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pre_token_counts_add_up_to_whole_texts():
    whole, counter = sentencepiece.SentencePieceProcessor(model_file=MODEL), PieceCounter(MODEL)
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "\r\n", "▁", "<s>", "</s>", "<0x0A>", "<unk>", "the", "Haus", "é", "ﬁ", " ", "日本", "🙂", "\0", ".", "12", "    "]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert counter.count(text) == len(whole.encode(text)), repr(text)


def test_documents_match_the_tokenizer(spark):
    rows = documents()
    docs = spark.createDataFrame([r + (7,) for r in rows], SCHEMA + ", n_tokens int")
    whole = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    counted = count_tokens(docs, MODEL)
    assert counted.count() == len(rows)
    expected = {r[0]: (len((r[1] or "").encode()), len(whole.encode(r[1] or ""))) for r in rows if r[0] is not None}
    found = by_id(counted, "n_bytes", "n_tokens")
    assert {i: v for i, v in found.items() if i is not None} == expected
    assert count_tokens(docs.limit(0), MODEL).count() == 0
