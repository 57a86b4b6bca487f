"""Text counts and verdicts against plain Python."""

import re
from collections import Counter

from blotter.llm.quality import judge_quality
from tests.llm.corpora import SCHEMA, by_id, documents


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_and_verdicts(spark):
    rows = documents(30)
    texts = ["a b c d a b c", "x x x x x", "one\ntwo\none\n \n \n two", "#*$ %&|<> 🙂 é", "a b\na b c\na b"]
    junk = " ".join(f"#{i}#" for i in range(100))  # made-up junk
    rows += [(1000 + i, t, None, None, 0) for i, t in enumerate([*texts, junk])]
    docs = spark.createDataFrame([r + ("x", 3) for r in rows], SCHEMA + ", kept string, hashes int")
    judged = judge_quality(docs, docs.where("doc_id < 30"), 50, 0.5, -0.5)
    assert judged.count() == len(rows)
    found = by_id(judged, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept")
    for i, text in {r[0]: r[1] for r in rows if r[0] is not None}.items():
        counts = plain_counts(text)
        assert found[i][:5] == counts, text
        assert found[i][5] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert found[i][7] == (not found[i][5] and found[i][6] >= -0.5)
    good = [found[i][6] for i in range(30) if not found[i][5]]
    assert good and not found[1005][5] and found[1005][6] < min(good)
    assert judge_quality(docs.limit(0), docs.limit(0), 50, 0.5, 0.0).count() == 0
