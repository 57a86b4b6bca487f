"""The corpus jobs on a small data root: every column against plain Python on the same tables."""

import re
import zlib
from collections import Counter
from math import log10

import pytest
import sentencepiece
from pyspark.sql import functions as F

from blotter.llm import jobs
from blotter.sources.raw import raw_table

WORD = re.compile("[^\\x20\\x09-\\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, root_tiny):
    return {r["doc_id"]: r["text"] or "" for r in raw_table(spark, root_tiny, "documents").select("doc_id", "text").collect()}


def part(key, parts):
    return zlib.crc32(str(key).encode()) % parts


def rows(df, *columns):
    assert df.columns[: len(columns)] == list(columns)
    found = {r[0]: r for r in df.collect()}
    return found


def test_toxicity(spark, root_tiny, texts):
    found = rows(jobs.toxicity_scores(spark, root_tiny), "doc_id", "held_out", "score", "predicted")
    assert found.keys() == texts.keys()
    for key, r in found.items():
        assert r["held_out"] == (part(key, 3) == 1) and 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.7)


def test_languages(spark, root_tiny, texts):
    found = rows(jobs.document_languages(spark, root_tiny), "doc_id", "held_out", "lang_pred", "score")
    true = {r["doc_id"]: r["lang"] for r in raw_table(spark, root_tiny, "documents").select("doc_id", "lang").collect()}
    assert found.keys() == texts.keys()
    for key, r in found.items():
        assert r["held_out"] == (part(key, 4) == 2) and 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not any(map(str.isalpha, texts[key])))
    held_out = [r for r in found.values() if r["held_out"] and r["lang_pred"] != "und"]
    assert sum(r["lang_pred"] == true[r["doc_id"]] for r in held_out) >= 0.95 * len(held_out)


def test_token_counts(spark, root_tiny, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))
    found = rows(jobs.document_token_counts(spark, root_tiny), "doc_id", "n_bytes", "n_tokens", "over_limit")
    expected = {k: (k, len(t.encode()), n := len(model.encode(t)), n > 4096) for k, t in texts.items()}
    assert {k: tuple(r)[:4] for k, r in found.items()} == expected


def test_language_model_scores(spark, root_tiny, texts):
    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    found = rows(jobs.language_model_scores(spark, root_tiny), *names)
    lower = {k: ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in WORD.findall(t)] + [None] for k, t in texts.items()}
    counts = Counter(w for k, words in lower.items() if part(k, 7) != 2 for w in words)
    total = counts.total()
    for key, words in lower.items():
        r = found[key]
        assert tuple(r)[:5] == (key, part(key, 7) == 2, len(words), sum(counts[w] > 0 for w in words), total)
        assert r["base_score"] == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)) and r["score"] < 0


def test_quality(spark, root_tiny, texts):
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    found = rows(jobs.document_quality(spark, root_tiny), *names)
    for key, text in texts.items():
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        repeated = len({i + k for i, w in enumerate(windows) if w in twice for k in range(3)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        assert tuple(found[key])[1:7] == (*counts, failed) and not (failed and found[key]["kept"])


def test_source_mix(spark, root_tiny, texts):
    found = rows(jobs.source_mix(spark, root_tiny), "doc_id", "size", "source_size", "target", "taken")
    assert found.keys() == texts.keys() and all(r["size"] == len(WORD.findall(texts[k])) for k, r in found.items())
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in found.values())
    targets = {(r["source_size"], r["target"]) for r in found.values()}
    assert all(target <= 2 * size * (1 + 1e-9) for size, target in targets)
    assert sum(t for _, t in targets) == pytest.approx(1.5 * sum(r["size"] for r in found.values()))


def test_shards(spark, root_tiny, texts):
    found = rows(jobs.document_shards(spark, root_tiny), "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    slots = {}
    for key, r in found.items():
        data = texts[key].encode()
        assert tuple(r)[1:4] == (len(data) + 1, zlib.crc32(data), "key") and 0 <= r["shard"] < 16 and r["grown_shard"] in (r["shard"], 16)
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert found.keys() == texts.keys() and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_url_verdicts_match_rules_one_by_one(spark, root_tiny):
    found = rows(jobs.url_verdicts(spark, root_tiny), "page_id", "host", "path", "rule", "verdict")
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
    for r in raw_table(spark, root_tiny, "pages").select("page_id", "url").collect():
        host, path = re.fullmatch(r"(?s).*?://([^/?#]*)([^?#]*).*", r["url"]).groups() if "://" in (r["url"] or "") else ("", "")
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        fits = [(len(rule), rule, verdict) for rule, verdict in rules
                if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/") :])]
        row = found[r["page_id"]]
        assert tuple(row)[1:4] == (host, path, max(fits)[1] if fits else None)
        assert not fits or row["verdict"] == max(fits)[2]


def test_near_duplicates_and_leaks_name_real_documents(spark, root_tiny, texts):
    found = rows(jobs.near_duplicate_documents(spark, root_tiny), "doc_id", "fingerprint", "component_id")
    first = {}
    for key in sorted(texts):
        first.setdefault(texts[key], key)
    assert all(r["component_id"] <= first[texts[k]] and r["component_id"] == found[first[texts[k]]]["component_id"] for k, r in found.items())
    items = {r["item_id"]: r["text"].lower() for r in raw_table(spark, root_tiny, "benchmark").where(F.col("text").isNotNull()).collect()}
    leaks = {(r["doc_id"], r["item_id"]) for r in jobs.benchmark_leaks(spark, root_tiny).collect()}
    assert {(k, i) for k, t in texts.items() for i, item in items.items() if len(item.split()) >= 5 and item in t.lower()} <= leaks


def test_vectors_and_conversations(spark, root_tiny):
    near = jobs.nearest_vectors(spark, root_tiny)
    ids = [r["vec_id"] for r in raw_table(spark, root_tiny, "embeddings").select("vec_id").collect()]
    assert near.columns == ["query_id", "rank", "vec_id", "score"]
    assert Counter(r["query_id"] for r in near.collect()) == {i: 10 for i in ids if i % 100 == 0}
    codes = rows(jobs.vector_code_table(spark, root_tiny), "vec_id", "code", "error", "label_error", "codebooks_sha256")
    assert sorted(codes) == sorted(ids) and all(re.fullmatch("([0-3][0-9a-f]){16}", r["code"]) for r in codes.values())
    nodes = jobs.conversation_prefixes(spark, root_tiny).collect()
    root = next(r for r in nodes if r["depth"] == 0)
    assert root["n_convs"] == raw_table(spark, root_tiny, "conversations").select("conv_id").distinct().count()
    assert root["saved_tokens"] >= max(r["saved_tokens"] for r in nodes) and root["n_leaves"] == sum(r["n_children"] == 0 for r in nodes)
