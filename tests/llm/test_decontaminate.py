"""Planted benchmark items: whole, changed, and mere overlaps."""

import random

import numpy as np

from blotter.llm.decontaminate import STEP, common_length, find_leaks, latent_space, places, term_statistics

VOWELS, CONSONANTS = "aeiou", "bdfgklmnprst"


def made_up_words(rng, n):
    return ["".join(rng.choice(CONSONANTS) + rng.choice(VOWELS) for _ in range(rng.randint(1, 3))) for _ in range(n)]


def test_planted_items_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(8)
    items = [(i, made_up_words(rng, rng.randint(15, 55))) for i in range(40)]
    docs, planted = [], set()
    for i in range(300):
        words = made_up_words(rng, rng.randint(5, 400))
        if i % 5 == 0:
            item, text = rng.choice(items)
            text = list(text)
            if i % 10 == 0:  # a few words changed
                for _ in range(len(text) // 10):
                    text[rng.randrange(len(text) // 2)] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = [w.upper() for w in text]
            planted.add((i, item))
        elif i % 5 == 1:  # a short quotation is no leak
            words[3:3] = rng.choice(items)[1][:6]
        docs.append((i, ", ".join(words), "x"))
    docs += [(900, None, "x"), (901, "", "x"), (None, None, "x"), docs[0], (902, " ".join(made_up_words(rng, 50_000) + items[0][1]), "x")]
    planted.add((902, 0))
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(4)
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(90, None), (91, " ?!"), (None, None)], "item_id long, text string")
    found = find_leaks(table, benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == planted
    assert found.where("doc_id = 0").count() == 2
    assert find_leaks(table.limit(0), benchmark).count() == 0
    assert find_leaks(table, benchmark.limit(0)).count() == 0


def test_every_copy_is_found_among_thousands_of_items(spark):
    rng = random.Random(12)
    vocabulary = list({"".join(made_up_words(rng, 2)) for _ in range(8_000)})
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(5, 55)))) for i in range(3_000)]
    # Each item stands alone in one text and among other words in another.
    inside = [(i + 5_000, " ".join([*rng.choices(vocabulary, k=70), text, *rng.choices(vocabulary, k=70)])) for i, text in items]
    table = spark.createDataFrame(items + inside, "doc_id long, text string").repartition(8)
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(table, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {(i + more, i) for i, _ in items for more in (0, 5_000)}


def test_items_of_several_hundred_words_are_found(spark):
    rng = random.Random(13)
    vocabulary = list({"".join(made_up_words(rng, 2)) for _ in range(4_000)})
    items = [(i, rng.choices(vocabulary, k=200 + 20 * i)) for i in range(30)]
    docs = []
    for i, words in items:
        changed = [w if k % 10 else "changed" for k, w in enumerate(words)]
        docs += [(i + more, " ".join(rng.choices(vocabulary, k=150) + text + rng.choices(vocabulary, k=150))) for more, text in ((0, words), (100, changed), (200, words[: len(words) // 2]))]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i + more, i) for i, _ in items for more in (0, 100)}


def test_very_short_items_and_narrow_ids(spark):
    text = "a made up line of seven words"
    table = spark.createDataFrame([(1, text), (2, "other words")], "doc_id int, text string")
    items = spark.createDataFrame([(1, text), (2, "words"), (3, "made up line of")], "item_id int, text string")
    assert [tuple(r) for r in find_leaks(table, items).collect()] == [(1, 1, 1.0)]


def test_latent_space_is_that_of_all_passages(spark):
    rng = random.Random(14)
    vocabulary = made_up_words(rng, 90)
    terms = {w: i for i, w in enumerate(sorted(set(vocabulary[:40])))}
    texts = [rng.choices(vocabulary, k=rng.choice([0, 1, 31, 32, 33, 200, 9_000])) for _ in range(60)]
    passages = [words[at : at + 2 * STEP] for words in texts for at in range(0, len(words), STEP)]
    counts = np.array([[words.count(t) for t in terms] for words in passages])
    table = spark.createDataFrame([(" ".join(words),) for words in texts] + [(None,)], "text string").repartition(5)
    frequency, n_docs, sums = term_statistics(table, terms)
    assert n_docs == 61 and frequency.tolist() == [sum(t in words for words in texts) for t in terms]
    exact = counts.T @ counts
    assert np.linalg.norm(sums @ sums.T - exact) < 0.1 * np.trace(exact)
    # Along every direction, the passages are about equally strong.
    weights = np.linspace(1, 3, len(terms))
    strengths = np.linalg.svd(counts @ latent_space(sums, weights), compute_uv=False)
    assert len(strengths) == len(terms) and 0.5 < strengths.min() and strengths.max() < 2


def test_common_length_matches_the_table_method():
    rng = random.Random(9)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(1, 20))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0, *(0 for _ in b)] if not b else _next_row(row, x, b)
        assert common_length(places(a), len(a), b) == row[-1]


def _next_row(above, x, b):
    row = [0]
    for j, y in enumerate(b):
        row.append(above[j] + 1 if x == y else max(row[j], above[j + 1]))
    return row
