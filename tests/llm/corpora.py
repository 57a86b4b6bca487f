"""Small made-up documents for the corpus tests, odd rows included."""

import random

WORDS = "the a of red fox runs over hill river stone bridge under light wind Tree House, old. road".split()

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(n: int = 60, seed: int = 1) -> list[tuple]:
    """``n`` ordinary documents, copies of some, and odd ones with nulls, blanks and long text."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(3, 80)) for _ in range(n)]
    texts += texts[:5] + [None, "", " \t\n", "word", "word", "é ß x ▁y", prose(rng, 30_000)]
    rows = [(i, t, "en", f"s{i % 4}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[3], (None, "no id here at all", None, None, None), (None, None, None, None, None)]


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}
