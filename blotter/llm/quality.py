"""Quality rules: text statistics and likeness to a trusted set of documents.

Words and pairs of neighbouring words are hashed into buckets.  Two multinomials
over the buckets are compared, one of the trusted documents and one of the whole
corpus; a document's score is its mean log-likelihood ratio per word and pair.
Documents like the trusted ones score near or above 0.  Every document meets the
same fixed thresholds, so a verdict never depends on a random draw.

Everything is made of column expressions and runs inside Spark.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import WHITE_SPACE, words
from blotter.operators.lookup import materialized

BUCKETS = 16_384
# Words that look for company: a repeated window marks all of its words.
WINDOW = 3
SYMBOLS = "#*$%&|<>"


def neighbours(hashes: Column, n: int) -> Column:
    """One hash for each run of ``n`` neighbours in an array of hashes."""
    runs = F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, n))))
    return F.slice(runs, F.lit(1), F.greatest(F.size(hashes) - (n - 1), F.lit(0)))


def hashed_features(docs: DataFrame) -> DataFrame:
    """Adds ``buckets``, those of all words and neighbouring pairs, to ``docs`` with ``hashes``."""
    bucket = F.transform(F.concat("hashes", "pairs"), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))
    return docs.withColumn("pairs", neighbours(F.col("hashes"), 2)).withColumn("buckets", bucket).drop("pairs")


def repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``, the words inside windows that occur more than once, from ``hashes``."""
    windows = F.transform(neighbours(F.col("hashes"), WINDOW), lambda h, i: F.struct(h.alias("h"), i.alias("i")))

    def twice(w: Column, i: Column) -> Column:
        same = [F.get("windows", i + step)["h"].eqNullSafe(w["h"]) for step in (-1, 1)]
        return same[0] | same[1]

    covered = F.transform("starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW))))
    return (
        docs.withColumn("windows", F.sort_array(windows))
        .withColumn("starts", F.sort_array(F.transform(F.filter("windows", twice), lambda w: w["i"])))
        .withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, n: a + n))
        .drop("windows", "starts")
    )


def statistics(docs: DataFrame) -> DataFrame:
    """``id``, word ``hashes`` and counts over ``text``: words, their characters, symbols, repeated lines."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    symbols = F.regexp_replace(text, f"[^{SYMBOLS}]+", "")
    return docs.select("id", words(text).alias("words"), lines.alias("lines"), F.char_length(symbols).cast("long").alias("n_symbols")).select(
        "id",
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )


def bucket_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with ``ratios``: the log-likelihood ratio, trusted to all, of each bucket.

    Both tables have ``text``.  The trusted counts get as many counts on top as
    there are buckets, spread like the corpus, so what the trusted documents lack
    speaks against a document, however few they are.
    """

    def counted(texts: DataFrame, name: str) -> DataFrame:
        # explode_outer: explode would first build the array once more, only to filter by its size.
        each = texts.select(words(F.col("text")).alias("words")).select("words", F.posexplode_outer("words").alias("i", "word"))
        word, after = F.xxhash64("word"), F.get("words", F.col("i") + 1)
        pair = F.when(after.isNotNull(), F.xxhash64(word, F.xxhash64(after)))
        hashes = each.where("word is not null").select(F.explode(F.array(word, pair)).alias("h"))
        return hashes.groupBy(F.pmod("h", F.lit(BUCKETS)).cast("int").alias("bucket")).agg(F.count("*").alias(name))

    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    sides = every.join(counted(docs, "raw"), "bucket", "left").join(counted(trusted, "good"), "bucket", "left").fillna(0)
    total = sides.agg(F.sort_array(F.collect_list(F.struct("bucket", "raw", "good"))).alias("b"), F.sum("raw").alias("raw"), F.sum("good").alias("good"))

    def ratio(b: Column) -> Column:
        usual = (b["raw"] + 1) / (F.col("raw") + BUCKETS)
        return F.log((b["good"] / usual + BUCKETS) / (F.col("good") + BUCKETS))

    return total.select(F.transform("b", ratio).alias("ratios"))


def judge_quality(
    docs: DataFrame,
    trusted: DataFrame,
    min_words: int,
    most_repeated: float,
    min_score: float,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its id, the counts, ``base_failed``, ``score`` and ``kept``.

    ``trusted`` holds texts to compare with, in ``text_col``.  ``base_failed``
    is true below ``min_words`` words, or when more than the share
    ``most_repeated`` of them lies in repeated three-word windows.  ``kept`` is
    true if the base checks pass and ``score`` is at least ``min_score``.

    Null, empty and blank texts have no words, score 0 and fail the base
    checks.  Without trusted texts every document is compared with an even
    spread.  Repeated rows stay and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ratios = materialized(bucket_ratios(texts, trusted.select(F.col(text_col).alias("text"))))
    counted = repeated_words(hashed_features(statistics(texts)))
    # The ratios are one row of a fixed size.
    total = F.aggregate("buckets", F.lit(0.0), lambda a, b: a + F.get("ratios", b))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (
        counted.crossJoin(F.broadcast(ratios))
        .withColumn("score", total / F.greatest(F.size("buckets"), F.lit(1)))
        .withColumn("base_failed", failed)
        .select(
            F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "score", (~F.col("base_failed") & (F.col("score") >= min_score)).alias("kept"),
        )
    )
