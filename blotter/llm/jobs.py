"""The corpus operators applied to the tables of a data root.

Each function takes a session and the root folder and returns one row per
document or page, with the columns named in its description.
"""

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import columns, decontaminate, language_id, lm_scoring, mixing, neighbours, prefix_tree, quality, sharding, simhash, token_counts, toxicity, url_rules, vector_codes
from blotter.operators.lookup import materialized
from blotter.sources.raw import raw_table

# Labelled documents per class that the toxicity model learns from.
TOXICITY_SAMPLE = 1_500
TOXIC_FROM = 0.7

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

SHINGLE_WORDS, DIFFERING_BITS = 3, 2

# Documents labelled as good that the corpus is compared with.
TRUSTED_SAMPLE = 5_000
MIN_WORDS, MOST_REPEATED, MIN_QUALITY = 50, 0.5, -0.05

# Documents per language that the language model learns from.
LANGUAGE_SAMPLE = 1_000

SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS = (5, 2, 1), 1.5, 2.0

SHARDS = 16

# One row in a hundred asks for its nearest neighbours.
NEIGHBOUR_QUERIES, NEIGHBOURS = "id % 100 = 0", 10

VECTOR_PARTS, CODEBOOK_ENTRIES, CODEBOOK_ROUNDS, VECTOR_SCALE = 16, 64, 2, 256

# Up to so many turns of a conversation may come from the one that opens its block of ids.
SHARED_TURNS, ID_BLOCK = 5, 100


def tokenizer_file(name: str = TOKENIZER) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.apply_url_rules(raw_table(spark, root, "pages"), rules)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document."""
    return simhash.near_duplicates(raw_table(spark, root, "documents"), SHINGLE_WORDS, DIFFERING_BITS)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and whether that is over the limit, per document."""
    counted = token_counts.count_tokens(raw_table(spark, root, "documents"), tokenizer_file())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, ``size`` in words, ``source_size``, ``target`` and ``taken`` words per document."""
    docs = raw_table(spark, root, "documents")
    # The text takes part in the draw, so documents without an id are not all drawn alike.
    sizes = docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("draw"), columns.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_to_targets(materialized(sizes), F.col("size"), SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS, "draw")
    taken = F.col("size") * F.col("copies")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more.

    The columns are ``doc_id``, ``size`` (bytes of the text plus 1),
    ``text_crc32``, ``law`` (always ``key``: the id and the number of shards
    decide), ``shard``, ``slot`` and ``grown_shard``.
    """
    text = F.coalesce("text", F.lit(""))
    digest = raw_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown = sharding.jump_shard(F.col("doc_id"), SHARDS + 1)
    return sharding.assign_shards(digest, SHARDS).withColumn("grown_shard", grown)


def _labelled_sample(spark: SparkSession, root: str, label: str, value: int, docs: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` of ``docs`` whose ``label`` is ``value``, picked by a hash of the id."""
    chosen = raw_table(spark, root, "labels").where(F.col(label) == value).select("doc_id")
    chosen = chosen.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    The model learns from the labels of two thirds of the documents; the others
    are held out.
    """
    docs = raw_table(spark, root, "documents")
    held_out = columns.hashed_part(F.col("doc_id"), 3) == 1
    known = docs.where(~held_out)
    samples = [_labelled_sample(spark, root, "toxic", value, known, TOXICITY_SAMPLE) for value in (0, 1)]
    rows = [(r["text"] or "", value) for value, sample in enumerate(samples) for r in sample.orderBy("doc_id").select("text").collect()]
    model = toxicity.train([text for text, _ in rows], np.array([value for _, value in rows], np.int64))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The text counts of every document, and whether quality rules keep it."""
    docs = raw_table(spark, root, "documents")
    trusted = _labelled_sample(spark, root, "quality", 1, docs, TRUSTED_SAMPLE)
    judged = quality.judge_quality(docs, trusted, MIN_WORDS, MOST_REPEATED, MIN_QUALITY)
    return judged.select(*(c for c in judged.columns if c != "score"), "score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document.

    Three quarters of the documents may be learned from; the others are held out.
    """
    docs = raw_table(spark, root, "documents")
    held_out = columns.hashed_part(F.col("doc_id"), 4) == 2
    languages = language_id.learn_languages(docs.where(~held_out), tokenizer_file(), LANGUAGE_SAMPLE)
    found = language_id.identify_languages(docs, languages)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, ``item_id`` and ``share`` for every document that holds a benchmark item."""
    return decontaminate.find_leaks(raw_table(spark, root, "documents"), raw_table(spark, root, "benchmark"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probabilities of every document by single words and by the mixed model.

    Six sevenths of the documents are learned from; the others are held out.
    """
    docs = raw_table(spark, root, "documents")
    held_out = columns.hashed_part(F.col("doc_id"), 7) == 2
    scored = lm_scoring.score_texts(docs, ~held_out)
    first = ["doc_id", held_out.alias("held_out")]
    return scored.select(*first, *scored.columns[1:])


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (distance) of the vectors nearest to every hundredth one."""
    return neighbours.nearest_neighbours(raw_table(spark, root, "embeddings"), NEIGHBOUR_QUERIES, NEIGHBOURS)


def vector_code_table(spark: SparkSession, root: str) -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of every vector."""
    vectors = raw_table(spark, root, "embeddings")
    return vector_codes.compress_vectors(vectors, VECTOR_PARTS, CODEBOOK_ENTRIES, CODEBOOK_ROUNDS, VECTOR_SCALE)


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The tree of all conversation openings, one row per distinct opening.

    Every conversation first gets its opening turns from the one that starts
    its block of a hundred ids; how many depends on a hash of its own id.
    """
    turns = prefix_tree.ordered_turns(raw_table(spark, root, "conversations"))
    key = F.col("conv_id")
    opened = prefix_tree.share_openings(turns, key - key % ID_BLOCK, F.crc32(key.cast("string")) % (SHARED_TURNS + 1), SHARED_TURNS)
    return prefix_tree.prefix_nodes(opened)
