"""From raw documents to a sharded training corpus, in five stages.

Each stage reads what the one before it stored, so a lost executor costs no
more than its tasks, and a run that stopped can go on from its last stage.

* language: documents in no known language go
* near duplicates: the document with the smallest id stays of each group
* benchmark: documents that hold a benchmark item go
* mixing: documents are left out or repeated until each source has its share
* shards: every document gets a shard and its place there

Every row is judged by itself, so ids may be missing or repeated.  Further
columns of any name pass through, except that the last stage replaces columns
named ``shard`` and ``slot``.  An empty table stays empty.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import columns, decontaminate, jobs, language_id, mixing, sharding, simhash
from blotter.sources.raw import raw_table
from blotter.sources.workspace import work_dir

# Texts go if their likeliest language explains them this much worse than single letters do, in
# powers of 10 per letter.  Short known texts with a few stray letters stay above -0.3, texts in
# other languages mostly below -0.5.
LEAST_GAIN = -0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters, null ones included, and those in none of the languages named in ``lang``."""
    languages = language_id.learn_languages(docs, jobs.tokenizer_file(), jobs.LANGUAGE_SAMPLE)
    # The whole row takes the place of an id, so each row is judged by itself.
    found = language_id.identify_languages(docs.select(F.struct("*").alias("doc"), "text"), languages, "doc")
    return found.where((F.col("lang_pred") != "und") & (F.col("gain") >= LEAST_GAIN)).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest id, nulls last."""
    return simhash.keep_first_of_groups(docs, jobs.SHINGLE_WORDS, jobs.DIFFERING_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the ``benchmark`` table."""
    return decontaminate.drop_leaks(docs, raw_table(spark, sf_dir, "benchmark"))


def keyed(docs: DataFrame) -> DataFrame:
    """Whole rows as ``doc``, with their ``source``, size in ``words`` and a ``key`` from id and text."""
    words = columns.word_count(F.col("text")).alias("words")
    return docs.select(F.struct("*").alias("doc"), "source", words, F.xxhash64("doc_id", "text").alias("key"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents until every source comes near its target; a null source is one too."""
    mixed = mixing.mix_to_targets(keyed(docs), F.col("words"), jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, jobs.MOST_REPEATS, "key")
    return mixing.emit_copies(mixed).select("doc.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``shard`` and ``slot``; the id decides the shard, or the text where there is no id."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.xxhash64("text").cast("string")))
    dealt = sharding.assign_shards(docs.select(F.struct("*").alias("doc"), key.alias("key")), jobs.SHARDS, "key")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return dealt.select(*kept, "shard", "slot")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("shards", deal_into_shards),
]


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Applies all stages to the ``documents`` of ``sf_dir`` and returns the stored result.

    The stages are stored in ``folder``, a new one by default.  Given the folder
    of a run that stopped, it goes on after the last stage stored in full.
    """
    docs, base = raw_table(spark, sf_dir, "documents"), folder or work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path, done = f"{base}/stage-{number}", f"{base}/done-{number}"
        if stored(spark, done) is None:
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
            spark.createDataFrame([(name,)], "stage string").coalesce(1).write.mode("overwrite").parquet(done)
        docs = spark.read.parquet(path)
    return docs
