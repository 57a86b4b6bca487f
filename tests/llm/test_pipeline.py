"""The corpus pipeline on missing and repeated ids, clashing columns, other languages, empty tables and after a stop."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.sources.raw import raw_table
from tests.llm.corpora import SCHEMA


def sentence(rng, n=60):
    return " ".join("".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_rows_are_dropped_one_by_one_whatever_their_ids(spark, tmp_path):
    rng = random.Random(3)
    item, copied, twice = sentence(rng, 30), sentence(rng), sentence(rng)
    clean = [(i, sentence(rng)) for i in (None, None, 7, 7, 8)]
    # Without letters, with a benchmark item, and copies: each shares its id with clean rows.
    rejected = [(None, "123 456 !"), (7, "123 456 !"), (None, f"{sentence(rng)} {item}"), (8, f"{sentence(rng)} {item}")]
    copies = [(None, copied)] * 3 + [(5, twice)] * 2 + [(4, twice), (None, twice)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in clean + rejected + copies], SCHEMA).repartition(3)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
    left = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)
    assert left == sorted([*clean, (None, copied), (4, twice)], key=str)
    for _, stage in corpus_pipeline.STAGES[3:]:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]


CLASHING = "row_key long, copies string, size string, key int, doc int, fingerprint string, component_id int, words int, rate int, shard string"


def test_columns_of_any_name_pass_through(spark, tmp_path):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, sentence(rng), "en", "s", 1, 7, "a", "b", 5, 6, "f", 8, 9, 10, "old") for i in range(40)], f"{SCHEMA}, {CLASHING}")
    spark.createDataFrame([(1, sentence(rng))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.drop("doc_id", "text").distinct().collect() == [("en", "s", 1, 7, "a", "b", 5, 6, "f", 8, 9, 10, "old")]
    last = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert sorted(last.columns) == sorted([*docs.columns, "slot"]) and dict(last.dtypes)["shard"] == "int"


def test_other_languages_go(spark, root_tiny):
    docs = raw_table(spark, root_tiny, "documents")
    # Ordinary sentences in languages that the table does not have.
    others = ["To jest zwykły tekst po polsku o pogodzie i o ludziach, którzy codziennie chodzą do pracy.", "ᓂᐦᐃᔭᐤ ᐊᔭᒥᐃᐧᐣ ᐅᒪ ᒪᓯᓇᐃᑲᐣ " * 30,
              "Tämä on tavallinen suomenkielinen teksti kaupungista ja sen ihmisistä, jotka kävelevät töihin."]
    added = spark.createDataFrame([(-i, t, None, "s", len(t)) for i, t in enumerate(others, 1)], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(added), root_tiny)
    assert kept.where("doc_id < 0").count() == 0
    assert docs.exceptAll(kept).where(F.col("text").rlike("[A-Za-z]{3}")).count() == 0


def test_a_stopped_run_goes_on_after_its_last_stage(spark, root_tiny, tmp_path, monkeypatch):
    ran = []

    def step(name, fails=False):
        def stage(spark, docs, sf_dir):
            ran.append(name)
            if fails:
                raise RuntimeError("stopped")
            return docs.limit(9) if name == "first" else docs
        return name, stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", [step("first"), step("second", fails=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, root_tiny, f"{tmp_path}/run")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [step("first"), step("second")])
    assert corpus_pipeline.run(spark, root_tiny, f"{tmp_path}/run").count() == 9
    assert ran == ["first", "second", "second"]


def test_an_empty_table_stays_empty(spark, root_tiny):
    docs = raw_table(spark, root_tiny, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root_tiny)
        assert docs.count() == 0
