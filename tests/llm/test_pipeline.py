"""Each stage of the corpus pipeline on a small made-up corpus, and all of them together."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ITEM = "which river flows past the old mill and under the stone bridge before it reaches the sea"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, path = random.Random(12), str(tmp_path_factory.mktemp("corpus"))
    prose = lambda n: " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}" for _ in range(n))
    rows = [(k, prose(60), "en", "abc"[k % 3], 5) for k in range(300)]
    rows += [(300 + k, f"{prose(8)} zzgrumble vexhound zzgrumble {prose(8)}", "en", "a", 5) for k in range(150)]  # labelled toxic
    rows += [(1000, rows[0][1], "en", "a", 5), (1001, rows[0][1].upper(), "en", "b", 5)]
    rows += [(1002, f"{prose(40)} {ITEM} {prose(40)}", "en", "c", 5), (1003, None, None, None, None), (1004, "", "en", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumn("mix", F.lit("own")).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(300 <= k < 450)) for k in range(0, 450, 2)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", ITEM), ("q2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture()
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_toxic_documents_go_and_clean_ones_stay(spark, folder, docs):
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, folder).collect()}
    assert len(kept & set(range(300))) > 290 and len(kept & set(range(300, 450))) < 10


def test_one_of_each_group_of_copies_stays(spark, folder, docs):
    kept = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()}
    assert 0 in kept and not kept & {1000, 1001} and set(range(1, 300)) <= kept


def test_benchmark_passages_go_from_the_text(spark, folder, docs):
    clean = {r.doc_id: r for r in corpus_pipeline.remove_benchmark_passages(spark, docs, folder).collect()}
    assert "river" not in clean[1002].text and clean[1002].n_chars == len(clean[1002].text)
    before = {r.doc_id: r.text for r in docs.collect()}
    assert {i for i in clean if clean[i].text != before[i]} == {1002} and len(clean) == len(before)
    assert corpus_pipeline.remove_benchmark_passages(spark, docs.drop("n_chars"), folder).columns == docs.drop("n_chars").columns


def test_mixing_repeats_whole_rows(spark, folder, docs):
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns and mixed.filter("mix <> 'own'").count() == 0
    assert mixed.exceptAll(docs).count() > 0 and mixed.distinct().exceptAll(docs).count() == 0


def test_stages_fit_together(spark, folder):
    got = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    assert got and not {r.doc_id for r in got} & {1000, 1001}
    assert all(a.start + a.n_tokens == b.start for a, b in zip(got, got[1:]))
