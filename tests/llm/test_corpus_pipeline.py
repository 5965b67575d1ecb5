"""The stages of the corpus pipeline on odd rows; all texts are made up for the tests."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, score string, copies string, kept string, "
           "__text string, row string, text_hash string, `a.b` string")


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated ids and rows, nulls, and columns named like those that operators add."""
    words = [" ".join(f"{w}{i}" for w in ("alpha", "beta", "gamma", "delta", "eps", "zeta", "eta")) for i in range(12)]
    rows = [(i, t, "en", "ab"[i % 2], len(t), f"s{i}", "c", "k") for i, t in enumerate(words)]
    rows += [rows[3], rows[3], (3, "another text under the same id", "en", "b", 30, "s", "c", "k")]
    rows += [(None, "a text without an id", None, None, 20, None, None, None), (50, None, None, None, None, None, None, None)]
    return spark.createDataFrame([(*r, "t", "r", "h", "d") for r in rows], COLUMNS)


def test_every_stage_keeps_columns_and_their_values(spark, docs, folder):
    given = {(r.doc_id, r.text): tuple(r)[3:] for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for rows in (docs, docs.limit(0)):
            got = stage(spark, rows, folder)
            assert got.columns == docs.columns
            for r in got.collect():
                assert given[r.doc_id, r.text] == tuple(r)[3:]


def test_language_stage_drops_only_texts_without_language(spark, docs, folder):
    assert corpus_pipeline.in_known_language(spark, docs, folder).count() == docs.where("text IS NOT NULL").count()


def test_language_stage_keeps_texts_when_no_document_has_a_language(spark, docs, folder):
    rows = docs.withColumn("lang", F.lit(None).cast("string"))
    odd = docs.limit(1).withColumn("text", F.lit("12 !?")).withColumn("lang", F.lit(None).cast("string"))
    got = corpus_pipeline.in_known_language(spark, rows.union(odd), folder)
    assert got.columns == docs.columns
    assert Counter(got.collect()) == Counter(rows.where("text IS NOT NULL").collect())


def test_language_stage_keeps_texts_labelled_as_undetermined(spark, docs, folder):
    rows = docs.withColumn("lang", F.lit("und"))
    assert corpus_pipeline.in_known_language(spark, rows, folder).count() == docs.where("text IS NOT NULL").count()


def test_near_duplicate_stage_keeps_each_text_once(spark, docs, folder):
    got = corpus_pipeline.without_near_duplicates(spark, docs, folder)
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter({(r.doc_id, r.text) for r in docs.collect()})


def test_mix_stage_returns_what_the_mix_takes(spark, docs, folder):
    quality = corpus_pipeline.label_quality(spark.read.parquet(f"{folder}/labels.parquet"))
    want = corpus_pipeline.mix_sources(docs, quality=quality).groupBy("doc_id", "source", "size").agg(F.sum("copies")).collect()
    got = Counter((r.doc_id, r.source, len(r.text.split())) for r in corpus_pipeline.mixed_to_weights(spark, docs, folder).collect())
    assert got == Counter({tuple(r[:3]): r[3] for r in want if r[3]})
