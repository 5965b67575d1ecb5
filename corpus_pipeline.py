"""A training corpus from raw documents, in five stages.

Each stage takes all that its predecessor kept and returns documents with the columns of the
input; the last one returns them with their tokens. Stages are written as Parquet in between.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.llm.byte_bpe import encode_texts, read_ranks
from tremora.llm.languages import identify_languages, train_languages, with_letters
from tremora.llm.mixing import drawn_identity, label_quality, mix_sources
from tremora.llm.near_duplicates import near_duplicates
from tremora.llm.secrets import redact_secrets
from tremora.sources.tables import read_table
from tremora.workspace import stored


def _new(docs: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``docs`` does not have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose texts have letters; texts that are null or have no letter go.

    ``lang`` becomes the predicted language. The languages are learnt from the labelled documents;
    if there are none, ``lang`` stays as it is.
    """
    model = train_languages(docs)
    if not model[0]:
        return with_letters(docs)
    others = F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("document")
    found = identify_languages(docs.select("text", others), model).where(F.size("lang_shares") > 0)
    own = {"text": F.col("text"), "lang": F.col("lang_pred").alias("lang")}
    return found.select(*[own.get(c, F.col(f"document.`{c}`")) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; of rows with the same id and text, one stays."""
    kept, text = _new(docs, "kept"), _new(docs, "text_hash")
    ids = near_duplicates(docs.select("doc_id", "text")).where("kept").select(F.col("doc_id").alias(kept))
    once = docs.join(ids, F.col("doc_id").eqNullSafe(F.col(kept)), "left_semi").withColumn(text, F.xxhash64("text"))
    return once.dropDuplicates(["doc_id", text]).drop(text)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret in their texts masked."""
    clean = redact_secrets(docs, read_ranks(os.environ["TOKENIZER_DIR"]))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*_columns(docs))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: sources weigh 1, 2, 3 in turn, good labels come first.

    Rows alike in id, source and text are drawn one by one and returned as copies of one of them.
    """
    quality = label_quality(read_table(spark, sf_dir, "labels"))
    row, drawn, times, copy = (_new(docs, name) for name in ("row", "drawn", "times", "copy"))
    taken = mix_sources(docs, quality=quality).where("copies > 0").groupBy(F.col("text_hash").alias(drawn)).agg(
        F.sum("copies").cast("int").alias(times))
    once = docs.withColumn(row, drawn_identity()).dropDuplicates([row])
    copies = F.explode(F.sequence(F.lit(1), F.col(times))).alias(copy)
    return once.join(taken, F.col(row) == F.col(drawn)).select(*_columns(docs), copies).drop(copy)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with ``token_ids``."""
    return encode_texts(docs, read_ranks(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("language", in_known_language),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mix", mixed_to_weights),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
