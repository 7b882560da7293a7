"""A training corpus from raw documents, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps;
the last one returns them as token ids with the text these decode to. Stages are
written as Parquet between each other, so a stage can be repeated on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm import bpe, language, mixing, near_duplicates, passages
from auditlens.llm.common import shared_folder
from auditlens.llm.jobs import vocabulary_definition


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter; fill in a missing language."""
    named = language.identify(docs, language.train(docs), keep_text=True).where(F.col("lang_pred") != language.UNKNOWN)
    return named.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    gone = near_duplicates.group_near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 13 words that an earlier document has; drop what is left without a word."""
    cut = passages.remove_repeated_passages(docs)
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.where((F.col("n_removed") == 0) | F.col("text").rlike(mixing.WORD)).withColumn("n_chars", length).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, cut or drop documents so that the sources reach their weights."""
    mixed = mixing.mix_sources(docs.withColumn("size", mixing.word_count(F.col("text"))))
    taken = mixing.take_words(mixed)
    return taken.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    return bpe.encode(docs, vocabulary_definition(), decoded="decoded")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
