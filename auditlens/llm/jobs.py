"""The text operators applied to the tables of one folder, one compact row per document.

Each function takes a session and the folder that holds ``documents.parquet``
and its companion tables, and covers every row and every whole text.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm import bpe, chats, divergence, fingerprints, language, mixing, model_scores as scores, near_duplicates as near, passages, quality_rules
from auditlens.llm import search, sharding, successors, token_counts as tokens


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_definition(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file from the folder that the environment variable TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    In the edited copy the last quarter of the text is replaced by as many first
    characters of the next document, in order of ``doc_id``; ``near_next``
    compares with that next document, which is usually about something else.
    """
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = fingerprints.build_lexicon(docs).scalar()
    lengths = docs.select("doc_id", F.length("text").cast("long").alias("n_chars"))
    links = successors.link_successors(docs.select("doc_id"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    # Each document lends its first characters to the one before it, so it must know how many that one replaces.
    lends = links.join(lengths, "doc_id").select(F.col("next_key").alias("doc_id"), F.col("doc_id").alias("lent_to"), quarter.alias("lent"))
    marked = fingerprints.add_fingerprint(docs.join(lends, "doc_id"), "text", lexicon, "numbers")
    heads = marked.select(
        F.col("lent_to").alias("doc_id"), F.expr("substring(text, 1, lent)").alias("head"), F.col("numbers").alias("next_numbers")
    )
    n_chars = F.length("text")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - F.floor(n_chars / 4).cast("int")), F.col("head"))
    both = marked.join(heads, "doc_id").select(
        "doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "numbers", "next_numbers"
    )
    return fingerprints.add_fingerprint(both, "edited", lexicon, "edited_numbers").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("numbers")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_numbers")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("numbers"), F.col("edited_numbers")).alias("near_edited"),
        fingerprints.likeness(F.col("numbers"), F.col("next_numbers")).alias("near_next"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture of all sources takes from every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(docs).select("doc_id", "source", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of documents whose row counts differ by one at most."""
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).cast("long").alias("text_crc32"),
    )
    return sharding.assign_shards(docs, "doc_id", 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    kept = quality_rules.apply_quality_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return kept.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    definition = vocabulary_definition()
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode(docs, definition, decoded="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 13 words that an earlier document has, as a digest."""
    cut = passages.remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    kept = mixing.words(F.col("text"))
    return cut.select(
        "doc_id",
        (F.size(kept) + F.col("n_removed")).cast("long").alias("n_words"),
        "n_removed",
        F.sha2(F.array_join(kept, " "), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85% at least."""
    return near.group_near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document reads like one of good, harmless quality than like any other."""
    wanted = _table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return scores.score_documents(_table(spark, folder, "documents"), wanted)


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """The turns of all conversations that are not the beginning of a longer one, ready for training."""
    return chats.render_conversations(_table(spark, folder, "conversations"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words mark each source."""
    return divergence.compare_sources(_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find where benchmarks leak from."""
    return search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of ``limit`` tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = tokens.count_tokens(docs, vocabulary_definition("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
