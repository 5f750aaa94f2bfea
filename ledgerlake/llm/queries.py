"""Each operator applied to the corpus tables: ``query(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import compression, jaccard, lattice, licenses, mixing, packing, pii, quality, resampling, sharding, token_counts, vectors
from ledgerlake.sources.tables import read_table


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents survive line-first cleaning, with the counts behind the verdict."""
    judged = quality.clean_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.selectExpr(
        "doc_id",
        "quality.n_words",
        "quality.word_chars",
        "quality.n_symbols",
        "quality.n_dup_lines",
        "quality.n_repeat_words",
        "quality.too_short_or_repetitive AS base_failed",
        "quality.kept",
        "quality.n_failed_lines",
    )


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind the pseudonyms: the setting ``spark.ledgerlake.pseudonymSecret``.

    Spark masks settings of this name in its logs. Without it every run draws a new key, so pseudonyms link documents within one run only.
    """
    return spark.conf.get("spark.ledgerlake.pseudonymSecret", None) or secrets.token_hex(32)


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms of the same format."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pii.pseudonymize(docs, pseudonym_key(spark))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences each document names or carries a notice of, and where."""
    found = licenses.find_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.selectExpr(
        "doc_id",
        "license.n_words",
        "license.n_phrases AS n_base",
        "license.first_word",
        "license.last_word",
        "license.phrase_labels AS base_labels",
        "license.labels",
        "license.score",
    )


SHARDS = 24


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard once one more is added.

    ``size`` is the text's UTF-8 bytes plus 8; a null text counts as an empty one.
    """
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def held_out(key: Column, parts: int, part: int) -> Column:
    """True for the documents that a model must not learn from."""
    return F.coalesce(F.crc32(key.cast("string")) % parts == part, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good text; a fifth of the ids is never learned from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    own = held_out(F.col("doc_id"), 5, 0)
    model = compression.fit(docs.where(~own), labels.where(~own))
    return compression.score(docs, model, ["doc_id"]).select(
        "doc_id", own.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of a document lies in the training sequences of 2048 tokens, with a checksum of its ids."""
    docs = read_table(spark, tables_dir, "documents")
    packed = packing.pack(packing.cut_into_pieces(docs, tokenizer_file("byte_bpe_50k.json")))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return jaccard.near_duplicates(read_table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings that share a label."""
    return vectors.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a training run reads, how often and in which order."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "mix_tokens", "mix_epoch", "mix_position")


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a subword model; a seventh of the ids is never learned from."""
    own = held_out(F.col("doc_id"), 7, 2)
    scored = lattice.score_texts(read_table(spark, tables_dir, "documents"), ~own, tokenizer_file("piece_bpe_32k.model"))
    return scored.select("doc_id", own.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens every document has, and which do not fit a window of 512."""
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts, in the order of the draw."""
    drawn = resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
