"""From raw documents to packed training sequences, one operator after the other.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with the
columns it was given; the source mix adds the order of training, and the last returns the
packed pieces with their token ids. ``run`` writes every stage's result
as Parquet in the shared work folder and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import jaccard, mixing, packing, pii, quality
from ledgerlake.llm.queries import pseudonym_key, tokenizer_file
from ledgerlake.llm.storage import stored
from ledgerlake.sources.tables import read_table


def with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """``docs`` with a new text and the length that goes with it."""
    return docs.withColumn("text", F.expr(text)).withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove bad lines and the documents that line-first cleaning rejects."""
    return with_text(quality.clean_lines(docs).where("quality.kept"), "quality.clean_text", docs.columns)


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return jaccard.drop_near_duplicates(docs)


def protect(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return with_text(pii.pseudonymize(docs, pseudonym_key(spark)), "text", docs.columns)


def balance(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources, so that the largest source dominates less."""
    return mixing.mix(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut and pack the documents into training sequences, which follow the order of the mix."""
    ordered = docs.repartitionByRange("mix_position").sortWithinPartitions("mix_position")
    return packing.cut_and_pack_in_order(ordered, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", clean),
    ("near duplicates", deduplicate),
    ("personal data", protect),
    ("source mix", balance),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
