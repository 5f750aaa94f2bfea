"""Jobs over landed statement lines: cleaning, rejects, duplicates and run counters.

Every job takes the session and the folder holding the tables and returns a
DataFrame; the few that write (staging, ledger appends) write under the shared
checkpoint folder of the session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.constants import REVIEWED
from ledgerlake.operators import classify, cleaning, dedup
from ledgerlake.operators import ledger as ledger_ops
from ledgerlake.plans.ingest import stage_batch as write_staging
from ledgerlake.plans.ingest import to_ledger_rows
from ledgerlake.schemas import RUN_SUMMARY_SCHEMA
from ledgerlake.session import checkpointed, new_work_dir
from ledgerlake.sources import tables
from ledgerlake.sources.ledger_store import HadoopFiles, LedgerStore


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.statement_rows(spark, tables_dir)


def _normalized(spark: SparkSession, tables_dir: str, keep=None) -> DataFrame:
    return cleaning.normalize_statements(_rows(spark, tables_dir), keep=keep)


def trim_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw cell stripped of Unicode white space; absent cells become ''."""
    return cleaning.trim_fields(_rows(spark, tables_dir))


def fold_homoglyphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions with Greek and Cyrillic look-alike letters folded to Latin."""
    return cleaning.fold_descriptions(_rows(spark, tables_dir))


def parse_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw amount text and its signed value (null when not a number)."""
    return cleaning.parse_amounts(_rows(spark, tables_dir))


def titlecase_banks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank names in Python-style title case."""
    return cleaning.titlecase_banks(_rows(spark, tables_dir))


def map_doc_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement types mapped to the ledger's names."""
    return cleaning.map_doc_types(_rows(spark, tables_dir))


def extract_owner_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner cells reduced to the first word, title-cased."""
    return cleaning.extract_owner_names(_rows(spark, tables_dir))


def reformat_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extraction and payment dates rewritten day-first; blank payment dates null."""
    return cleaning.reformat_dates(_rows(spark, tables_dir))


def settlement_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month in which each line settles."""
    return cleaning.settlement_periods(_rows(spark, tables_dir))


def tag_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with the base name of its source file."""
    return cleaning.tag_lineage(_rows(spark, tables_dir))


def drop_reconciliation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line except reconciliation lines."""
    return cleaning.drop_reconciliation_rows(_rows(spark, tables_dir))


def reject_malformed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot become transactions, with the reason."""
    return cleaning.reject_malformed_rows(_rows(spark, tables_dir))


def rejected_rows_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines counted per file and reason."""
    return cleaning.rejected_rows_by_reason(cleaning.reject_malformed_rows(_rows(spark, tables_dir)))


def normalize_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines as ledger transactions (reconciliation lines and rejects removed).

    The rejected lines are kept apart, with their reason, in a folder of their own.
    """
    rows = _rows(spark, tables_dir)
    cleaning.reject_malformed_rows(rows).write.parquet(new_work_dir(spark, "rejected-lines"))
    return cleaning.normalize_statements(rows)


def date_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines per purchase-date shape, with the count lacking a settlement month."""
    return cleaning.date_format_profile(_normalized(spark, tables_dir))


def late_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed three or more months after the latest month they settle."""
    return ledger_ops.late_files_report(_normalized(spark, tables_dir, keep=["arrived_at"]))


def stage_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned batch staged with one run timestamp, read back; staging is then removed.

    The read-back rows are checkpointed to the shared folder before the staging
    folder is removed, so the result outlives the staging area.
    """
    run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    root = new_work_dir(spark, "staging")
    files = HadoopFiles(spark)
    try:
        staged = write_staging(_normalized(spark, tables_dir), f"{root}/batch", run_time)
        return checkpointed(staged)
    finally:
        files.remove_tree(root)


def dedup_within_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First row (file, then line order) of each duplicate key in the batch."""
    return dedup.dedup_within_batch(_normalized(spark, tables_dir))


def dedup_against_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch rows whose duplicate key the ledger does not hold (repeats kept)."""
    return dedup.dedup_against_ledger(_normalized(spark, tables_dir), tables.ledger_entries(spark, tables_dir))


def discarded_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch row an import discards, why, and which row it duplicates."""
    return dedup.discarded_duplicates(_normalized(spark, tables_dir), tables.ledger_entries(spark, tables_dir))


def ledger_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate keys stored more than once in the ledger."""
    return dedup.ledger_key_collisions(tables.ledger_entries(spark, tables_dir))


def date_format_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New rows that match a ledger row except for how the purchase date is written."""
    ledger = tables.ledger_entries(spark, tables_dir)
    kept = dedup.dedup_against_ledger(_normalized(spark, tables_dir), ledger)
    return dedup.date_format_duplicates(kept, ledger)


def new_classified_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New rows of the batch with the labels and settlement month the rules give them."""
    ledger = tables.ledger_entries(spark, tables_dir)
    matcher = classify.RuleMatcher(tables.category_rules(spark, tables_dir))
    new = dedup.new_transactions(_normalized(spark, tables_dir), ledger)
    labelled = classify.apply_winner(matcher.with_winner(new), None)
    return labelled.select(
        "source_path",
        "row_no",
        "value",
        "date",
        "description",
        "installment",
        "settlement_period",
        "category",
        "subcategory",
        F.col("_rule.rule_id").alias("rule_id"),
        F.lit(REVIEWED).alias("classification_review_status"),
    )


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters of one import of the landed lines: read, inserted, discarded, reclassified.

    One aggregation over tagged rows gives all counters in a single row.
    """
    ledger = tables.ledger_entries(spark, tables_dir)
    matcher = classify.RuleMatcher(tables.category_rules(spark, tables_dir))
    normalized = _normalized(spark, tables_dir)
    read = normalized.select(F.lit("read").alias("_kind"), F.lit(None).cast("string").alias("description"))
    new = dedup.new_transactions(normalized, ledger).select(F.lit("new").alias("_kind"), "description")
    pending = classify.pending_transactions(ledger).select(F.lit("pending").alias("_kind"), "description")
    tagged = matcher.with_winner(read.unionByName(new).unionByName(pending), when=F.col("_kind") != "read")
    counts = tagged.agg(
        F.count_if(F.col("_kind") == "read").alias("total_read"),
        F.count_if(F.col("_kind") == "new").alias("total_inserted"),
        F.count_if((F.col("_kind") != "read") & F.col("_rule").isNotNull()).alias("_matched"),
    )
    any_read = F.col("total_read") > 0
    return counts.select(
        "total_read",
        "total_inserted",
        (F.col("total_read") - F.col("total_inserted")).alias("total_discarded"),
        F.when(any_read, F.col("_matched")).otherwise(F.lit(0)).cast("long").alias("total_reclassified"),
        F.lit("success").alias("status"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in RUN_SUMMARY_SCHEMA.fields])


def append_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after appending the batch's new rows under fresh ids and one run time."""
    run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    store = LedgerStore(spark, new_work_dir(spark, "ledger"), tables.table_path(tables_dir, "ledger_entries"))
    new = dedup.new_transactions(_normalized(spark, tables_dir), store.read())
    store.append(to_ledger_rows(new, run_time))
    return store.read()
