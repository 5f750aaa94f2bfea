"""Jobs over the statement inbox: listing, validation, scanning and whole imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import cleaning, dedup
from ledgerlake.plans.ingest import RunStopped, ingest_statements as run_ingest
from ledgerlake.session import checkpointed, new_work_dir
from ledgerlake.sources import inbox, tables
from ledgerlake.sources.ledger_store import LedgerStore


def _files(spark, tables_dir):
    return tables.statement_files(spark, tables_dir)


def list_statement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inbox.list_statement_files(_files(spark, tables_dir))


def validate_statement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inbox.validate_statement_files(_files(spark, tables_dir))


def scan_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inbox.scan_statements(_files(spark, tables_dir))


def union_statement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inbox.union_statement_files(_files(spark, tables_dir))


def file_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per statement object: verdict and what an import made of its lines."""
    files = _files(spark, tables_dir)
    # One parse of the inbox, checkpointed to the shared folder, feeds verdicts,
    # line outcomes and the duplicate check.
    parsed = checkpointed(inbox.parse_files(files))
    rows = inbox.as_statement_rows(inbox.records_of(parsed, keep_modified_at=True))
    per_line = cleaning.with_outcome(rows).groupBy("source_path").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("_outcome") == cleaning.RECONCILIATION).alias("reconciliation"),
        F.count_if(F.col("_outcome").isin(cleaning.SHORT_ROW, cleaning.BAD_AMOUNT)).alias("rejected"),
        F.count_if(F.col("_outcome") == cleaning.ACCEPTED).alias("accepted"),
    )
    new = dedup.new_transactions(cleaning.normalize_statements(rows), tables.ledger_entries(spark, tables_dir))
    inserted = new.groupBy("source_path").agg(F.count(F.lit(1)).alias("inserted"))
    counts = ["data_lines", "reconciliation", "rejected", "accepted", "inserted"]
    report = (
        inbox.verdicts(parsed)
        .join(per_line.withColumnRenamed("source_path", "path"), "path", "left")
        .join(inserted.withColumnRenamed("source_path", "path"), "path", "left")
    )
    report = report.select("path", "verdict", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    return report.withColumn("discarded", F.col("accepted") - F.col("inserted"))


def _store(spark, tables_dir, purpose):
    return LedgerStore(spark, new_work_dir(spark, purpose), tables.table_path(tables_dir, "ledger_entries"))


def ingest_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole import of the inbox into a copy-on-write ledger; returns the run summary."""
    store = _store(spark, tables_dir, "ingest")
    return run_ingest(
        spark,
        _files(spark, tables_dir),
        store,
        tables.category_rules(spark, tables_dir),
        report_dir=f"{store.root}/reports",
    )


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str, stop_at: str = "after_append") -> DataFrame:
    """An import stopped at ``stop_at`` and started again; returns the final ledger."""
    store = _store(spark, tables_dir, "ingest-resumed")
    files, rules = _files(spark, tables_dir), tables.category_rules(spark, tables_dir)
    try:
        run_ingest(spark, files, store, rules, stop_at=stop_at)
    except RunStopped:
        pass
    run_ingest(spark, files, store, rules)
    return store.read()
