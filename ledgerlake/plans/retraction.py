"""Imports that can be taken back file by file."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import cleaning, dedup
from ledgerlake.operators.joins import join_small
from ledgerlake.operators.retraction import retracted_transactions
from ledgerlake.plans.ingest import transaction_id
from ledgerlake.schemas import LEDGER_COLUMNS, NORMALIZED_COLUMNS
from ledgerlake.session import new_work_dir
from ledgerlake.sources import tables
from ledgerlake.sources.ledger_store import LedgerStore

# Folder whose files the registered job retracts.
RETRACTED_FOLDER = "/late/"


class InsertedLines(LedgerStore):
    """The statement line behind every imported transaction; lines are only ever added.

    The ids of transactions that were taken back are kept beside them, and their lines no longer read.
    """

    columns = [*NORMALIZED_COLUMNS, "txn_id", "ingested_at"]

    def read(self) -> DataFrame:
        lines, path = super().read(), f"{self.root}/taken-back"
        if not self.files.exists(path):
            return lines
        return lines.join(self.spark.read.schema("txn_id string").parquet(path), "txn_id", "left_anti").select(*self.columns)

    def take_back(self, ids: DataFrame) -> None:
        ids.select("txn_id").write.mode("append").parquet(f"{self.root}/taken-back")


def _identified(lines: DataFrame) -> DataFrame:
    """New lines with their ``txn_id`` and the time of this run."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return lines.withColumns({"txn_id": transaction_id(uuid.uuid4().hex), "ingested_at": F.lit(now).cast("timestamp")})


def import_lines(store: LedgerStore, inserted: InsertedLines, lines: DataFrame) -> None:
    """Append the new transactions among cleaned lines, and note the line each came from."""
    part = inserted.append(_identified(dedup.new_transactions(lines, store.read())))
    store.append(store.spark.read.parquet(part).select(*LEDGER_COLUMNS))


def without_transactions(ledger: DataFrame, leaving: DataFrame) -> DataFrame:
    """``ledger`` without the transactions ``leaving`` (``txn_id``, ``source_file``).

    Only rows from the same files are compared by id; all others pass without a shuffle.
    """
    files = leaving.select("source_file").distinct()
    compared = join_small(ledger, files, "source_file", "left_semi").select(*ledger.columns)
    staying = join_small(compared, leaving.select("txn_id"), "txn_id", "left_anti").select(*ledger.columns)
    return join_small(ledger, files, "source_file", "left_anti").select(*ledger.columns).unionByName(staying)


def retract_files(store: LedgerStore, inserted: InsertedLines, lines: DataFrame, taken_back: Column, report_dir: str) -> DataFrame:
    """Take files out of the stored ledger; returns the transactions that left it.

    The ledger becomes what it would be had the files never been imported, as a new version.
    The record of inserted lines notes it, so retracting the same files again changes nothing.
    """
    spark = store.spark
    retracted_transactions(inserted.read(), lines, taken_back).write.parquet(f"{report_dir}/retracted")
    retracted = spark.read.parquet(f"{report_dir}/retracted")
    _identified(retracted.where("new_line IS NOT NULL").select("new_line.*")).write.parquet(f"{report_dir}/replacements")
    heirs = spark.read.parquet(f"{report_dir}/replacements")
    staying = without_transactions(store.read(), retracted)
    store.replace(staying.unionByName(heirs.select(*store.columns)))
    inserted.append(heirs)
    inserted.take_back(retracted)
    return retracted.drop("txn_id", "source_file", "new_line")


def retract_statement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import all landed lines, then take the files of one folder back out of the ledger."""
    root = new_work_dir(spark, "ledger-retracted")
    lines = cleaning.normalize_statements(tables.statement_rows(spark, tables_dir))
    store = LedgerStore(spark, f"{root}/ledger", tables.table_path(tables_dir, "ledger_entries"))
    inserted = InsertedLines(spark, f"{root}/inserted")
    import_lines(store, inserted, lines)
    return retract_files(store, inserted, lines, F.col("source_path").contains(RETRACTED_FOLDER), f"{root}/report")
