"""Readers for the tables the jobs consume, from a folder of Parquet tables.

Each reader selects only the columns the jobs use, so column pruning reaches the
scan, and casts them to the documented types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import (
    LEDGER_COLUMNS,
    LEDGER_EDIT_COLUMNS,
    RAW_CELL_COLUMNS,
    RULE_COLUMNS,
    RULE_REQUEST_COLUMNS,
    STATEMENT_ROW_COLUMNS,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def statement_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed statement lines: source_path, row_no, ten raw cells, arrived_at."""
    df = read_table(spark, tables_dir, "statement_rows")
    cols = [F.col("source_path").cast("string"), F.col("row_no").cast("long")]
    cols += [F.col(c).cast("string") for c in RAW_CELL_COLUMNS]
    cols += [F.col("arrived_at").cast("timestamp")]
    return df.select(*cols).toDF(*STATEMENT_ROW_COLUMNS)


def statement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox objects: path, size, modified_at, content."""
    return read_table(spark, tables_dir, "statement_files").select(
        F.col("path").cast("string"),
        F.col("size").cast("long"),
        F.col("modified_at").cast("timestamp"),
        F.col("content").cast("binary"),
    )


def ledger_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction ledger."""
    df = read_table(spark, tables_dir, "ledger_entries")
    return df.select(
        *[
            F.col(c).cast("double") if c == "value" else F.col(c).cast("timestamp") if c == "ingested_at" else F.col(c).cast("string")
            for c in LEDGER_COLUMNS
        ]
    )


def category_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification rules."""
    return read_table(spark, tables_dir, "category_rules").select(*[F.col(c).cast("string") for c in RULE_COLUMNS])


def rule_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of add, update and delete requests to the rule table."""
    return read_table(spark, tables_dir, "rule_requests").select(*RULE_REQUEST_COLUMNS)


def ledger_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of manual edits to ledger rows."""
    return read_table(spark, tables_dir, "ledger_edits").select(*LEDGER_EDIT_COLUMNS)
