"""Explicit schemas and column orders of every table the jobs read or write."""

from pyspark.sql import types as T

from ledgerlake.constants import REQUIRED_COLUMNS

STRING = T.StringType()

RAW_CELL_COLUMNS = list(REQUIRED_COLUMNS)

# Landed statement lines: file, line number, the ten cells as written, landing time.
STATEMENT_ROW_COLUMNS = ["source_path", "row_no", *RAW_CELL_COLUMNS, "arrived_at"]

STATEMENT_ROW_SCHEMA = T.StructType(
    [T.StructField("source_path", STRING), T.StructField("row_no", T.LongType())]
    + [T.StructField(c, STRING) for c in RAW_CELL_COLUMNS]
    + [T.StructField("arrived_at", T.TimestampType())]
)

# Inbox objects as the binaryFile source lists them, renamed.
STATEMENT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", STRING),
        T.StructField("size", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# A cleaned statement line ready to enter the ledger.
NORMALIZED_COLUMNS = [
    "source_path",
    "row_no",
    "value",
    "date",
    "description",
    "installment",
    "bank",
    "doc_type",
    "owner",
    "extraction_date",
    "payment_date",
    "settlement_period",
    "category",
    "subcategory",
    "classification_review_status",
    "source_file",
]

# Columns of a ledger transaction.
LEDGER_COLUMNS = [
    "txn_id",
    "value",
    "date",
    "description",
    "installment",
    "bank",
    "doc_type",
    "owner",
    "extraction_date",
    "payment_date",
    "settlement_period",
    "category",
    "subcategory",
    "classification_review_status",
    "source_file",
    "ingested_at",
]

LEDGER_SCHEMA = T.StructType(
    [T.StructField("txn_id", STRING), T.StructField("value", T.DoubleType())]
    + [T.StructField(c, STRING) for c in LEDGER_COLUMNS[2:-1]]
    + [T.StructField("ingested_at", T.TimestampType())]
)

# Columns that make two transactions the same purchase.
DEDUP_KEY = ["value", "date", "description", "installment"]

RULE_COLUMNS = ["rule_id", "description", "manual_category", "manual_subcategory"]

RULE_SCHEMA = T.StructType([T.StructField(c, STRING) for c in RULE_COLUMNS])

RULE_REQUEST_COLUMNS = [
    "request_id",
    "requested_at",
    "action",
    "rule_id",
    "set_fields",
    "description",
    "manual_category",
    "manual_subcategory",
]

LEDGER_EDIT_COLUMNS = [
    "edit_id",
    "edited_at",
    "txn_id",
    "set_fields",
    "category",
    "subcategory",
    "classification_review_status",
    "description",
    "owner",
]

RUN_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("total_read", T.LongType()),
        T.StructField("total_inserted", T.LongType()),
        T.StructField("total_discarded", T.LongType()),
        T.StructField("total_reclassified", T.LongType()),
        T.StructField("status", STRING),
    ]
)
