"""Cleaning of landed statement lines into ledger transactions.

Every step is a projection or filter over built-in expressions, so a whole batch
is cleaned in one narrow, code-generated stage with no shuffle. The order of the
checks follows the transaction model: a short line is rejected first; then
reconciliation lines are dropped (never rejected, whatever their amount); then
lines whose amount is not a number are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.constants import (
    CURRENCY_SIGN,
    DOC_TYPE_NAMES,
    PENDING,
    RECONCILIATION_MARKER,
)
from ledgerlake.functions.amounts import parse_amount
from ledgerlake.functions.dates import settlement_period, year_first_to_day_first
from ledgerlake.functions.text import (
    file_base_name,
    first_word,
    fold_homoglyphs,
    title_case,
    trim_cell,
)
from ledgerlake.schemas import RAW_CELL_COLUMNS

# Outcomes of a landed line.
ACCEPTED = "accepted"
RECONCILIATION = "reconciliation"
SHORT_ROW = "short_row"
BAD_AMOUNT = "bad_amount"


def map_doc_type(trimmed: Column, names: dict[str, str] = DOC_TYPE_NAMES) -> Column:
    """Bank export type to ledger name, ignoring case; other values kept as written."""
    out = None
    low = F.lower(trimmed)
    for raw, name in names.items():
        out = F.when(low == raw, F.lit(name)) if out is None else out.when(low == raw, F.lit(name))
    return out.otherwise(trimmed)


def owner_name(trimmed: Column) -> Column:
    """First word of the owner cell, title-cased."""
    return title_case(first_word(trimmed))


def day_first_date(trimmed: Column) -> Column:
    """Extraction or payment date rewritten from year-first to day-first."""
    return year_first_to_day_first(trimmed)


def is_reconciliation(description: Column, marker: str = RECONCILIATION_MARKER) -> Column:
    """True when the folded, upper-cased description holds the marker; null never matches."""
    found = F.upper(fold_homoglyphs(trim_cell(description))).contains(marker)
    # Folding and upper-casing never make an underscore, so most texts are ruled out by its absence.
    if "_" in marker:
        found = description.contains("_") & found
    return F.coalesce(description.isNotNull() & found, F.lit(False))


def is_short(rows: DataFrame) -> Column:
    """A line that lacks any of the ten cells."""
    out = F.lit(False)
    for c in RAW_CELL_COLUMNS:
        out = out | F.col(c).isNull()
    return out


def line_outcome(rows: DataFrame, currency_sign: str = CURRENCY_SIGN, marker: str = RECONCILIATION_MARKER) -> Column:
    """'short_row', 'reconciliation', 'bad_amount' or 'accepted', checked in that order."""
    return (
        F.when(is_short(rows), F.lit(SHORT_ROW))
        .when(is_reconciliation(F.col("description"), marker), F.lit(RECONCILIATION))
        .when(parse_amount(F.col("amount"), currency_sign).isNull(), F.lit(BAD_AMOUNT))
        .otherwise(F.lit(ACCEPTED))
    )


def trim_fields(rows: DataFrame) -> DataFrame:
    """source_path, row_no and the ten cells stripped of Unicode white space ('' for absent)."""
    return rows.select("source_path", "row_no", *[trim_cell(F.col(c)).alias(c) for c in RAW_CELL_COLUMNS])


def tag_lineage(rows: DataFrame) -> DataFrame:
    """source_path, row_no and the base name of the source file."""
    return rows.select("source_path", "row_no", file_base_name(F.col("source_path")).alias("source_file"))


def normalized_projection(currency_sign: str = CURRENCY_SIGN) -> list[Column]:
    """The cleaned columns of a statement line, in ledger order."""
    t = {c: trim_cell(F.col(c)) for c in RAW_CELL_COLUMNS}
    doc_type = map_doc_type(t["doc_type"])
    payment = day_first_date(t["payment_date"])
    return [
        F.col("source_path"),
        F.col("row_no"),
        parse_amount(F.col("amount"), currency_sign).alias("value"),
        t["date"].alias("date"),
        fold_homoglyphs(t["description"]).alias("description"),
        t["installments"].alias("installment"),
        title_case(t["bank"]).alias("bank"),
        doc_type.alias("doc_type"),
        owner_name(t["owner"]).alias("owner"),
        day_first_date(t["extraction_date"]).alias("extraction_date"),
        F.when(t["payment_date"] != "", payment).alias("payment_date"),
        settlement_period(t["date"], t["installments"], doc_type).alias("settlement_period"),
        t["category"].alias("category"),
        F.lit(None).cast("string").alias("subcategory"),
        F.lit(PENDING).alias("classification_review_status"),
        file_base_name(F.col("source_path")).alias("source_file"),
    ]


def with_outcome(rows: DataFrame, currency_sign: str = CURRENCY_SIGN) -> DataFrame:
    return rows.withColumn("_outcome", line_outcome(rows, currency_sign))


def normalize_statements(rows: DataFrame, currency_sign: str = CURRENCY_SIGN, keep: list[str] | None = None) -> DataFrame:
    """Accepted lines projected to ledger transactions (repeats kept).

    ``keep`` names extra input columns (such as ``arrived_at``) to carry along.
    """
    extra = [F.col(c) for c in (keep or [])]
    return (
        with_outcome(rows, currency_sign)
        .filter(F.col("_outcome") == ACCEPTED)
        .select(*normalized_projection(currency_sign), *extra)
    )


def drop_reconciliation_rows(rows: DataFrame, marker: str = RECONCILIATION_MARKER) -> DataFrame:
    """Every line except reconciliation lines, all columns unchanged."""
    return rows.filter(~is_reconciliation(F.col("description"), marker))


def reject_malformed_rows(rows: DataFrame, currency_sign: str = CURRENCY_SIGN) -> DataFrame:
    """Lines that cannot become transactions: source_path, row_no, raw amount, reason."""
    return (
        with_outcome(rows, currency_sign)
        .filter(F.col("_outcome").isin(SHORT_ROW, BAD_AMOUNT))
        .select("source_path", "row_no", "amount", F.col("_outcome").alias("reason"))
    )


def rejected_rows_by_reason(rejects: DataFrame) -> DataFrame:
    """Rejected lines per file and reason, with the sorted distinct line numbers."""
    return rejects.groupBy("source_path", "reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("row_no")).alias("lines"),
    )


def parse_amounts(rows: DataFrame, currency_sign: str = CURRENCY_SIGN) -> DataFrame:
    return rows.select("source_path", "row_no", "amount", parse_amount(F.col("amount"), currency_sign).alias("value"))


def fold_descriptions(rows: DataFrame) -> DataFrame:
    return rows.select("source_path", "row_no", fold_homoglyphs(trim_cell(F.col("description"))).alias("description"))


def titlecase_banks(rows: DataFrame) -> DataFrame:
    return rows.select("source_path", "row_no", title_case(trim_cell(F.col("bank"))).alias("bank"))


def map_doc_types(rows: DataFrame) -> DataFrame:
    return rows.select("source_path", "row_no", map_doc_type(trim_cell(F.col("doc_type"))).alias("doc_type"))


def extract_owner_names(rows: DataFrame) -> DataFrame:
    return rows.select("source_path", "row_no", owner_name(trim_cell(F.col("owner"))).alias("owner"))


def reformat_dates(rows: DataFrame) -> DataFrame:
    payment = day_first_date(trim_cell(F.col("payment_date")))
    return rows.select(
        "source_path",
        "row_no",
        day_first_date(trim_cell(F.col("extraction_date"))).alias("extraction_date"),
        F.when(payment != "", payment).alias("payment_date"),
    )


def settlement_periods(rows: DataFrame) -> DataFrame:
    return rows.select(
        "source_path",
        "row_no",
        settlement_period(
            trim_cell(F.col("date")),
            trim_cell(F.col("installments")),
            map_doc_type(trim_cell(F.col("doc_type"))),
        ).alias("settlement_period"),
    )


def date_shape(date_text: Column) -> Column:
    """Shape of a purchase-date text: blank, ymd, dmy, other_dash or other."""
    dashes = F.length(date_text) - F.length(F.replace(date_text, F.lit("-"), F.lit("")))
    return (
        F.when(date_text == "", F.lit("blank"))
        .when(date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.lit("ymd"))
        .when(date_text.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"), F.lit("dmy"))
        .when(dashes == 2, F.lit("other_dash"))
        .otherwise(F.lit("other"))
    )


def date_format_profile(normalized: DataFrame) -> DataFrame:
    """Cleaned lines per purchase-date shape, and how many of them get no settlement month."""
    return (
        normalized.select(date_shape(F.col("date")).alias("shape"), F.col("settlement_period"))
        .groupBy("shape")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("settlement_period").isNull()).alias("no_period"),
        )
    )


