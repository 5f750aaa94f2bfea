"""Statement files in the inbox: listing, validation and scanning.

The inbox is read with Spark's ``binaryFile`` source (``read_inbox``), which
yields one row per object with its path, size, landing time and bytes; the same
shape can come from any table of objects. Parsing stays in Spark expressions:

* the text is decoded after dropping one byte-order mark, and invalid UTF-8 is
  caught with ``is_valid_utf8`` instead of failing the job;
* records are cut with one regular expression that honours '"' quoting (a
  quoted cell may hold '|' and line ends, '""' is a quote), mirroring the
  state machine of a standard CSV reader;
* each record's cells bind to the file's own header by name, so files with
  reordered, padded, upper-case or extra columns line up.

A file is parsed inside one task, as the unit of work is the file; this caps a
single statement file at what one row can hold (about 2 GB).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.constants import REQUIRED_COLUMNS
from ledgerlake.functions.text import strip_white_space

ACCEPTED = "accepted"
UNREADABLE = "unreadable"
INVALID_UTF8 = "invalid_utf8"
EMPTY = "empty"
MISSING_COLUMNS = "missing_columns"

# One cell: quoted (with doubled quotes, optional closing quote, then literal
# text up to the next delimiter) or unquoted (quotes after the first character
# are literal), or empty. Possessive quantifiers keep matching linear.
_QUOTED = r'"(?:[^"]++|"")*+(?:"[^|\r\n]*+)?'
_UNQUOTED = r'[^"|\r\n][^|\r\n]*+'
CELL = f"(?:{_QUOTED}|{_UNQUOTED})?"
RECORD = f"{CELL}(?:\\|{CELL})*+"
# Each cell is matched with the delimiter before it (the record gets a leading
# '|'), so no match is empty and the scan never skips a delimiter.
_CELL_IN_RECORD = f"\\|({CELL})"
_UNQUOTE = r'^"((?:[^"]|"")*+)"?([^|\r\n]*)$'

# Lines end with LF or CRLF; any other CR is part of its cell. While a file is cut into
# records, a noncharacter (which no interchanged text may hold) stands in for it.
_LONE_CR, _CR_MARK = r"\r(?!\n)", "\ufdd1"

_BOM = bytes([0xEF, 0xBB, 0xBF])


def read_inbox(spark: SparkSession, inbox: str, suffix: str = "*.csv") -> DataFrame:
    """Objects under ``inbox`` at any depth as (path, size, modified_at, content)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", suffix)
        .load(inbox)
        .select(
            F.col("path"),
            F.col("length").alias("size"),
            F.col("modificationTime").alias("modified_at"),
            F.col("content"),
        )
    )


def list_statement_files(files: DataFrame) -> DataFrame:
    """Objects whose key ends in '.csv' (case-sensitive), with their size."""
    return files.filter(F.col("path").endswith(".csv")).select("path", "size")


def _decoded(content: Column) -> Column:
    """Bytes without a leading byte-order mark, reinterpreted as (unchecked) text."""
    no_bom = F.when(
        F.substring(content, 1, 3) == F.lit(_BOM), F.substring(content, 4, 2147483647)
    ).otherwise(content)
    return no_bom.cast("string")


def unquote_cell(cell: Column) -> Column:
    """Cell text as a CSV reader returns it: quotes removed, '""' to '"'."""
    inner = F.regexp_extract(cell, _UNQUOTE, 1)
    tail = F.regexp_extract(cell, _UNQUOTE, 2)
    return F.when(cell.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), tail)).otherwise(cell)


def split_cells(record: Column) -> Column:
    """Array of the unquoted cells of one record."""
    cells = F.regexp_extract_all(F.concat(F.lit("|"), record), F.lit(_CELL_IN_RECORD), 1)
    return F.transform(cells, lambda c: F.replace(unquote_cell(c), F.lit(_CR_MARK), F.lit("\r")))


def parse_files(files: DataFrame) -> DataFrame:
    """Listed statement files with verdict, missing columns, header and raw records.

    Verdicts and records both come from this one parse; callers that need both
    checkpoint or persist it so the text is decoded and cut once.
    """
    return _parsed(files.filter(F.col("path").endswith(".csv")))


def verdicts(parsed: DataFrame) -> DataFrame:
    """path, verdict, missing of parsed files."""
    return parsed.select("path", "verdict", "missing")


def _parsed(files: DataFrame) -> DataFrame:
    text = _decoded(F.col("content"))
    valid = F.is_valid_utf8(text)
    stripped = F.when(valid, F.regexp_replace(strip_white_space(text), _LONE_CR, _CR_MARK))
    records = F.filter(F.regexp_extract_all(stripped, F.lit(RECORD), 0), lambda r: r != "")
    header = F.transform(split_cells(F.get(records, 0)), lambda n: F.lower(strip_white_space(n)))
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = F.array_sort(F.array_except(required, F.coalesce(header, F.array().cast("array<string>"))))
    verdict = (
        F.when(F.col("content").isNull(), F.lit(UNREADABLE))
        .when(~valid, F.lit(INVALID_UTF8))
        .when(stripped == "", F.lit(EMPTY))
        .when(F.size(missing) > 0, F.lit(MISSING_COLUMNS))
        .otherwise(F.lit(ACCEPTED))
    )
    return files.select(
        "path",
        "modified_at",
        F.when(valid & (stripped != ""), records).alias("_records"),
        header.alias("_header"),
        verdict.alias("verdict"),
        F.when(verdict == MISSING_COLUMNS, missing).otherwise(F.array().cast("array<string>")).alias("missing"),
    )


def validate_statement_files(files: DataFrame) -> DataFrame:
    """One verdict per listed statement file: accepted, unreadable (no content), invalid_utf8,
    empty or missing_columns."""
    return _parsed(files.filter(F.col("path").endswith(".csv"))).select("path", "verdict", "missing")


def _bind(header: Column, cells: Column, name: str) -> Column:
    """Cell under the last header position named ``name`` (null when the record is short)."""
    from_end = F.array_position(F.reverse(header), F.lit(name))
    pos = F.size(header) - from_end  # zero-based index of the last occurrence
    return F.get(cells, pos.cast("int"))


def scan_statements(files: DataFrame, keep_modified_at: bool = False) -> DataFrame:
    """Data records of every accepted file, cells bound by the file's own header.

    line_no is 2 for the first record after the header and counts records
    (blank lines skipped). Cell text is kept exactly as written.
    """
    return records_of(parse_files(files), keep_modified_at)


def records_of(parsed: DataFrame, keep_modified_at: bool = False) -> DataFrame:
    """Data records of the accepted files of ``parse_files`` output."""
    parsed = parsed.filter(F.col("verdict") == ACCEPTED)
    exploded = parsed.select(
        "path",
        "modified_at",
        "_header",
        F.posexplode("_records").alias("_pos", "_record"),
    ).filter(F.col("_pos") >= 1)
    with_cells = exploded.select(
        "path",
        "modified_at",
        (F.col("_pos") + 1).cast("long").alias("line_no"),
        "_header",
        split_cells(F.col("_record")).alias("_cells"),
    )
    out = [F.col("path"), F.col("line_no")]
    out += [_bind(F.col("_header"), F.col("_cells"), c).alias(c) for c in REQUIRED_COLUMNS]
    if keep_modified_at:
        out.append(F.col("modified_at"))
    return with_cells.select(*out)


def union_statement_files(files: DataFrame) -> DataFrame:
    """All data records of all accepted files, whatever their header layout."""
    return scan_statements(files)


def as_statement_rows(scanned: DataFrame) -> DataFrame:
    """Scanned records in the shape of landed statement lines (arrived_at = landing time)."""
    return scanned.select(
        F.col("path").alias("source_path"),
        F.col("line_no").alias("row_no"),
        *REQUIRED_COLUMNS,
        F.col("modified_at").alias("arrived_at"),
    )
