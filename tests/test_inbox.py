"""Statement files: verdicts and records agree with a standard CSV reader."""

import csv
import datetime as dt
import io

from ledgerlake.constants import REQUIRED_COLUMNS, WHITE_SPACE_CHARS
from ledgerlake.schemas import STATEMENT_FILE_SCHEMA
from ledgerlake.sources import inbox

HEADER = "|".join(REQUIRED_COLUMNS)
T0 = dt.datetime(2024, 5, 1)

# Statement files made up for the test, one per odd case.
FILES = {
    "inbox/a/plain.csv": (HEADER + "\n" + "".join(f"{n}.5|{n}-02-2023|Bus ticket {n}|||norte sul||EVA||\n" for n in range(1, 9))).encode(),
    "inbox/b/bom_crlf.csv": ("\ufeff" + HEADER + "\r\n7,25|01-02-2023|School|10/11||norte sul|voucher|||\r\n\r\n|||||||||\r\n").encode(),
    "inbox/c/reordered.csv": (
        " OWNER |bank|Amount|date|description|installments|category|doc_type|extraction_date|payment_date|extra\n"
        "ANA|verde|1,00|2024-01-01|\"pipe | inside \"\"quoted\"\"\"|1/1||bank statement|2024-01-02||surplus|more\n"
    ).encode(),
    "inbox/d/multiline.csv": (HEADER + "\n\n5|2024-01-01|\"two\nlines\"|1/1|||x|y|z|w\n|2024-01-02|starts empty|1/1|||x|y|z\n").encode(),
    "inbox/e/empty.csv": b"",
    "inbox/e/blank.csv": b"  \n \t ",
    "inbox/e/header_only.csv": (HEADER + "\n").encode(),
    "inbox/f/missing.csv": b"amount|date\n1|2024-01-01\n",
    "inbox/f/bad_utf8.csv": HEADER.encode() + b"\n1|2024-01-01|caf\xe9|1/1|||||x|y\n",
    "inbox/g/blank_before_header.csv": ("\n  \n" + HEADER + "\n7|d|e|1/1|c|b|t|o|x|p\n").encode(),
    "inbox/g/repeat_name.csv": ("amount|date|description|installments|category|bank|doc_type|owner|extraction_date|payment_date|amount\n"
                                 "1|2|3|4|5|6|7|8|9|10|11\n").encode(),
    "inbox/h/name with + and (1).csv": (HEADER + "\n1|2|3|4|5|6|7|8|9|10\n").encode(),
    "inbox/h/not_csv.CSV": (HEADER + "\n1|2|3|4|5|6|7|8|9|10\n").encode(),
}


def files_frame(spark):
    rows = [(p, len(b), T0, bytearray(b)) for p, b in FILES.items()]
    return spark.createDataFrame(rows, STATEMENT_FILE_SCHEMA)


def expected():
    verdicts, records = {}, set()
    for path, raw in FILES.items():
        if not path.endswith(".csv"):
            continue
        if raw.startswith(b"\xef\xbb\xbf"):
            raw = raw[3:]
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            verdicts[path] = ("invalid_utf8", [])
            continue
        text = text.strip(WHITE_SPACE_CHARS)
        if not text:
            verdicts[path] = ("empty", [])
            continue
        rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter="|") if r != []]
        header = [h.strip(WHITE_SPACE_CHARS).lower() for h in rows[0]]
        missing = sorted(set(REQUIRED_COLUMNS) - set(header))
        if missing:
            verdicts[path] = ("missing_columns", missing)
            continue
        verdicts[path] = ("accepted", [])
        pos = {h: i for i, h in enumerate(header)}
        for n, row in enumerate(rows[1:]):
            records.add((path, n + 2, *[row[pos[c]] if pos[c] < len(row) else None for c in REQUIRED_COLUMNS]))
    return verdicts, records


def test_listing_is_case_sensitive_and_any_depth(spark):
    listed = {r["path"] for r in inbox.list_statement_files(files_frame(spark)).collect()}
    assert "inbox/h/not_csv.CSV" not in listed
    assert "inbox/h/name with + and (1).csv" in listed
    assert "inbox/e/empty.csv" in listed


def test_verdicts_match_csv_reader(spark):
    want, _ = expected()
    got = {r["path"]: (r["verdict"], list(r["missing"])) for r in inbox.validate_statement_files(files_frame(spark)).collect()}
    assert got == want


def test_records_match_csv_reader(spark):
    _, want = expected()
    got = {tuple(r) for r in inbox.scan_statements(files_frame(spark)).collect()}
    assert got == want


def test_tables_scan_matches_csv_reader(spark, small_tables):
    from ledgerlake.sources import tables

    files = tables.statement_files(spark, small_tables)
    got = {tuple(r) for r in inbox.scan_statements(files).collect()}
    want = set()
    for r in files.collect():
        if not r["path"].endswith(".csv"):
            continue
        raw = bytes(r["content"])
        raw = raw[3:] if raw.startswith(b"\xef\xbb\xbf") else raw
        try:
            text = raw.decode("utf-8").strip(WHITE_SPACE_CHARS)
        except UnicodeDecodeError:
            continue
        rows = [x for x in csv.reader(io.StringIO(text, newline=""), delimiter="|") if x != []] if text else []
        if not rows:
            continue
        header = [h.strip(WHITE_SPACE_CHARS).lower() for h in rows[0]]
        if set(REQUIRED_COLUMNS) - set(header):
            continue
        pos = {h: i for i, h in enumerate(header)}
        for n, row in enumerate(rows[1:]):
            want.add((r["path"], n + 2, *[row[pos[c]] if pos[c] < len(row) else None for c in REQUIRED_COLUMNS]))
    assert got == want


def test_reading_a_real_inbox_folder(spark):
    import os

    from ledgerlake.session import new_work_dir

    root = new_work_dir(spark, "test-inbox").replace("file:", "")
    written = {}
    for path, raw in FILES.items():
        if not raw or path.rsplit("/", 1)[-1].startswith("_"):
            continue  # the file source lists neither empty nor hidden files
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(raw)
        written[path] = raw
    files = inbox.read_inbox(spark, root)
    got = {r["path"].split(root + "/", 1)[1]: (r["verdict"], list(r["missing"])) for r in inbox.validate_statement_files(files).collect()}
    want, records = expected()
    assert got == {p: v for p, v in want.items() if p in written}
    scanned = {(r[0].split(root + "/", 1)[1], *r[1:]) for r in inbox.scan_statements(files).collect()}
    assert scanned == {r for r in records if r[0] in written}


def test_a_lone_carriage_return_stays_in_its_cell(spark):
    content = (HEADER + '\r\n1|2|Cor\rner|4|5|6|7|8|9|"x\ry"\rz\n\r2|2|plain|4|5|6|7|8|9|10').encode()
    table = spark.createDataFrame([("inbox/cr.csv", len(content), T0, bytearray(content))], STATEMENT_FILE_SCHEMA)
    found = inbox.as_statement_rows(inbox.records_of(inbox.parse_files(table), keep_modified_at=True)).orderBy("row_no").collect()
    assert [(r["amount"], r["description"], r["payment_date"]) for r in found] == [("1", "Cor\rner", "x\ry\rz"), ("\r2", "plain", "10")]
