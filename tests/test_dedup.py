"""Duplicate keys within a batch and against the ledger."""

from ledgerlake.operators import dedup
from ledgerlake.schemas import LEDGER_SCHEMA

NORM = (
    "source_path string, row_no bigint, value double, date string, description string, installment string, bank string, "
    "doc_type string, owner string, extraction_date string, payment_date string, settlement_period string, category string, "
    "subcategory string, classification_review_status string, source_file string"
)


def batch(spark, rows):
    full = [(p, n, v, d, s, "1/1", bank, "conta corrente", "Ana", "", None, "01-2024", "", None, "pending", p) for p, n, v, d, s, bank in rows]
    return spark.createDataFrame(full, NORM)


# Files, amounts and merchants below are made up for the test.
ROWS = [
    ("b.csv", 3, 5.0, "2024-01-01", "Shop", "Verde"),
    ("a.csv", 9, 5.0, "2024-01-01", "Shop", "Azul"),  # same purchase, other bank: duplicate
    ("a.csv", 2, -0.0, "2024-01-02", "Zero", "Azul"),
    ("a.csv", 4, 0.0, "2024-01-02", "Zero", "Azul"),  # 0.0 equals -0.0
    ("a.csv", 5, 7.0, "01-01-2024", "Shop", "Azul"),  # other date spelling: another key
    ("c.csv", 1, 8.0, "2024-01-03", "Twice", "Azul"),
    ("c.csv", 1, 8.0, "2024-01-03", "Twice", "Azul"),  # the same line landed twice
    ("d.csv", 1, 9.0, "2024-01-04", "Known", "Azul"),
]


def ledger(spark):
    return spark.createDataFrame(
        [("L1", 9.0, "2024-01-04", "Known", "1/1", "B", "conta corrente", "Ana", "", None, None, None, None, "reviewed", None, None)],
        LEDGER_SCHEMA,
    )


def test_within_batch_keeps_first_by_file_then_line(spark):
    got = sorted((r["source_path"], r["row_no"]) for r in dedup.dedup_within_batch(batch(spark, ROWS)).collect())
    assert got == [("a.csv", 2), ("a.csv", 5), ("a.csv", 9), ("c.csv", 1), ("d.csv", 1)]


def test_against_ledger_keeps_repeats(spark):
    got = dedup.dedup_against_ledger(batch(spark, ROWS), ledger(spark))
    assert got.count() == len(ROWS) - 1


def test_discarded_law_and_reasons(spark):
    b = batch(spark, ROWS)
    kept = dedup.new_transactions(b, ledger(spark)).count()
    disc = dedup.discarded_duplicates(b, ledger(spark)).collect()
    assert kept + len(disc) == len(ROWS)
    by_row = sorted((r["source_path"], r["row_no"], r["reason"], r["kept_source_path"], r["kept_row_no"]) for r in disc)
    assert by_row == [
        ("a.csv", 4, "batch", "a.csv", 2),
        ("b.csv", 3, "batch", "a.csv", 9),
        ("c.csv", 1, "batch", "c.csv", 1),
        ("d.csv", 1, "ledger", None, None),
    ]


def test_result_does_not_depend_on_partitioning(spark):
    b = batch(spark, ROWS)
    one = sorted(map(tuple, dedup.new_transactions(b.repartition(1), ledger(spark)).collect()), key=str)
    many = sorted(map(tuple, dedup.new_transactions(b.repartition(7), ledger(spark)).collect()), key=str)
    assert one == many


def test_broadcast_keys_plan_gives_the_same_rows(spark, small_tables):
    from ledgerlake.operators import cleaning
    from ledgerlake.sources import tables

    led = tables.ledger_entries(spark, small_tables)
    few = cleaning.normalize_statements(tables.statement_rows(spark, small_tables)).limit(300)
    plain = dedup.dedup_against_ledger(few, led, max_broadcast_keys=0)
    keys = dedup.seen_keys(few.select(*dedup.key_columns()).distinct(), led, max_broadcast_keys=10_000)
    reduced = few.withColumn(dedup.KEY_VALUE, few["value"] + 0.0).join(keys, dedup.KEY_NAMES, "left_anti").select(*few.columns)
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, reduced.collect()), key=str)


def test_narrowed_and_plain_plans_agree(spark, small_tables, monkeypatch):
    from ledgerlake.operators import cleaning, joins
    from ledgerlake.sources import tables

    led = tables.ledger_entries(spark, small_tables)
    few = cleaning.normalize_statements(tables.statement_rows(spark, small_tables)).orderBy("source_path", "row_no").limit(400)

    def run():
        kept = dedup.dedup_against_ledger(few, led)
        return (
            sorted(map(tuple, dedup.date_format_duplicates(kept, led).collect()), key=str),
            sorted(map(tuple, dedup.discarded_duplicates(few, led).collect()), key=str),
        )

    narrowed = run()
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert run() == narrowed
