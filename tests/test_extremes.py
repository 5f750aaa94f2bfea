"""Very old, very large and repeated input: nothing is lost, counted twice or cut off.

All rows are made up for the tests.
"""

import datetime as dt
import os

import pytest

from ledgerlake.operators import classify, dedup, insights, ledger, rules
from ledgerlake.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA, NORMALIZED_COLUMNS, RULE_REQUEST_COLUMNS, RULE_SCHEMA, STATEMENT_ROW_SCHEMA
from ledgerlake.session import new_work_dir
from ledgerlake.streaming import statement_stream


def ledger_rows(spark, *rows):
    base = dict.fromkeys(LEDGER_COLUMNS) | {"value": -1.0, "date": "2023-02-01", "description": "x", "installment": "", "owner": "Eva"}
    return spark.createDataFrame([tuple((base | r)[c] for c in LEDGER_COLUMNS) for r in rows], LEDGER_SCHEMA)


def test_an_amount_too_large_to_add_stops_the_job(spark):
    table = ledger_rows(spark, {"value": 1e37}, {"value": 1.0})
    with pytest.raises(Exception, match="too large to add up"):
        ledger.category_spend_by_period(table).collect()


def test_a_long_schedule_is_whole_and_one_beyond_the_integer_range_is_not_dropped(spark):
    card = {"doc_type": "cartão de crédito", "txn_id": "t"}
    short = ledger.installment_schedule(ledger_rows(spark, card | {"installment": "999/2001"})).collect()
    assert [r["installment_no"] for r in short] == list(range(999, 2002))
    with pytest.raises(Exception, match="(?i)overflow|cast"):
        ledger.installment_schedule(ledger_rows(spark, card | {"installment": "1/99999999999"})).collect()


def test_a_purchase_in_a_far_year_does_not_stop_the_late_files_report(spark):
    columns = "source_path string, arrived_at timestamp, settlement_period string"
    rows = [("far.csv", dt.datetime(2024, 5, 1), "01-9999999999"), ("late.csv", dt.datetime(2024, 5, 1), "01-2024")]
    found = ledger.late_files_report(spark.createDataFrame(rows, columns)).collect()
    assert [(r["source_path"], r["latest_period"], r["lag_months"]) for r in found] == [("late.csv", "01-2024", 4)]


def test_a_rule_request_before_1970_is_applied(spark):
    table = spark.createDataFrame([("r1", "bus", "Travel", None)], RULE_SCHEMA)
    values = {"request_id": 1, "requested_at": dt.datetime(1965, 1, 1), "action": "update", "rule_id": "r1",
              "set_fields": ["manual_category"], "description": None, "manual_category": "Commute", "manual_subcategory": None}
    schema = ("request_id long, requested_at timestamp, action string, rule_id string, set_fields array<string>, "
              "description string, manual_category string, manual_subcategory string")
    request = spark.createDataFrame([values], schema).select(*RULE_REQUEST_COLUMNS)
    assert rules.apply_rule_requests(table, request).first()["manual_category"] == "Commute"


def test_copies_of_a_line_are_discarded_one_by_one(spark):
    columns = "value double, date string, description string, installment string, source_path string, row_no long"
    batch = [(1.0, "d", "a", "", "f1", 2)] * 3 + [(1.0, "d", "a", "", "f2", 9)] + [(2.0, "d", "b", "", "f1", 3)] * 2
    known = spark.createDataFrame([(2.0, "d", "b", "")], "value double, date string, description string, installment string")
    found = dedup.discarded_duplicates(spark.createDataFrame(batch, columns), known)
    expected = [("f1", 2, "batch", "f1", 2)] * 2 + [("f2", 9, "batch", "f1", 2)] + [("f1", 3, "ledger", None, None)] * 2
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_a_suggested_rule_matches_the_accented_text(spark):
    table = ledger_rows(spark, *[{"description": f"PADARIA GAÇO {n}", "category": "Food", "subcategory": "Bakery", "classification_review_status": "reviewed"} for n in range(5)])
    found = insights.suggest_rules(table, classify.RuleMatcher(spark.createDataFrame([], RULE_SCHEMA))).collect()
    assert [(r["pattern"], r["manual_category"], r["matched"]) for r in found] == [("padaria gaço", "Food", 5)]


def land(spark, folder, name, when, description):
    """One landed line in a file as old as ``when``."""
    values = dict.fromkeys(STATEMENT_ROW_SCHEMA.fieldNames(), "") | {"source_path": name, "row_no": 2, "amount": "2", "date": "2023-02-01", "arrived_at": when}
    row = tuple((values | {"description": description})[c] for c in STATEMENT_ROW_SCHEMA.fieldNames())
    spark.createDataFrame([row], STATEMENT_ROW_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")
    for file in os.listdir(f"{folder}/{name}"):
        os.utime(f"{folder}/{name}/{file}", (when.timestamp(), when.timestamp()))


def test_streams_take_old_files_and_count_a_repeated_batch_once(spark):
    root = new_work_dir(spark, "test-old-files").removeprefix("file:")
    stream = lambda: statement_stream.stream_new_transactions(spark, f"{root}/in/*", ledger_rows(spark), f"{root}/out", f"{root}/_cp", max_files_per_trigger=1)
    totals = lambda: [(str(r["total"]), r["rows"]) for r in statement_stream.streaming_spend_by_period(spark, f"{root}/out", f"{root}/totals", f"{root}/_cp2").collect()]
    assert totals() == []
    land(spark, f"{root}/in", "new.csv", dt.datetime(2024, 5, 1), "a")
    assert stream().count() == 1
    land(spark, f"{root}/in", "old.csv", dt.datetime(1994, 5, 1), "b")
    assert sorted(r["description"] for r in stream().collect()) == ["a", "b"]
    assert totals() == [("4.00", 2)]
    # a stop between writing a batch and noting it done makes the stream write it again
    again = spark.read.parquet(f"{root}/out/epoch=1").select(*NORMALIZED_COLUMNS).collect()
    spark.createDataFrame(again, statement_stream.read_emitted(spark, f"{root}/out").schema).write.mode("overwrite").parquet(f"{root}/out/epoch=1")
    assert totals() == [("4.00", 2)]
