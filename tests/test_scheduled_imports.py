"""Imports that continue each other's ledger and rules, and imports from a real folder."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerlake.constants import REQUIRED_COLUMNS
from ledgerlake.plans import scheduled_imports
from ledgerlake.schemas import RULE_SCHEMA
from ledgerlake.session import new_work_dir
from ledgerlake.sources import inbox_folder
from ledgerlake.sources.ledger_store import LedgerStore

REQUESTS = "request_id long, requested_at timestamp, action string, rule_id string, set_fields array<string>, description string, manual_category string, manual_subcategory string"


def statement(*descriptions):
    lines = [f"-5.00|2024-01-02|{d}|1/1||bank|bank statement|ana|2024-02-01|" for d in descriptions]
    return "\n".join(["|".join(REQUIRED_COLUMNS), *lines]).encode()


def moment(month, day=10):
    return dt.datetime(2024, month, day, tzinfo=dt.timezone.utc)


def test_each_run_continues_with_the_last_ones_ledger_and_rules(spark):
    objects = [
        ("in/a.csv", moment(1), statement("SHOP one", "TAXI")),
        ("in/b.csv", moment(3), statement("SHOP one", "SHOP two", "BUS")),
        ("in/c.txt", moment(2), statement("never")),
    ]
    files = spark.createDataFrame([(p, len(c), m, bytearray(c)) for p, m, c in objects], "path string, size long, modified_at timestamp, content binary")
    requests = spark.createDataFrame(
        [
            (1, moment(1, 31), "add", "r1", None, "shop", "Casa", None),
            (2, moment(2), "update", "r1", ["manual_category"], None, "Lazer", None),
            (3, moment(2), "update", "gone", ["manual_category"], None, "Lazer", None),
            (4, moment(4), "add", "r2", None, "bus", "Late", None),
        ],
        REQUESTS,
    )
    schedule = scheduled_imports.ImportSchedule(spark, new_work_dir(spark, "test-schedule"))
    assert scheduled_imports.landing_months(files) == ["2024-01", "2024-03"]
    for month in ("2024-01", "2024-03"):
        schedule.run(files.where(scheduled_imports.landing_month() == month), requests, month)
    expected = [("2024-01", "SHOP one", "Casa"), ("2024-01", "TAXI", ""), ("2024-03", "BUS", ""), ("2024-03", "SHOP two", "Lazer")]
    added = lambda: sorted(tuple(r) for r in schedule.added().select("run_month", "description", "category").collect())
    assert added() == expected
    refused = spark.read.parquet(f"{schedule.root}/refused-requests")
    assert [tuple(r) for r in refused.select("request_id", "reason", "run_month").collect()] == [(3, "unknown_rule", "2024-03")]
    # the state outlives the process: a new schedule on the same folder adds nothing
    schedule = scheduled_imports.ImportSchedule(spark, schedule.root)
    schedule.run(files.where(scheduled_imports.landing_month() == "2024-03"), requests, "2024-03")
    assert added() == expected
    log = [tuple(r) for r in schedule.log().orderBy("run_time").select("run_month", "total_read", "total_inserted").collect()]
    assert log == [("2024-01", 2, 2), ("2024-03", 3, 2), ("2024-03", 3, 0)]


def test_every_object_of_a_folder_gets_a_verdict(spark, tmp_path):
    content = {
        "top.csv": statement("SHOP one"),
        "deep/er/_hidden (1)+%20.csv": statement("SHOP one", "SHOP two"),
        "deep/.dot.csv": b"",
        "deep/vanishes.csv": statement("lost"),
        "deep/other.CSV": statement("not listed"),
        "deep/bad.csv": b"\xff\xfe",
    }
    for path, data in content.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(data)
    listing = inbox_folder.list_inbox(spark, str(tmp_path))
    assert sorted((r.path, r.size) for r in listing.collect()) == sorted((p, len(c)) for p, c in content.items())
    os.remove(tmp_path / "deep/vanishes.csv")
    fetched = {r.path: r for r in inbox_folder.fetch_objects(listing, str(tmp_path)).collect()}
    assert fetched["deep/vanishes.csv"].content is None and fetched["deep/vanishes.csv"].error
    assert all(bytes(r.content) == content[p] and r.error is None for p, r in fetched.items() if p != "deep/vanishes.csv")

    store = LedgerStore(spark, new_work_dir(spark, "test-folder"))
    rules = spark.createDataFrame([("r", "shop", "Casa", None)], RULE_SCHEMA)
    found = scheduled_imports.import_inbox_folder(spark, str(tmp_path), listing, store, rules)
    assert sorted((r.path, r.verdict, r.inserted) for r in found.collect()) == [
        ("deep/.dot.csv", "empty", 0),
        ("deep/bad.csv", "invalid_utf8", 0),
        ("deep/er/_hidden (1)+%20.csv", "accepted", 2),
        ("deep/vanishes.csv", "unreadable", 0),
        ("top.csv", "accepted", 0),
    ]
    assert spark.read.parquet(f"{store.root}/reports/summary").first()["total_inserted"] == store.read().where(F.col("category") == "Casa").count() == 2
