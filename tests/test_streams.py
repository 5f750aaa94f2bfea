"""Streaming imports: a restarted stream continues from its progress, without repeats or losses."""

import os

from pyspark.sql import functions as F

from ledgerlake.session import new_work_dir
from ledgerlake.sources import tables
from ledgerlake.sources.ledger_store import LedgerStore
from ledgerlake.streaming import statement_stream


def land(df, time_col, folder, months, first=0):
    """Write one Parquet file per landing month, modification time = landing time."""
    for i, month in enumerate(months):
        part = df.filter(F.date_format(time_col, "yyyy-MM") == month)
        target = f"{folder}/land-{first + i:04d}"
        part.coalesce(1).write.parquet(target)
        stamp = part.agg(F.max(time_col)).first()[0].timestamp()
        local = target.replace("file:", "")
        for name in os.listdir(local):
            if name.endswith(".parquet"):
                os.utime(os.path.join(local, name), (stamp, stamp))


def months_of(df, col):
    return [r[0] for r in df.select(F.date_format(col, "yyyy-MM").alias("m")).distinct().orderBy("m").collect()]


def test_line_stream_restart(spark, small_tables):
    rows = tables.statement_rows(spark, small_tables)
    ledger = tables.ledger_entries(spark, small_tables)
    months = months_of(rows, "arrived_at")
    half = len(months) // 2

    once = new_work_dir(spark, "test-stream-once")
    land(rows, "arrived_at", f"{once}/landing", months)
    whole = statement_stream.stream_new_transactions(
        spark, f"{once}/landing/*", ledger, f"{once}/out", f"{once}/_cp", max_files_per_trigger=4
    )

    twice = new_work_dir(spark, "test-stream-twice")
    land(rows, "arrived_at", f"{twice}/landing", months[:half])
    statement_stream.stream_new_transactions(spark, f"{twice}/landing/*", ledger, f"{twice}/out", f"{twice}/_cp", max_files_per_trigger=4)
    land(rows, "arrived_at", f"{twice}/landing", months[half:], first=half)
    resumed = statement_stream.stream_new_transactions(
        spark, f"{twice}/landing/*", ledger, f"{twice}/out", f"{twice}/_cp", max_files_per_trigger=4
    )
    key = ["source_path", "row_no"]
    assert resumed.count() == resumed.select(*key).distinct().count()
    assert sorted(map(tuple, resumed.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_inbox_stream_restart(spark, small_tables):
    files = tables.statement_files(spark, small_tables)
    rules = tables.category_rules(spark, small_tables)
    months = months_of(files, "modified_at")
    half = len(months) // 2
    root = new_work_dir(spark, "test-inbox-stream")
    store = LedgerStore(spark, f"{root}/ledger", tables.table_path(small_tables, "ledger_entries"))
    land(files, "modified_at", f"{root}/landing", months[:half])
    statement_stream.ingest_statement_stream(spark, f"{root}/landing/*", store, rules, f"{root}/_cp", f"{root}/reports", 8)
    first = store.read().count()
    land(files, "modified_at", f"{root}/landing", months[half:], first=half)
    ledger = statement_stream.ingest_statement_stream(spark, f"{root}/landing/*", store, rules, f"{root}/_cp", f"{root}/reports", 8)
    keys = ledger.select((F.col("value") + 0.0).alias("v"), "date", "description", "installment")
    start = tables.ledger_entries(spark, small_tables)
    start_keys = start.select((F.col("value") + 0.0).alias("v"), "date", "description", "installment")
    assert ledger.count() >= first
    # Every key beyond the starting ledger appears exactly once.
    new_keys = keys.exceptAll(start_keys)
    assert new_keys.count() == new_keys.distinct().count()
    assert ledger.filter(F.col("classification_review_status") == "pending").count() == 0

    # The same files consumed in one go give the same ledger (ids and times aside).
    other = new_work_dir(spark, "test-inbox-stream-once")
    once_store = LedgerStore(spark, f"{other}/ledger", tables.table_path(small_tables, "ledger_entries"))
    land(files, "modified_at", f"{other}/landing", months)
    once = statement_stream.ingest_statement_stream(spark, f"{other}/landing/*", once_store, rules, f"{other}/_cp", f"{other}/reports", 3)
    assert sorted(map(tuple, once.drop("txn_id", "ingested_at").collect()), key=str) == sorted(
        map(tuple, ledger.drop("txn_id", "ingested_at").collect()), key=str
    )
