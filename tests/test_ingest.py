"""Whole imports: counters, reruns, restarts after a stop, failed writes."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import dedup
from ledgerlake.plans import ingest
from ledgerlake.session import new_work_dir
from ledgerlake.sources import tables
from ledgerlake.sources.ledger_store import HadoopFiles, LedgerStore


def content(df):
    return sorted(map(tuple, df.drop("txn_id", "ingested_at").collect()), key=str)


@pytest.fixture(scope="module")
def inputs(spark, small_tables):
    return (
        tables.statement_files(spark, small_tables),
        tables.category_rules(spark, small_tables),
        tables.table_path(small_tables, "ledger_entries"),
    )


@pytest.fixture(scope="module")
def uninterrupted(spark, inputs):
    files, rules, ledger_path = inputs
    store = LedgerStore(spark, new_work_dir(spark, "test-ledger"), ledger_path)
    first = ingest.ingest_statements(spark, files, store, rules).first()
    second = ingest.ingest_statements(spark, files, store, rules).first()
    return store, first, second


def test_counters_and_rerun(uninterrupted, spark, inputs):
    store, first, second = uninterrupted
    assert first["total_read"] == first["total_inserted"] + first["total_discarded"]
    assert first["total_inserted"] > 0 and first["status"] == "success"
    assert second["total_inserted"] == 0 and second["total_discarded"] == second["total_read"] == first["total_read"]
    ledger = store.read()
    start = spark.read.parquet(inputs[2]).count()
    assert ledger.count() == start + first["total_inserted"]
    assert ledger.filter(F.col("classification_review_status") == "pending").count() == 0
    assert ledger.select("txn_id").distinct().count() == ledger.count()


def test_no_staging_left(uninterrupted, spark):
    store = uninterrupted[0]
    assert [n for n in HadoopFiles(spark).list_dirs(store.root) if n.startswith("staging-")] == []


@pytest.mark.parametrize("stop_at", ingest.STOP_POINTS)
def test_restart_after_stop_matches_one_run(uninterrupted, spark, inputs, stop_at):
    files, rules, ledger_path = inputs
    store = LedgerStore(spark, new_work_dir(spark, "test-ledger"), ledger_path)
    with pytest.raises(ingest.RunStopped):
        ingest.ingest_statements(spark, files, store, rules, stop_at=stop_at)
    assert [n for n in HadoopFiles(spark).list_dirs(store.root) if n.startswith("staging-")] == []
    summary = ingest.ingest_statements(spark, files, store, rules).first()
    assert content(store.read()) == content(uninterrupted[0].read())
    assert summary["total_read"] == uninterrupted[1]["total_read"]


def test_failed_append_keeps_the_ledger(spark, inputs, monkeypatch):
    files, rules, ledger_path = inputs
    store = LedgerStore(spark, new_work_dir(spark, "test-ledger"), ledger_path)
    before = content(store.read())

    def broken(self, rows):
        raise OSError("disk full")  # made up for the test

    monkeypatch.setattr(LedgerStore, "append", broken)
    with pytest.raises(OSError):
        ingest.ingest_statements(spark, files, store, rules)
    assert content(store.read()) == before


def test_empty_inbox_touches_nothing(spark, inputs):
    files, rules, ledger_path = inputs
    store = LedgerStore(spark, new_work_dir(spark, "test-ledger"), ledger_path)
    got = ingest.ingest_statements(spark, files.limit(0), store, rules).first()
    assert tuple(got) == (0, 0, 0, 0, "success")
    assert store.committed_parts() == []


def test_compaction_keeps_the_rows(uninterrupted, spark):
    store = uninterrupted[0]
    before = content(store.read())
    store.compact()
    kinds = [kind for _, kind, _ in store.committed_parts()]
    assert kinds[-1] == "base"
    assert content(store.read()) == before
    assert len(store.current_paths()) == 1


HEADER = "amount|date|description|installments|category|bank|doc_type|owner|extraction_date|payment_date"


def run_on(spark, files, ledger_rows=()):
    """One import of made-up statement files into a fresh ledger."""
    import datetime as dt

    from ledgerlake.schemas import LEDGER_SCHEMA, RULE_SCHEMA, STATEMENT_FILE_SCHEMA

    root = new_work_dir(spark, "test-scenario")
    spark.createDataFrame(list(ledger_rows), LEDGER_SCHEMA).write.parquet(f"{root}/start")
    store = LedgerStore(spark, f"{root}/ledger", f"{root}/start")
    frame = spark.createDataFrame(
        [(p, len(b), dt.datetime(2024, 5, 1), bytearray(b)) for p, b in files.items()], STATEMENT_FILE_SCHEMA
    )
    rules = spark.createDataFrame([("r1", "bakery", "Food", "Bakery")], RULE_SCHEMA)
    return tuple(ingest.ingest_statements(spark, frame, store, rules).first())[:4], store


def statement(*lines):
    return "\n".join([HEADER, *lines]).encode()


def purchase(n, bank="norte sul", text="Bus ticket"):
    """A statement line made up for the test."""
    return f"-{n},10|{n}-02-2023|{text} {n}||Travel|{bank}|voucher|EVA|2023-03-01|"


def test_only_lines_that_are_new_are_counted_and_stored(spark):
    known = ("L1", -2.1, "2-02-2023", "Bus ticket 2", "", "Other", "voucher", "Eva", None, None, "02-2023", "Travel", None, "reviewed", "old.csv", None)
    files = {
        "in/2023/a.csv": statement(*[purchase(n) for n in (1, 2, 3)], purchase(4, text="Old bakery")),
        "in/2023/b.csv": statement(purchase(3, bank="leste"), purchase(5)),
        "in/none.csv": b"",
    }
    counts, store = run_on(spark, files, [known])
    assert counts == (6, 4, 2, 1)
    stored = {r["description"]: r for r in store.read().collect()}
    assert len(stored) == 5 and stored["Bus ticket 3"]["bank"] == "Norte Sul" and stored["Bus ticket 2"]["txn_id"] == "L1"
    assert (stored["Old bakery 4"]["category"], stored["Old bakery 4"]["subcategory"]) == ("Food", "Bakery")


def test_importing_again_after_an_edit_gives_a_new_id(spark):
    from pyspark.sql import functions as F

    files = {"in/a.csv": statement(purchase(1), purchase(2))}
    _, store = run_on(spark, files)
    store.replace(store.read().withColumn("description", F.concat(F.lit("edited "), "description")))
    table = spark.createDataFrame([("in/a.csv", 1, None, bytearray(files["in/a.csv"]))], "path string, size long, modified_at timestamp, content binary")
    ingest.ingest_statements(spark, table, store, spark.createDataFrame([], "rule_id string, description string, manual_category string, manual_subcategory string"))
    ids = [r["txn_id"] for r in store.read().collect()]
    assert len(ids) == 4 == len(set(ids))


def test_import_is_checked_against_ledger_rows_of_its_dates_only(spark, small_tables, monkeypatch):
    dates, check = [], dedup.dedup_against_ledger

    def recorded(batch, ledger):
        dates.append([{r.date for r in df.select("date").distinct().collect()} for df in (batch, ledger)])
        return check(batch, ledger)

    monkeypatch.setattr(dedup, "dedup_against_ledger", recorded)
    store = LedgerStore(spark, new_work_dir(spark, "dates-test"), tables.table_path(small_tables, "ledger_entries"))
    everything = store.read().select("date").distinct().count()
    files = tables.statement_files(spark, small_tables).orderBy("modified_at").limit(6)
    ingest.ingest_statements(spark, files, store, tables.category_rules(spark, small_tables))
    (batch, compared), = dates
    assert compared and compared <= batch and len(compared) < everything
    assert not [name for name in store.files.list_dirs(store.root) if name.startswith("staging")]
