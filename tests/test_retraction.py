"""Taking files back must cost what those files hold, not what the whole ledger holds."""

from pyspark.sql import functions as F

from ledgerlake.operators import cleaning, joins
from ledgerlake.plans import retraction
from ledgerlake.schemas import LEDGER_COLUMNS
from ledgerlake.session import new_work_dir
from ledgerlake.sources import tables
from ledgerlake.sources.ledger_store import LedgerStore


def test_record_of_lines_is_not_rewritten(spark, small_tables):
    lines = cleaning.normalize_statements(tables.statement_rows(spark, small_tables))
    root = new_work_dir(spark, "retraction-record")
    store, inserted = LedgerStore(spark, f"{root}/ledger"), retraction.InsertedLines(spark, f"{root}/inserted")
    retraction.import_lines(store, inserted, lines)
    before = inserted.read().count()
    left = retraction.retract_files(store, inserted, lines, F.col("source_path").contains("/late/"), f"{root}/report").cache()
    removed = left.where("outcome = 'removed'").count()
    assert removed > 0
    assert {kind for _, kind, _ in inserted.committed_parts()} == {"append"}
    assert inserted.read().count() == store.read().count() == before - removed


def test_rows_of_other_files_stay_without_a_lookup(spark, monkeypatch):
    rows = [(f"t{i}", f"f{i % 3}.csv" if i % 4 else None) for i in range(12)]
    frame = spark.createDataFrame(rows, "txn_id string, source_file string")
    ledger = frame.select(*[F.col(c) if c in frame.columns else F.lit(None).cast("string").alias(c) for c in LEDGER_COLUMNS])
    leaving = frame.where("txn_id IN ('t1', 't5')")
    for limit in (joins.MAX_BROADCAST_ROWS, 1):
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
        staying = retraction.without_transactions(ledger, leaving)
        assert sorted(r.txn_id for r in staying.collect()) == sorted(r[0] for r in rows if r[0] not in ("t1", "t5"))
