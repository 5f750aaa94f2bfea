"""The whole import of statement files into the ledger.

Steps: validate and scan the inbox objects, clean the lines (reconciliation
lines dropped, malformed lines rejected), stage the batch with one run
timestamp, keep the first row of each duplicate key that the ledger lacks,
classify those new rows, append them, classify any older pending ledger rows
(a rewrite, needed only when such rows exist), remove the staging folder, and
return the run summary.

New rows are classified before they are appended, so a normal run only appends;
the ledger is rewritten only when it already held pending rows. The result is
the same as appending pending rows and classifying the whole ledger afterwards.

Restarting a stopped run is safe: rows appended before the stop are duplicates
of the rerun's batch and are discarded, pending rows left by the stop are
classified by the rerun, and an uncommitted part is never read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pyspark import StorageLevel

from ledgerlake.operators import classify, cleaning, dedup
from ledgerlake.operators.joins import join_small
from ledgerlake.schemas import LEDGER_COLUMNS, NORMALIZED_COLUMNS, RUN_SUMMARY_SCHEMA
from ledgerlake.sources import inbox
from ledgerlake.sources.ledger_store import HadoopFiles, LedgerStore

STOP_POINTS = ("after_stage", "after_append", "after_classify")


class RunStopped(RuntimeError):
    """Raised when a run is told to stop at one of ``STOP_POINTS``."""


def transaction_id(run: str, prefix: str = "") -> F.Column:
    """Id of a new transaction from its duplicate key and the run that adds it.

    New rows of a run are unique by key, and a retried write produces the same ids.
    The run tells apart a purchase whose ledger row was edited and which is then
    imported again.
    """
    key = F.struct(
        (F.col(f"{prefix}value") + F.lit(0.0)).alias("v"),
        F.col(f"{prefix}date").alias("d"),
        F.col(f"{prefix}description").alias("s"),
        F.col(f"{prefix}installment").alias("i"),
        F.lit(run).alias("run"),
    )
    return F.sha2(F.to_json(key), 256)


def to_ledger_rows(new_rows: DataFrame, ingested_at) -> DataFrame:
    """New normalized rows in ledger shape, with ids and the run time."""
    return (
        new_rows.withColumn("txn_id", transaction_id(uuid.uuid4().hex))
        .withColumn("ingested_at", F.lit(ingested_at).cast("timestamp"))
        .select(*LEDGER_COLUMNS)
    )


def stage_batch(normalized: DataFrame, staging: str, run_time: dt.datetime) -> DataFrame:
    """Write the cleaned batch with one shared ``ingested_at`` and read it back."""
    extra = [c for c in normalized.columns if c not in NORMALIZED_COLUMNS]
    normalized.select(*NORMALIZED_COLUMNS, *extra).withColumn("ingested_at", F.lit(run_time).cast("timestamp")).write.mode(
        "errorifexists"
    ).parquet(staging)
    return normalized.sparkSession.read.parquet(staging)


def _summary(spark: SparkSession, read: int, inserted: int, reclassified: int) -> DataFrame:
    return spark.createDataFrame([(read, inserted, read - inserted, reclassified, "success")], RUN_SUMMARY_SCHEMA)


def inserted_lines(spark: SparkSession, report_dir: str) -> DataFrame:
    """``source_path`` and ``row_no`` of the rows that the run reporting to ``report_dir`` inserted."""
    path = f"{report_dir}/inserted_rows"
    if not HadoopFiles(spark).exists(path):  # the run accepted no rows
        return spark.createDataFrame([], "source_path string, row_no long")
    return spark.read.parquet(path).select("source_path", "row_no")


def ingest_statements(
    spark: SparkSession,
    files: DataFrame,
    store: LedgerStore,
    rules: DataFrame,
    report_dir: str | None = None,
    stop_at: str | None = None,
    max_listed_rules: int = classify.MAX_LISTED_RULES,
    order: tuple[str, ...] = ("source_path", "row_no"),
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Run one import and return its one-row summary.

    ``report_dir`` receives the file verdicts and rejected lines of the run, and the path and
    line of every row it inserts. ``run_time`` (UTC) becomes the new rows' ``ingested_at``.
    ``stop_at`` simulates a stop at the named point (for restart checks).
    ``order`` decides which row of a duplicate key survives (least first); a
    stream passes the landing time first.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # The files are parsed once; verdicts, rejects and the batch all read the result.
    parsed = inbox.parse_files(files).persist(StorageLevel.MEMORY_AND_DISK)
    rows = inbox.as_statement_rows(inbox.records_of(parsed, keep_modified_at=True))
    try:
        return _run(spark, parsed, rows, store, rules, report_dir, stop_at, max_listed_rules, order, run_time)
    finally:
        parsed.unpersist()


def _run(spark, parsed, rows, store, rules, report_dir, stop_at, max_listed_rules, order, run_time) -> DataFrame:
    if report_dir:
        inbox.verdicts(parsed).write.mode("overwrite").parquet(f"{report_dir}/file_verdicts")
        cleaning.reject_malformed_rows(rows).write.mode("overwrite").parquet(f"{report_dir}/rejected_rows")
    normalized = cleaning.normalize_statements(rows, keep=["arrived_at"])
    if normalized.isEmpty():
        return _summary(spark, 0, 0, 0)

    staging, firsts = store.staging_path(), store.staging_path()
    try:
        staged = stage_batch(normalized, staging, run_time)
        if stop_at == "after_stage":
            raise RunStopped(stop_at)
        matcher = classify.RuleMatcher(rules, max_listed_rules)
        ledger = store.read()
        # The first rows are written once, as the check against the ledger reads their keys
        # several times. Ledger rows of other dates can't hold a duplicate.
        dedup.dedup_within_batch(staged, order).write.parquet(firsts)
        first_rows = spark.read.parquet(firsts)
        same_dates = join_small(ledger, first_rows.select("date").distinct(), "date", "left_semi")
        survivors = dedup.dedup_against_ledger(first_rows, same_dates)
        if report_dir:
            # written once; the appended rows come from the same lines
            survivors.write.mode("overwrite").parquet(f"{report_dir}/inserted_rows")
            survivors = spark.read.parquet(f"{report_dir}/inserted_rows")
        new_ledger_rows = survivors.withColumn("txn_id", transaction_id(uuid.uuid4().hex)).select(*LEDGER_COLUMNS)
        # New rows are classified before the append, so a normal run only appends.
        # Observations count rows while they are written: no extra passes.
        new_seen = Observation("new_rows")
        classified_new = classify.reclassify_pending(new_ledger_rows, matcher, new_seen)
        total_read = staged.count()
        had_pending = store.has_pending()
        store.append(classified_new)
        if stop_at == "after_append":
            raise RunStopped(stop_at)
        old_matched = 0
        if had_pending:
            old_seen = Observation("old_pending")
            store.replace(classify.reclassify_pending(store.read(), matcher, old_seen))
            # Rows appended by this run are reviewed already, so only older
            # pending rows are counted here.
            old_matched = old_seen.get["pending_rows_matched"]
        if stop_at == "after_classify":
            raise RunStopped(stop_at)
        counts = new_seen.get
        return _summary(spark, total_read, counts["pending_rows"], counts["pending_rows_matched"] + old_matched)
    finally:
        store.files.remove_tree(staging)
        store.files.remove_tree(firsts)
