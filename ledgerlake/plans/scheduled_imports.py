"""Imports that follow each other on one ledger and one rule table.

Both tables live on in versions under one folder, and so does the log of runs. A run starts
from what the last one committed: it applies the rule requests made since then, imports the
files that landed, and adds a line to the log. Running a month again adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import rules as rule_ops
from ledgerlake.plans import ingest
from ledgerlake.schemas import RUN_SUMMARY_SCHEMA
from ledgerlake.session import new_work_dir
from ledgerlake.sources import inbox_folder, tables
from ledgerlake.sources.ledger_store import LedgerStore, RuleStore

RUN_LOG = "run_month string, run_time timestamp, rules_until timestamp, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RUN_SUMMARY_SCHEMA)
ADDED_COLUMNS = ["value", "date", "description", "installment", "bank", "owner", "settlement_period", "category", "subcategory", "source_file"]


class ImportSchedule:
    """The lasting state of scheduled imports: ledger, rule table and log of runs under ``root``."""

    def __init__(self, spark: SparkSession, root: str, ledger_path: str | None = None, rules_path: str | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.ledger = LedgerStore(spark, f"{self.root}/ledger", ledger_path)
        self.rules = RuleStore(spark, f"{self.root}/rules", rules_path)

    def log(self) -> DataFrame:
        """One line per run: month, times and the counters of its import."""
        path = f"{self.root}/runs"
        known = self.ledger.files.exists(path)
        return self.spark.read.schema(RUN_LOG).parquet(path) if known else self.spark.createDataFrame([], RUN_LOG)

    def update_rules(self, requests: DataFrame, month: str, until: dt.datetime) -> None:
        """Apply the rule requests made since the last run and before ``until``; list the refused ones."""
        last = self.log().agg(F.max("rules_until")).first()[0]
        new = requests.where(F.col("requested_at") < F.lit(until))
        if last is not None:
            new = new.where(F.col("requested_at") >= F.lit(last))
        if new.isEmpty():
            return
        replayed = rule_ops.replay_requests(self.rules.read(), new).persist()
        try:
            refused = replayed.where("reason IS NOT NULL").select("request_id", "action", "rule_id", "reason")
            refused.withColumn("run_month", F.lit(month)).write.mode("append").parquet(f"{self.root}/refused-requests")
            self.rules.replace(rule_ops.rule_table_after(replayed))
        finally:
            replayed.unpersist()

    def run(self, files: DataFrame, requests: DataFrame, month: str) -> None:
        """Import one month's ``files`` with the rules as they stand at the end of ``month`` ('YYYY-MM')."""
        year, number = map(int, month.split("-"))
        until = dt.datetime(year + number // 12, number % 12 + 1, 1, tzinfo=dt.timezone.utc)
        self.update_rules(requests, month, until)
        run_time = dt.datetime.now(dt.timezone.utc)
        summary = ingest.ingest_statements(self.spark, files, self.ledger, self.rules.read(), run_time=run_time)
        times = [F.lit(month).alias("run_month"), F.lit(run_time).alias("run_time"), F.lit(until).alias("rules_until")]
        summary.select(*times, "*").coalesce(1).write.mode("append").parquet(f"{self.root}/runs")

    def added(self) -> DataFrame:
        """Every ledger row that a run added, as it stands now, with the month of that run."""
        runs = self.log().select("run_month", F.col("run_time").alias("ingested_at"))
        return self.ledger.read().join(F.broadcast(runs), "ingested_at").select("run_month", *ADDED_COLUMNS)


def landing_months(files: DataFrame) -> list[str]:
    """The UTC months in which statement files landed, in order."""
    listed = files.where(F.col("path").endswith(".csv"))
    return sorted(r[0] for r in listed.select(landing_month()).distinct().collect())


def landing_month() -> F.Column:
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("modified_at").cast("timestamp_ntz")), "yyyy-MM")


def run_scheduled_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One import per month in which files landed, each continuing with the last one's ledger and rules."""
    files, requests = tables.statement_files(spark, tables_dir), tables.rule_requests(spark, tables_dir)
    schedule = ImportSchedule(
        spark, new_work_dir(spark, "scheduled-imports"), tables.table_path(tables_dir, "ledger_entries"), tables.table_path(tables_dir, "category_rules")
    )
    for month in landing_months(files):
        schedule.run(files.where(landing_month() == month), requests, month)
    return schedule.added()


def import_inbox_folder(spark: SparkSession, folder: str, listing: DataFrame, store: LedgerStore, rules: DataFrame) -> DataFrame:
    """Import the listed objects of a storage folder; one line per statement file.

    Returns ``path``, ``size``, ``verdict`` (``unreadable`` for a file that can't be fetched)
    and ``inserted``, its rows added to the ledger. The summary, verdicts and rejected rows of
    the run are written to ``reports`` beside the ledger. Each file is fetched once.
    """
    reports = f"{store.root}/reports"
    listed = listing.where(F.col("path").endswith(".csv"))
    inbox_folder.fetch_objects(listed, folder).write.parquet(f"{reports}/objects")
    objects = spark.read.parquet(f"{reports}/objects")
    ingest.ingest_statements(spark, objects, store, rules, report_dir=reports).write.parquet(f"{reports}/summary")
    verdicts = spark.read.parquet(f"{reports}/file_verdicts").select("path", "verdict")
    inserted = ingest.inserted_lines(spark, reports).groupBy(F.col("source_path").alias("path")).agg(F.count("*").alias("inserted"))
    result = listed.select("path", "size").join(verdicts, "path").join(inserted, "path", "left")
    return result.select("path", "size", "verdict", F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"))
