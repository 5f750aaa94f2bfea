"""Structured Streaming imports: landed statement lines and inbox objects as streams.

Each micro-batch is handled as one run with ``foreachBatch``. There is no
watermark: a purchase may be re-sent any time after its first import, so the
duplicate state never expires. That state is the ledger (and, for the line
stream, the keys already emitted), kept in tables rather than in the state
store, so it survives restarts and can be read by other jobs.

Exactly-once: progress lives in the checkpoint location, so a restarted stream
skips files it already processed. A micro-batch that failed midway is replayed
with the same id and the same files; it overwrites its own output folder
(``epoch=N``), and rows it had already appended to the ledger are discarded as
duplicates on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import cents
from ledgerlake.functions.text import trim_cell
from ledgerlake.operators import cleaning, dedup
from ledgerlake.operators.joins import MAX_BROADCAST_ROWS
from ledgerlake.plans.ingest import ingest_statements
from ledgerlake.schemas import NORMALIZED_COLUMNS, STATEMENT_FILE_SCHEMA, STATEMENT_ROW_SCHEMA
from ledgerlake.sources.ledger_store import HadoopFiles, LedgerStore

ARRIVAL_ORDER = ("arrived_at", "source_path", "row_no")

# The file source skips files that are older than the newest one by more than this.
# No file may be skipped for being late, so it is ten thousand years. To keep the log
# of files seen short, move or delete landed files that were imported long ago.
MAX_FILE_AGE = "3650000d"


def _emitted_before(spark: SparkSession, out_dir: str, epoch: int) -> DataFrame | None:
    files = HadoopFiles(spark)
    earlier = [
        f"{out_dir}/{name}"
        for name in files.list_dirs(out_dir)
        if name.startswith("epoch=") and int(name.split("=")[1]) < epoch and files.exists(f"{out_dir}/{name}/_SUCCESS")
    ]
    if not earlier:
        return None
    return spark.read.parquet(*earlier)


def new_rows_of_batch(batch: DataFrame, ledger: DataFrame, emitted: DataFrame | None) -> DataFrame:
    """Rows of one micro-batch whose key is in neither the ledger nor an earlier batch."""
    normalized = cleaning.normalize_statements(batch, keep=["arrived_at"])
    # With its key as a column, the batch stays dealt out by key for the joins that follow.
    fresh = dedup.dedup_within_batch(normalized.withColumn(dedup.KEY_VALUE, dedup.key_value(F.col("value"))), ARRIVAL_ORDER)

    # The ledger and the earlier batches grow with time. Only their rows that this batch could
    # repeat are shuffled and sorted: those with its keys or, for a large batch, its dates.
    keys = normalized.select(*dedup.key_columns())
    dates = batch.select("date").distinct().select(trim_cell("date").alias("date")).distinct()
    if batch.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        shared, on = keys, dedup.KEY_NAMES
    else:
        shared, on = dates if dates.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS else None, ["date"]

    def repeatable(rows: DataFrame) -> DataFrame:
        known = rows.select(*dedup.key_columns())
        return known.join(F.broadcast(shared), on, "left_semi").select(*dedup.KEY_NAMES) if shared is not None else known

    seen = repeatable(ledger) if emitted is None else repeatable(ledger).union(repeatable(emitted))
    fresh = fresh.join(seen.distinct(), dedup.KEY_NAMES, "left_anti")
    return fresh.select(*NORMALIZED_COLUMNS)


def stream_new_transactions(
    spark: SparkSession,
    landing_dir: str,
    ledger: DataFrame,
    out_dir: str,
    checkpoint: str,
    rejected_dir: str | None = None,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Consume landed statement lines and emit each transaction new to the ledger once.

    Runs until every landed file is processed (``availableNow``) and returns the
    emitted rows. Rejected lines of each batch go to ``rejected_dir``.
    """
    source = (
        spark.readStream.schema(STATEMENT_ROW_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(landing_dir)
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        emitted = _emitted_before(spark, out_dir, epoch)
        new_rows_of_batch(batch, ledger, emitted).write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch}")
        if rejected_dir:
            cleaning.reject_malformed_rows(batch).write.mode("overwrite").parquet(f"{rejected_dir}/epoch={epoch}")

    query = (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_emitted(spark, out_dir)


def _epochs(spark: SparkSession, folder: str) -> list[str]:
    files = HadoopFiles(spark)
    return [n for n in files.list_dirs(folder) if n.startswith("epoch=") and files.exists(f"{folder}/{n}/_SUCCESS")]


def read_emitted(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows emitted so far by ``stream_new_transactions``."""
    parts = [f"{out_dir}/{name}" for name in _epochs(spark, out_dir)]
    if not parts:
        schema = ", ".join(f"{c} {'bigint' if c == 'row_no' else 'double' if c == 'value' else 'string'}" for c in NORMALIZED_COLUMNS)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*parts).select(*NORMALIZED_COLUMNS)


def _spend(rows: DataFrame) -> DataFrame:
    return rows.groupBy("settlement_period", "category").agg(
        F.sum(cents(F.col("value"))).cast("decimal(38,2)").alias("total"),
        F.count(F.lit(1)).alias("rows"),
    )


def streaming_spend_by_period(spark: SparkSession, emitted_dir: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Running totals per settlement month and category over the emitted new rows.

    Each emitted batch has its own partial sums. A batch that was written again after a
    stop has its sums written again too, so nothing counts twice; late rows add to old
    months, and no month is ever closed. The totals are the sum of all parts.
    """
    emitted = read_emitted(spark, emitted_dir)
    if not _epochs(spark, emitted_dir):
        return _spend(emitted)
    rows = (
        spark.readStream.schema(emitted.schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("ignoreMissingFiles", "true")
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(emitted_dir)
        .select(F.regexp_extract("_metadata.file_path", r"/(epoch=[0-9]+)/[^/]*$", 1).alias("epoch"))
    )

    def add_up(batch: DataFrame, _: int) -> None:
        for row in batch.distinct().collect():
            part = spark.read.schema(emitted.schema).parquet(f"{emitted_dir}/{row['epoch']}")
            _spend(part).write.mode("overwrite").parquet(f"{out_dir}/{row['epoch']}")

    query = rows.writeStream.foreachBatch(add_up).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    parts = [f"{out_dir}/{name}" for name in _epochs(spark, out_dir)]
    if not parts:
        return _spend(emitted.limit(0))
    totals = spark.read.parquet(*parts).groupBy("settlement_period", "category")
    return totals.agg(F.sum("total").cast("decimal(38,2)").alias("total"), F.sum("rows").alias("rows"))


def ingest_statement_stream(
    spark: SparkSession,
    landing_dir: str,
    store: LedgerStore,
    rules: DataFrame,
    checkpoint: str,
    report_dir: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Import inbox objects as they land; each micro-batch is one import run.

    Returns the ledger after every landed object is consumed.
    """
    source = (
        spark.readStream.schema(STATEMENT_FILE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(landing_dir)
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        ingest_statements(
            spark,
            batch,
            store,
            rules,
            report_dir=f"{report_dir}/epoch={epoch}",
            order=ARRIVAL_ORDER,
        )

    query = (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read()
