"""Duplicate detection: within a batch, against the ledger, and inside the ledger.

The duplicate key is (value, date, description, installment). Amounts compare as
numbers, so ``value + 0.0`` folds -0.0 into 0.0 before it takes part in a key. The key
holds the number's text, which is different for different numbers: rows that were dealt
out by a floating-point column would be shuffled and sorted again for every join.

Scale notes: the survivor of a key is chosen with a ``min(struct(...))``
aggregation rather than a window, so rows of a hot key are reduced map-side
before the shuffle and never gather in one task. The ledger side of the anti
join is reduced to distinct keys first, for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import calendar_date
from ledgerlake.operators.joins import narrowed_to_keys
from ledgerlake.schemas import DEDUP_KEY

KEY_VALUE = "_key_value"


def key_value(value: Column) -> Column:
    """The amount as it takes part in a duplicate key."""
    return (value + F.lit(0.0)).cast("string")


def key_columns(prefix: str = "") -> list[Column]:
    """The duplicate key with the amount normalised for comparison."""
    return [
        key_value(F.col(f"{prefix}value")).alias(KEY_VALUE),
        F.col(f"{prefix}date").alias("date"),
        F.col(f"{prefix}description").alias("description"),
        F.col(f"{prefix}installment").alias("installment"),
    ]


KEY_NAMES = [KEY_VALUE, "date", "description", "installment"]


def ledger_keys(ledger: DataFrame) -> DataFrame:
    """Distinct duplicate keys of the ledger (only four columns are scanned)."""
    return ledger.select(*key_columns()).distinct()


def dedup_within_batch(batch: DataFrame, order: tuple[str, ...] = ("source_path", "row_no")) -> DataFrame:
    """One row per duplicate key: the least by ``order`` (then by content, for copies)."""
    # the key and the order hold these columns already, so they travel once
    rest = [c for c in batch.columns if c not in (*KEY_NAMES, *order)]
    packed = F.struct(*order, F.struct(*rest).alias("_rest"))
    first = batch.select(*key_columns(), packed.alias("_m")).groupBy(*KEY_NAMES).agg(F.min("_m").alias("_m"))
    return first.select(*[c if c in KEY_NAMES else f"_m.{c}" if c in order else f"_m._rest.{c}" for c in batch.columns])


def seen_keys(batch_keys: DataFrame, ledger: DataFrame, max_broadcast_keys: int | None = None) -> DataFrame:
    """Ledger keys that the batch could collide with.

    An import batch is usually small next to the ledger. When the planner's
    estimate says so and the batch's distinct keys are few enough (counted),
    they are broadcast and the ledger's four key columns are semi-joined
    against them: the ledger is scanned but never shuffled, and only the keys
    it shares with the batch go on. Otherwise all distinct ledger keys are used
    and the anti join shuffles both sides (the count is skipped then, since
    recomputing a batch as large as the ledger would cost more than it saves).
    """
    keys = ledger.select(*key_columns())
    narrowed = narrowed_to_keys(keys, batch_keys, KEY_NAMES, max_broadcast_keys)
    return narrowed.distinct()


def dedup_against_ledger(batch: DataFrame, ledger: DataFrame, max_broadcast_keys: int | None = None) -> DataFrame:
    """Batch rows whose duplicate key is not in the ledger (any status), repeats kept."""
    cols = batch.columns
    keyed = batch.withColumn(KEY_VALUE, key_value(F.col("value")))
    seen = seen_keys(keyed.select(*KEY_NAMES).distinct(), ledger, max_broadcast_keys)
    return keyed.join(seen, on=KEY_NAMES, how="left_anti").select(*cols)


def new_transactions(batch: DataFrame, ledger: DataFrame, order: tuple[str, ...] = ("source_path", "row_no")) -> DataFrame:
    """Rows an import inserts: first row per key, and only keys absent from the ledger."""
    return dedup_against_ledger(dedup_within_batch(batch, order), ledger)


def discarded_duplicates(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every batch row an import discards, with the reason and the row it duplicates.

    Copies of one line (landed twice) are counted: one of them may survive, the
    others are each reported.
    """
    lines = [*KEY_NAMES, "source_path", "row_no"]
    keyed = batch.select(*key_columns(), "source_path", "row_no").groupBy(*lines).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    survivors = keyed.groupBy(*KEY_NAMES).agg(F.min(F.struct("source_path", "row_no")).alias("_kept"))
    survives = F.col("_in_ledger").isNull() & (F.struct("source_path", "row_no") == F.col("_kept"))
    in_ledger = seen_keys(keyed.select(*KEY_NAMES), ledger).withColumn("_in_ledger", F.lit(True))
    return (
        keyed.join(survivors, KEY_NAMES)
        .join(in_ledger, KEY_NAMES, "left")
        .withColumn("_discarded", F.col("_copies") - F.when(survives, 1).otherwise(0))
        .filter(F.col("_discarded") > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_discarded"))))
        .select(
            "source_path",
            "row_no",
            F.when(F.col("_in_ledger").isNotNull(), F.lit("ledger")).otherwise(F.lit("batch")).alias("reason"),
            F.when(F.col("_in_ledger").isNull(), F.col("_kept.source_path")).alias("kept_source_path"),
            F.when(F.col("_in_ledger").isNull(), F.col("_kept.row_no")).alias("kept_row_no"),
        )
    )


def ledger_key_collisions(ledger: DataFrame) -> DataFrame:
    """Duplicate keys stored more than once in the ledger, with their sorted txn_ids.

    Keys are counted first (map-side combined); only colliding keys collect ids.
    """
    keyed = ledger.select(*key_columns(), "txn_id", "value")
    repeated = keyed.groupBy(*KEY_NAMES).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") >= 2)
    return (
        keyed.join(repeated, KEY_NAMES, "left_semi")
        .groupBy(*KEY_NAMES)
        .agg(
            F.min("value").alias("value"),
            F.count(F.lit(1)).alias("rows"),
            F.sort_array(F.collect_list("txn_id")).alias("txn_ids"),
        )
        .select("value", *DEDUP_KEY[1:], "rows", "txn_ids")
    )


def date_format_duplicates(kept_batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pairs of a new batch row and a ledger row that differ only in how the date is written."""
    b = kept_batch.select(
        "source_path",
        "row_no",
        key_value(F.col("value")).alias(KEY_VALUE),
        "description",
        "installment",
        F.col("date").alias("batch_date"),
        calendar_date(F.col("date")).alias("_day"),
    ).filter(F.col("_day").isNotNull())
    led = ledger.select(
        "txn_id",
        key_value(F.col("value")).alias(KEY_VALUE),
        "description",
        "installment",
        F.col("date").alias("ledger_date"),
    )
    led = narrowed_to_keys(led, b, [KEY_VALUE, "description", "installment"])
    led = led.withColumn("_day", calendar_date(F.col("ledger_date"))).filter(F.col("_day").isNotNull())
    return (
        b.join(led, [KEY_VALUE, "description", "installment", "_day"])
        .filter(F.col("batch_date") != F.col("ledger_date"))
        .select("source_path", "row_no", "txn_id", "batch_date", "ledger_date")
    )
