"""Taking wrongly imported statement files back out of the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import KEY_NAMES, dedup_within_batch, key_columns, key_value
from ledgerlake.operators.joins import join_small
from ledgerlake.schemas import NORMALIZED_COLUMNS

REPLACED, REMOVED = "replaced", "removed"


def retracted_transactions(inserted: DataFrame, lines: DataFrame, taken_back: Column) -> DataFrame:
    """Every transaction that leaves the ledger, with the line that takes its place, if any.

    ``inserted`` holds the lines that imports turned into transactions, with their ``txn_id``;
    ``lines`` are all cleaned lines. ``taken_back`` says of a ``source_path`` whether its file
    is retracted. ``new_line`` is the first line with the same duplicate key in the files that stay.
    """
    leaving = inserted.where(taken_back)
    keys = leaving.select(*key_columns())
    staying = lines.where(~taken_back).select(*NORMALIZED_COLUMNS, key_value(F.col("value")).alias(KEY_NAMES[0]))
    heirs = dedup_within_batch(join_small(staying, keys, KEY_NAMES, "left_semi").select(*NORMALIZED_COLUMNS))
    heirs = heirs.select(*key_columns(), F.struct(*NORMALIZED_COLUMNS).alias("new_line"))
    left = leaving.select("txn_id", "source_file", "source_path", "row_no", "value", *key_columns())
    return left.join(heirs, KEY_NAMES, "left").select(
        "txn_id",
        "source_file",
        "source_path",
        "row_no",
        "value",
        *KEY_NAMES[1:],
        F.when(F.col("new_line").isNotNull(), REPLACED).otherwise(REMOVED).alias("outcome"),
        F.col("new_line.source_path").alias("new_source_path"),
        F.col("new_line.row_no").alias("new_row_no"),
        "new_line",
    )
