"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.session import new_work_dir


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written once to the shared folder and read back.

    Later steps neither compute them again nor depend on the machine that did.
    """
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
