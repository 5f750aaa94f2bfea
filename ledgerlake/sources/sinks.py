"""Writers for reports."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def write_single_text_file(lines: DataFrame, order_col: str, text_col: str, folder: str) -> None:
    """Write ``text_col`` as one UTF-8 text file in ``folder``, lines ordered by ``order_col``.

    Meant for small reports: all lines meet in one task, which sorts them.
    """
    (
        lines.repartition(1)
        .sortWithinPartitions(order_col)
        .select(text_col)
        .write.option("lineSep", "\n")
        .text(folder)
    )


def write_metrics(spark: SparkSession, folder: str, metrics: dict) -> None:
    """Write a small JSON document of run figures as one text file."""
    spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1).write.text(folder)
