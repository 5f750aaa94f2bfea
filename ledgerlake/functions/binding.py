"""Compute an expression once and use it several times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    The optimiser pastes an expression in at every place that names it; a lambda
    variable holds the computed value instead.
    """
    return F.transform(F.array(value), use)[0]
