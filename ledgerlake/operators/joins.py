"""Join helpers that broadcast a side only after checking how large it is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may hold to be broadcast (a few hundred bytes each, so well under
# the driver's and executors' broadcast memory); above it the join shuffles.
MAX_BROADCAST_ROWS = 500_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left", max_broadcast_rows: int | None = None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its row count is bounded.

    The count runs on ``small`` alone (usually an aggregate). Above the bound the
    join is left to the planner, which shuffles both sides (and AQE may still
    pick a broadcast once it sees the real sizes).
    """
    limit = MAX_BROADCAST_ROWS if max_broadcast_rows is None else max_broadcast_rows
    if limit > 0 and small.count() <= limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def look_up(generated: DataFrame, listed: DataFrame, on) -> DataFrame:
    """Inner join of ``generated`` rows, such as every place of every text, with a ``listed`` table.

    Generated rows repeat their text and so shrink to little in a shuffle. Adaptive execution
    would take them for a small side and broadcast them at full size through the driver. Only
    ``listed`` may be broadcast, after a count; beyond the bound both sides are sorted and merged.
    """
    fits = listed.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    return generated.join(F.broadcast(listed) if fits else listed.hint("merge"), on)


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes; nothing is run)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


# How much larger the big side must be (by the planner's estimate) before its
# rows are first narrowed to the keys of a small side.
BIG_TO_SMALL_RATIO = 4


def narrowed_to_keys(big: DataFrame, small_keys: DataFrame, on: list[str], max_broadcast_keys: int | None = None) -> DataFrame:
    """``big`` semi-joined to the distinct ``small_keys`` when that pays off, else ``big``.

    When ``big`` is estimated to be much larger and ``small_keys`` holds a
    counted, bounded number of keys, the keys are broadcast and ``big`` is only
    scanned and filtered, never shuffled. The result is the same either way for
    a join of ``big`` with the small side on ``on``.
    """
    limit = MAX_BROADCAST_ROWS if max_broadcast_keys is None else max_broadcast_keys
    keys = small_keys.select(*on).distinct()
    if limit > 0 and estimated_bytes(big) >= BIG_TO_SMALL_RATIO * estimated_bytes(keys):
        if keys.limit(limit + 1).count() <= limit:
            return big.join(F.broadcast(keys), on, "left_semi")
    return big
