"""Mix sources by temperature and realise the weights as passes over permuted blocks.

A source with a share p of all tokens gets a weight in proportion to p ** exponent. An
exponent of 1 keeps the natural mix and 0 makes all sources equal. The exponent is found by
bisection: the flattest mix that repeats no source more than allowed, or the one with a
wanted entropy.

The token budget is the smallest that shows every document once. A source's part of it is
a number of whole passes over its documents and a rest. The rest takes the source's blocks
in a permuted order, and documents of the last block one by one, until it is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.operators.joins import join_small

MAX_REPEATS = 2.0
BLOCKS = 4096
BYTES_PER_TOKEN = 4
EXPONENTS_PER_PASS = 16


def estimated_tokens(text: Column) -> Column:
    """About four UTF-8 bytes to a token, and one for the end of the text."""
    return (F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN) + 1).cast("long")


def exponent_for_repeats(smallest: float, largest: float, max_repeats: float) -> float:
    """The smallest exponent at which the rarest source is repeated at most ``max_repeats`` times."""
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        if (largest / smallest) ** (1 - middle) > max_repeats:
            low = middle
        else:
            high = middle
    return high


def exponent_for_entropy(sources: DataFrame, total: float, entropy: float) -> float:
    """The exponent whose weights have the wanted entropy (in nats), or the nearest in 0 .. 1.

    Entropy falls as the exponent grows. Each pass over the sources tries several exponents,
    which bisects the interval several times.
    """
    low, high = 0.0, 1.0
    for _ in range(6):
        tried = [low + (high - low) * i / EXPONENTS_PER_PASS for i in range(1, EXPONENTS_PER_PASS)]
        share = F.col("source_tokens") / total
        sums = [F.struct(F.sum(share**x), F.sum(share**x * F.log(share) * x)) for x in tried]
        found = sources.agg(*sums).first()
        enough = [x for x, (mass, logs) in zip(tried, found) if math.log(mass) - logs / mass >= entropy]
        low, high = max([low, *enough]), min([high, *[x for x in tried if x not in enough]])
    return (low + high) / 2


def mix(
    docs: DataFrame,
    source_column: str = "source",
    key_column: str = "doc_id",
    text_column: str = "text",
    max_repeats: float = MAX_REPEATS,
    entropy: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Every document as often as its source's weight asks for, at least once.

    Keeps the input's columns and adds ``mix_tokens``, ``mix_epoch`` (0 for the first pass)
    and ``mix_position`` (0 to 1): rows sorted by it show all sources at their weights from
    start to end. Input columns of these names are replaced. Rows without a source form a
    source of their own; equal rows are separate documents; an empty table stays empty.
    With ``entropy`` the mix aims for that entropy and ``max_repeats`` still holds.
    """
    docs = docs.drop("mix_tokens", "mix_epoch", "mix_position")
    block = F.pmod(F.xxhash64(key_column, F.crc32(F.coalesce(F.col(text_column), F.lit(""))), F.lit(seed)), F.lit(BLOCKS))
    measured = docs.select(F.col(source_column).alias("_source"), estimated_tokens(F.col(text_column)).alias("t"), block.alias("_block"))
    blocks = measured.groupBy("_source", "_block").agg(F.sum("t").alias("t"))
    blocks = stored(blocks, "source-blocks")
    sources = blocks.groupBy("_source").agg(F.sum("t").alias("source_tokens"))
    total, smallest, largest = sources.agg(F.sum("source_tokens"), F.min("source_tokens"), F.max("source_tokens")).first()
    exponent = exponent_for_repeats(smallest or 1, largest or 1, max_repeats)
    if entropy is not None and total:
        exponent = max(exponent, exponent_for_entropy(sources, float(total), entropy))

    # passes over a source: 1 for the largest, up to max_repeats for the smallest
    passes = F.pow(F.lit(float(largest or 1)) / F.col("source_tokens"), F.lit(1 - exponent))
    order = F.xxhash64("_source", "_block", F.lit(seed + 1))
    before = Window.partitionBy("_source").orderBy("_order", "_block").rowsBetween(Window.unboundedPreceding, -1)
    plan = blocks.withColumn("source_tokens", F.sum("t").over(Window.partitionBy("_source"))).withColumn("_passes", passes)
    plan = plan.withColumn("_order", order).withColumn("_before", F.coalesce(F.sum("t").over(before), F.lit(0)))
    rest = (F.col("_passes") - F.floor("_passes")) * F.col("source_tokens")
    plan = plan.withColumn("_room", rest - F.col("_before"))
    # the block in which the rest runs out
    cut = plan.where("_room >= 0").groupBy("_source", "_passes").agg(F.max(F.struct("_order", "_block", "_room")).alias("_cut"))

    rows = docs.withColumns({"mix_tokens": estimated_tokens(F.col(text_column)), "_block": block})
    # one row for each source: a planner that doesn't know how few they are would shuffle all texts
    rows = join_small(rows, cut.withColumnRenamed("_source", "_of"), F.col(source_column).eqNullSafe(F.col("_of")), "inner")
    place = F.struct(F.xxhash64(source_column, "_block", F.lit(seed + 1)), "_block")
    edge = F.struct("_cut._order", "_cut._block")
    whole = F.floor("_passes").cast("int")
    extra = rows.where(F.col("_block") == F.col("_cut._block"))
    running = Window.partitionBy("_of").orderBy(F.xxhash64(key_column, "mix_tokens", F.lit(seed + 2))).rowsBetween(Window.unboundedPreceding, 0)
    extra = extra.withColumn("_used", F.sum("mix_tokens").over(running)).where("_used <= _cut._room").drop("_used")
    repeated = rows.withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.when(place < edge, whole).otherwise(whole - 1))))
    mixed = repeated.unionByName(extra.withColumn("mix_epoch", whole))
    uniform = F.pmod(F.xxhash64(key_column, "mix_tokens", "mix_epoch", F.lit(seed + 3)), F.lit(1 << 30)) / float(1 << 30)
    position = F.least((F.col("mix_epoch") + uniform) / F.col("_passes"), F.lit(1.0))
    return mixed.select(*docs.columns, "mix_tokens", "mix_epoch", position.alias("mix_position"))
