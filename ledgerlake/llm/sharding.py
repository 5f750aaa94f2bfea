"""Place rows in shards by descending a weighted hash tree: region, rack, shard.

Every shard draws a number from the row's key and its own place in the tree, scaled by its
weight. A rack draws the largest of its shards' numbers and a region the largest of its
racks', which gives each subtree a chance in proportion to its weight; at each level the
largest draw wins. A change of weights therefore moves rows only into shards that gained
weight or out of those that lost some, and a new shard takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

SHARDS_PER_RACK, RACKS_PER_REGION = 4, 3

# A tree node is a shard number or a dict of named children.
Tree = dict


def even_tree(shards: int) -> Tree:
    """Shards of weight 1, four to a rack and three racks to a region."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        tree.setdefault(f"region{rack // RACKS_PER_REGION}", {}).setdefault(f"rack{rack}", {})[f"shard{shard}"] = (shard, 1.0)
    return tree


def weight(node) -> float:
    return node[1] if isinstance(node, tuple) else sum(weight(child) for child in node.values())


def best_draw(key: Column, node, path: str = "") -> Column:
    """The largest draw in a subtree of positive weight, with its shard."""
    if isinstance(node, tuple):
        shard, share = node
        # ln(u) / weight is largest for each shard with a chance in proportion to its weight
        uniform = (F.call_function("shiftrightunsigned", F.xxhash64(key, F.lit(path)), F.lit(11)) + 1) / F.lit(2.0**53)
        return F.struct((F.log(uniform) / share).alias("draw"), F.lit(shard).alias("shard"))
    draws = [best_draw(key, child, f"{path}/{name}") for name, child in node.items() if weight(child) > 0]
    return F.array_max(F.array(*draws))


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` falls to; leaves of the tree are (shard, weight)."""
    return best_draw(key, tree)["shard"]


def with_slots(rows: DataFrame, shard_column: str = "shard", slot_column: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without a gap.

    The rows are stored once; each stored block numbers its own rows of a shard and the
    blocks' counts give where each block starts, so no task sees a whole shard.
    """
    fixed = stored(rows.drop(slot_column), "shards").select(
        F.struct("*").alias("_document"),
        F.col(shard_column).alias("_shard"),
        F.spark_partition_id().alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    group = ["_shard", "_block"]
    numbered = fixed.withColumn("_within", F.row_number().over(Window.partitionBy(*group).orderBy("_row")))
    counts = fixed.groupBy(*group).count()
    earlier = Window.partitionBy("_shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*group, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    return numbered.join(starts, group).select("_document.*", (F.col("_start") + F.col("_within") - 1).alias(slot_column))


def assign_shards(docs: DataFrame, shards: int, key_column: str = "doc_id") -> DataFrame:
    """Place every document: the key and the shard count decide.

    Returns the documents with all their columns and ``shard``, ``slot`` (0, 1, ... inside
    the shard) and ``grown_shard``, the shard once there is one more of them; these replace
    columns of the same name. Null keys are one key like any other, and repeated rows each
    get a slot.
    """
    key = F.col(key_column)
    return with_slots(docs.withColumns({"shard": shard_of(key, even_tree(shards)), "grown_shard": shard_of(key, even_tree(shards + 1))}))
