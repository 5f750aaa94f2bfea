"""Near-duplicate embeddings: every pair of one label with a cosine of 0.93 or more.

Vectors are compared tile by tile. All dimensions are first rotated onto the principal
axes, so the leading ones carry most of each product. A tile pair adds up the leading
dimensions, bounds what the others can still add by the lengths of the remaining parts,
and goes on only with pairs that can reach the threshold. Pairs that pass are decided by
the cosine of the original vectors in double precision.

Equal vectors are compared once and counted as often as they occur. Tiles are built by
size, so a label of any size is many tiles, and a tile pair reports one row for each
vector with a link, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.graph import connected_components
from ledgerlake.llm.storage import stored

THRESHOLD = 0.93
TILE_ROWS = 1024
STEP = 16


def usable(vector: str = "embedding") -> str:
    """SQL: the vector exists, is not zero and holds finite numbers only."""
    finite = f"forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    return f"coalesce({finite} AND exists({vector}, x -> x != 0), false)"


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an array column (all of one length) as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the axes of most variance first, from all unit vectors."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column(0).to_numpy()
            for n in np.unique(lengths):
                rows = matrix(batch.column(1).filter(pa.array(lengths == n)))
                rows /= np.linalg.norm(rows, axis=1, keepdims=True)
                total[int(n)] = total.get(int(n), 0.0) + rows.T @ rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([m.ravel() for m in total.values()], pa.list_(pa.float64()))], names=["n", "m"]
        )

    def add(table: pa.Table) -> pa.Table:
        total = matrix(table.column("m").combine_chunks()).sum(axis=0)
        return pa.table({"n": table.column("n")[:1], "m": pa.array([total], pa.list_(pa.float64()))})

    sums = vectors.select(F.size("embedding").alias("n"), "embedding").mapInArrow(moments, "n int, m array<double>")
    found = sums.groupBy("n").applyInArrow(add, "n int, m array<double>").collect()
    return {r["n"]: np.linalg.eigh(np.array(r["m"]).reshape(r["n"], r["n"]))[1][:, ::-1] for r in found}


def linked_matrix(x: np.ndarray, y: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the pairs of ``x`` and ``y`` whose cosine reaches the threshold."""
    length_x, length_y = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    u, v = (x / length_x[:, None]) @ axes, (y / length_y[:, None]) @ axes
    # length of what is left of each vector after its first k rotated dimensions
    rest_u, rest_v = (np.sqrt(np.cumsum(w[:, ::-1] ** 2, axis=1)[:, ::-1]) for w in (u, v))
    dims = u.shape[1]
    first = min(STEP, dims)
    product = u[:, :first] @ v[:, :first].T
    bound = product + np.outer(rest_u[:, first], rest_v[:, first]) if first < dims else product
    i, j = np.nonzero(bound >= threshold - 1e-9)
    partial = product[i, j]
    for start in range(first, dims, STEP):
        end = min(start + STEP, dims)
        partial = partial + np.einsum("ij,ij->i", u[i, start:end], v[j, start:end])
        most = partial + (rest_u[i, end] * rest_v[j, end] if end < dims else 0.0)
        alive = most >= threshold - 1e-9
        i, j, partial = i[alive], j[alive], partial[alive]
    exact = np.einsum("ij,ij->i", x[i], y[j]) / (length_x[i] * length_y[j])
    return i[exact >= threshold], j[exact >= threshold]


def smallest_linked(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each id, the smallest id reachable through the links (i, j) between them."""
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, before[i])
        if (before == root).all():
            return root


def tile_links(classes: DataFrame, threshold: float) -> DataFrame:
    """``node``, ``links`` and ``root`` per tile pair: how many vectors a class links to there,
    and the smallest class it reaches there."""
    spark = classes.sparkSession
    axes = spark.sparkContext.broadcast(principal_axes(classes))
    group = ["label", F.size("embedding").alias("dims")]
    tiles_of = F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles")
    counts = classes.groupBy(*group).agg(tiles_of)
    placed = classes.withColumn("dims", F.size("embedding")).join(F.broadcast(counts), ["label", "dims"])
    placed = placed.withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))

    def join_up(table: pa.Table) -> pa.Table:
        columns = table.combine_chunks()
        parts = [columns.column(c).combine_chunks() for c in ("node", "copies", "embedding")]
        packed = [parts[0].to_numpy().tobytes(), parts[1].to_numpy().tobytes(), matrix(parts[2]).tobytes()]
        return pa.table({c: columns.column(c)[:1] for c in ("label", "dims", "tiles", "tile")} | {c: pa.array([p], pa.binary()) for c, p in zip("ncv", packed)})

    label = classes.schema["label"].dataType.simpleString()
    schema = f"label {label}, dims int, tiles int, tile int, n binary, c binary, v binary"
    tiles = stored(placed.groupBy("label", "dims", "tile").applyInArrow(join_up, schema), "tiles")
    # each tile names the tiles it meets: itself and those after it
    pairs = tiles.select("label", "dims", "tile", F.explode(F.sequence("tile", F.col("tiles") - 1)).alias("other"))
    pairs = pairs.repartition(F.xxhash64("label", "dims", "tile", "other"))
    one = tiles.select("label", "dims", "tile", *[F.col(c).alias(f"{c}1") for c in "ncv"])
    two = tiles.select("label", "dims", F.col("tile").alias("other"), *[F.col(c).alias(f"{c}2") for c in "ncv"])
    both = pairs.join(one, ["label", "dims", "tile"]).join(two, ["label", "dims", "other"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, copies = ([np.frombuffer(row[f"{c}{k}"], dtype=np.int64) for k in (1, 2)] for c in "nc")
                x, y = (np.frombuffer(row[f"v{k}"]).reshape(-1, row["dims"]) for k in (1, 2))
                i, j = linked_matrix(x, y, axes.value[row["dims"]], threshold)
                if row["tile"] == row["other"]:
                    i, j = i[i < j], j[i < j]
                    nodes, weights, at = ids[0], copies[0], 0
                else:
                    nodes, weights, at = np.concatenate(ids), np.concatenate(copies), len(x)
                links = np.bincount(i, weights[j + at], len(nodes)) + np.bincount(j + at, weights[i], len(nodes))
                found = links > 0
                root = smallest_linked(nodes, i, j + at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[found]), pa.array(links[found].astype(np.int64)), pa.array(root[found])], names=["node", "links", "root"]
                )

    wide = both.select("dims", "tile", "other", *[f"{c}{k}" for c in "ncv" for k in (1, 2)])
    return wide.mapInArrow(compare, "node long, links long, root long")


def near_duplicate_vectors(rows: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links and groups of all vectors (``vec_id``, ``embedding``, ``label``).

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest vec_id reachable by links, itself included) and ``kept`` (the vector stands for
    its group). Vectors without a label, of different length, null, zero or with components
    that are null or not finite link with nothing. Repeated rows link with each other.
    """
    text = F.to_json(F.struct("embedding"))
    valid = F.expr(f"label IS NOT NULL AND {usable()}")
    keyed = rows.select("vec_id", "label", "embedding", valid.alias("valid"), F.xxhash64("embedding").alias("k1"), F.crc32(text).alias("k2"))
    grouped = keyed.where("valid").groupBy("label", "k1", "k2").agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    # numbered once the rows are stored, so every later read sees the same numbers
    classes = stored(grouped, "vectors").withColumn("node", F.monotonically_increasing_id())
    classes = stored(classes, "vectors")
    found = stored(tile_links(classes, threshold), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = classes.select("label", "k1", "k2", "copies", "first_id", "node").join(links, "node", "left").join(groups, "node", "left")
    known = known.withColumn("root", F.coalesce("root", "node"))
    smallest = known.groupBy("root").agg(F.min("first_id").alias("smallest"))
    known = known.join(smallest, "root").select("label", "k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "smallest")
    valid_rows = keyed.where("valid").join(known, ["label", "k1", "k2"]).select("vec_id", "n_links", F.col("smallest").alias("component_id"))
    alone = keyed.where("NOT valid").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return valid_rows.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
