"""Exact near-duplicate groups: a similarity join in the metric space of Jaccard distance.

Two texts are linked when their sets of five-word shingles have a Jaccard similarity of
0.8 or more.

1. Pivots. Linked sets must share one of their rarest shingles (the prefix rule). The smallest
   document with a shingle among its rarest fifth becomes the pivot of all documents that
   have it there too. Documents at distance 1 from each other, nearly all of a corpus, thus
   never meet. Rareness comes from counts over the whole corpus.
2. Regions. A document belongs to the region of every pivot it has, so linked documents share
   a region. A region of bounded size is compared inside one task: first by short sketches,
   which bound the distance from below, then by the texts of those the sketches leave.
3. Windows. A larger region is dealt to several cells, each with a copy of the pivot, which
   links most of a group of copies and gives every document's distance from the pivot. By the
   triangle inequality, linked documents differ there by at most the distance limit. Those
   not yet in the region's largest group are compared with all others inside that window,
   again in cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import slices
from ledgerlake.llm.graph import connected_components
from ledgerlake.llm.storage import stored

WORDS = 5
SIMILAR_PERCENT = 80
COUNTERS, BLOCKS = 1 << 20, 64
# Beyond this many nodes, their texts are found by a shuffle instead of a broadcast.
BROADCAST_NODES = 2_000_000
# A cell is what one task compares at once.
CELL_NODES, CELL_SHINGLES = 1_000, 1_000_000
MATRIX_COLUMNS = 4_096
# Distances from a pivot are told in tenths; linked documents lie at most so many bands apart.
BANDS = 2
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles.

    Words stand between ASCII white space, with A-Z lower-cased. Fewer than five words are
    one shingle; no words give none.
    """
    import xxhash

    words = (text or "").encode().lower().split()  # bytes: ASCII rules only
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = max(1, len(words) - WORDS + 1)
    total = np.full(n, np.uint64(min(len(words), WORDS)))
    for i in range(min(WORDS, len(words))):
        total += hashes[i : i + n] * MIX[i]
    total ^= total >> np.uint64(32)
    total *= MIX[0]
    return np.unique(total ^ (total >> np.uint64(29)))


def sketch(found: np.ndarray) -> np.ndarray:
    """How many of the shingles fall to each counter; a longer text has more counters.

    Two sketches differ, in sum, by no more than the number of shingles that only one text has.
    """
    width = 1 << max(6, (len(found) // 16).bit_length())
    return np.bincount((found & np.uint64(width - 1)).astype(np.int64), minlength=width)


def survey(texts: DataFrame) -> DataFrame:
    """One pass over all texts: the size and sketch of each shingle set, and how common shingles are.

    Rows with a ``node`` give its ``size`` and ``sketch``. Rows with a ``block`` hold one task's share of the
    corpus-wide shingle counts, kept in a fixed number of counters.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in slices(batches, 2):
            found = [np.zeros(0, dtype=np.uint64), *map(shingles, batch.column(2).to_pylist())]
            total += np.bincount((np.concatenate(found) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
            sizes = pa.array(map(len, found[1:]), pa.int32())
            sketches = pa.array([sketch(own).astype("<u2").tobytes() for own in found[1:]], pa.binary())
            nothing = pa.nulls(len(batch))
            columns = [batch.column(0), batch.column(1), sizes, sketches, nothing.cast(pa.int32()), nothing.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=names)
        parts = [part.astype("<u4").tobytes() for part in np.split(total, BLOCKS)]
        nothing = [pa.nulls(BLOCKS).cast(kind) for kind in (pa.binary(), pa.int64(), pa.int32(), pa.binary())]
        yield pa.RecordBatch.from_arrays([*nothing, pa.array(range(BLOCKS), pa.int32()), pa.array(parts, pa.binary())], names=names)

    names = ["node", "short", "size", "sketch", "block", "counts"]
    schema = "node binary, short long, size int, sketch binary, block int, counts binary"
    return texts.select("node", "short", "text").mapInArrow(measure, schema)


def rareness(surveyed: DataFrame) -> np.ndarray:
    """A coarse level for each counter, from rare to common; equal shingles always rank alike."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, dtype="<u4").astype(np.int64) for x in table.column("counts").to_pylist())
        level = np.floor(4 * np.log2(total + 1)).astype(np.uint8)
        return pa.table({"block": table.column("block")[:1], "counts": pa.array([level.tobytes()], pa.binary())})

    shares = surveyed.where("block IS NOT NULL").select("block", "counts")
    found = sorted(shares.groupBy("block").applyInArrow(add, shares.schema).collect())
    return np.concatenate([np.frombuffer(row["counts"], dtype=np.uint8) for row in found])


def region_rows(texts: DataFrame, levels: np.ndarray) -> DataFrame:
    """One row for each document and each of its rarest shingles: enough that two linked
    documents meet in one. ``rest`` counts the document's shingles from this one on, rarest
    first: two documents whose first common shingle this is share no more than that."""
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()  # copies of a text are one node, told once for each task
        for batch in slices(batches, 1):
            found: list[tuple[np.ndarray, int]] = []
            told: list[int] = []
            for i, (node, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                if node in seen:
                    continue
                seen.add(node)
                own = shingles(text)
                keep = len(own) - -(-SIMILAR_PERCENT * len(own) // 100) + 1 if len(own) else 0
                rank = np.lexsort((own, shared.value[(own % np.uint64(COUNTERS)).astype(np.int64)]))[:keep]
                found.append((own[rank].view(np.int64), len(own)))
                told.append(i)
            if found:
                kept = [len(regions) for regions, _ in found]
                short = batch.column(2).take(pa.array(np.repeat(told, kept)))
                sizes = np.repeat(np.array([size for _, size in found], dtype=np.int32), kept)
                rest = sizes - np.concatenate([np.arange(n, dtype=np.int32) for n in kept])
                columns = [pa.array(np.concatenate([regions for regions, _ in found])), short, pa.array(sizes), pa.array(rest)]
                yield pa.RecordBatch.from_arrays(columns, names=["region", "short", "size", "rest"])

    return texts.select("node", "text", "short").mapInArrow(rows, "region long, short long, size int, rest int")


def may_link(sketches: list[np.ndarray]) -> np.ndarray:
    """Which of the documents may be linked with another one, as far as their sketches tell."""
    found = np.zeros(len(sketches), dtype=bool)
    widths = np.array(list(map(len, sketches)))
    for width in np.unique(widths).tolist():
        # the sizes of linked documents are so close that their sketches are at most twice as wide
        own, wider = np.nonzero(widths == width)[0], np.nonzero(widths == 2 * width)[0]
        members = np.concatenate([own, wider])
        table = np.array([sketches[i].reshape(-1, width).sum(axis=0) for i in members], dtype=np.int32)
        sizes = table.sum(axis=1)
        for i in range(min(len(own), len(members) - 1)):
            apart = np.abs(table[i + 1 :] - table[i]).sum(axis=1)
            near = (100 + SIMILAR_PERCENT) * apart <= (100 - SIMILAR_PERCENT) * (sizes[i + 1 :] + sizes[i])
            if near.any():
                found[members[i]] = True
                found[members[i + 1 :][near]] = True
    return found


def likely_members(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """The members of regions without those that no other member of the region can be linked with.

    Long texts share rare shingles by chance, and the more so the larger the corpus. Their
    sketches tell them apart without moving the texts. Regions of several cells stay whole.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told(kept: list[tuple]) -> pa.RecordBatch:
            columns = zip(*kept) if kept else [[]] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["pivot", "short", "size"])

        def likely(held: list[tuple]) -> list[tuple]:
            near = may_link([np.frombuffer(row[3], dtype="<u2") for row in held])
            return [row[:3] for row, stays in zip(held, near.tolist()) if stays]

        types = [pa.int64(), pa.int64(), pa.int32()]
        held: list[tuple] = []
        kept: list[tuple] = []
        for part in slices(batches, 3):
            for row in zip(*(column.to_pylist() for column in part.columns)):
                if held and held[0][0] != row[0]:
                    kept += likely(held)
                    held = []
                held.append(row)
            yield told(kept)
            kept = []
        yield told(likely(held))

    placed = members.join(region_parts(members), "pivot")
    small = placed.where("parts = 1").select("pivot", "short", "size").join(sketches, "short").select("pivot", "short", "size", "sketch")
    small = small.repartition("pivot").sortWithinPartitions("pivot").mapInArrow(compare, "pivot long, short long, size int")
    return small.union(placed.where("parts > 1").select("pivot", "short", "size")).distinct()


def linked_pairs(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which of the shingle sets are linked with each other, and every set's distance from the first.

    Shingles that many sets hold are counted by a matrix product, the others pair by pair.
    """
    n = len(sets)
    sizes = np.array(list(map(len, sets)), dtype=np.int64)
    owner = np.repeat(np.arange(n), sizes)
    _, ids, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = max(8, n // 16)
    common = np.zeros((n, n), dtype=np.int64)
    dense = held[ids] >= often
    place = np.cumsum(held >= often) - 1
    for start in range(0, int((held >= often).sum()), MATRIX_COLUMNS):
        columns = place[ids] - start
        own = dense & (columns >= 0) & (columns < MATRIX_COLUMNS)
        block = np.zeros((n, MATRIX_COLUMNS), dtype=np.float32)
        block[owner[own], columns[own]] = 1
        common += (block @ block.T).astype(np.int64)
    few = np.nonzero(~dense & (held[ids] > 1))[0]
    few = few[np.argsort(ids[few], kind="stable")]
    few_ids, few_owner = ids[few], owner[few]
    for step in range(1, often):
        same = np.nonzero(few_ids[:-step] == few_ids[step:])[0]
        if not len(same):
            break
        found = np.bincount(few_owner[same] * n + few_owner[same + step], minlength=n * n).reshape(n, n)
        common += found + found.T
    both = sizes[:, None] + sizes[None, :]
    near = 100 * common >= SIMILAR_PERCENT * (both - common)
    return near, 1 - common[0] / (both[0] - common[0])


def smallest_linked(near: np.ndarray) -> np.ndarray:
    """The smallest member that each member reaches by links."""
    root = np.arange(len(near))
    while True:
        least = np.minimum(np.where(near, root[None, :], len(near)).min(axis=1), root)
        least = least[least]
        if (least == root).all():
            return root
        root = least


def compared(cells: DataFrame, texts: DataFrame, by: str) -> DataFrame:
    """Compare the members of every cell with each other.

    ``cells`` has ``cell``, a document's ``node`` or ``short`` (``by``), and ``pivot``, which is
    null unless distances from it are wanted. Returns ``node`` with a ``root`` it is linked with, or with its distance (``far``)
    from ``pivot``.
    """
    names = ["node", "root", "pivot", "far"]

    def links(rows: list[tuple]) -> tuple[list, ...]:
        # the pivot, if any, comes first
        rows.sort(key=lambda row: (row[4] != row[2], row[1]))
        nodes, pivot = [row[1] for row in rows], rows[0][2]
        near, far = linked_pairs([shingles(row[3]) for row in rows])
        found = [(nodes[i], nodes[r], None, None) for i, r in enumerate(smallest_linked(near).tolist()) if i != r]
        if pivot is not None:
            found += [(node, None, pivot, d) for node, d in zip(nodes, far.tolist())]
        return found

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found) if found else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        types = [pa.binary(), pa.binary(), pa.int64(), pa.float64()]
        held: list[tuple] = []
        found: list[tuple] = []
        for part in slices(batches, 3):
            for row in zip(*(column.to_pylist() for column in part.columns)):
                if held and held[0][0] != row[0]:
                    found += links(held) if len(held) > 1 else []
                    held = []
                held.append(row)
            if len(found) > 10_000:
                yield told(found)
                found = []
        yield told(found + (links(held) if len(held) > 1 else []))

    whole = cells.join(texts, by).select("cell", "node", "pivot", "text", "short")
    return whole.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "node binary, root binary, pivot long, far double")


def region_parts(members: DataFrame) -> DataFrame:
    """How many cells of bounded size the region of each ``pivot`` needs (``parts``)."""
    region = members.groupBy("pivot").agg(F.count("*").alias("n"), F.sum("size").alias("total"))
    return region.select("pivot", F.greatest(F.ceil(F.col("n") / CELL_NODES), F.ceil(F.col("total") / CELL_SHINGLES)).cast("int").alias("parts"))


def linked_groups(members: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``root`` of all linked nodes, from the members of the pivots' regions."""
    placed = members.join(region_parts(members), "pivot")
    # the pivot of a region with several cells is copied to each of them
    own = F.array(F.pmod(F.xxhash64("short"), "parts").cast("int"))
    everywhere = F.when((F.col("short") == F.col("pivot")) & (F.col("parts") > 1), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(own)
    cells = placed.select("short", "pivot", "parts", F.explode(everywhere).alias("part"))
    cells = cells.select("short", F.xxhash64("pivot", "part").alias("cell"), F.when(F.col("parts") > 1, F.col("pivot")).alias("pivot"))
    first = stored(compared(cells, texts, "short"), "compared")
    links = first.where("root IS NOT NULL").select(F.col("node").alias("a"), F.col("root").alias("b"))
    groups = stored(connected_components(links), "groups")

    # Regions with several cells: who is not in the region's largest group yet meets all others
    # whose distance from the pivot allows a link.
    spread = first.where("pivot IS NOT NULL").select("pivot", "node", F.floor(F.col("far") * 10).cast("int").alias("band")).distinct()
    spread = spread.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    spread = stored(spread, "regions")
    main = spread.groupBy("pivot", "root").count().groupBy("pivot").agg(F.max_by("root", "count").alias("main"))
    outside = spread.join(main, "pivot").where("root != main").select("pivot", "band", "node")
    if outside.isEmpty():
        return groups
    half = CELL_NODES // 2
    blocks = [side.groupBy("pivot", "band").agg(F.ceil(F.count("*") / half).cast("int").alias("parts")) for side in (outside, spread)]
    pair = blocks[0].toDF("pivot", "band", "parts").join(blocks[1].toDF("pivot", "other_band", "other_parts"), "pivot")
    pair = pair.where(F.abs(F.col("band") - F.col("other_band")) <= BANDS)
    pair = pair.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("other_part", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1)))
    pair = stored(pair.withColumn("cell", F.xxhash64("pivot", "band", "part", "other_band", "other_part")), "cells")
    searching = outside.join(pair, ["pivot", "band"]).where(F.pmod(F.xxhash64("node"), "parts") == F.col("part"))
    found = spread.withColumnRenamed("band", "other_band").join(pair, ["pivot", "other_band"]).where(F.pmod(F.xxhash64("node"), "other_parts") == F.col("other_part"))
    cells = searching.select("node", "cell").union(found.select("node", "cell")).distinct().withColumn("pivot", F.lit(None).cast("long"))
    more = compared(cells, texts, "node").select(F.col("node").alias("a"), F.col("root").alias("b"))
    return stored(connected_components(links.union(more)), "groups")


def text_node(text: Column) -> Column:
    """Texts are told apart by a 128-bit hash."""
    return F.unhex(F.md5(text))


def document_nodes(docs: DataFrame, key_column: str, text_column: str) -> DataFrame:
    """Key, text and ``node`` of every row. Equal texts are one node.

    ``short`` is a shorter hash for the search of candidates, where a clash only adds some.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(key_column).alias("key"), text_node(text).alias("node"), F.xxhash64(text).alias("short"), text.alias("text"))


def node_groups(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The shingle count of every node (``node``, ``n_shingles``), and ``node`` and ``root`` of linked ones."""
    surveyed = stored(survey(texts), "survey")
    rows = region_rows(texts, rareness(surveyed))
    # The smallest document of those that share a rare shingle is their pivot. Most regions hold
    # two documents by chance, and their sizes and the shingle's place show that they can't be linked.
    pivots = rows.groupBy("region").agg(
        F.min("short").alias("pivot"), F.max("short").alias("last"), F.count("*").alias("n"), F.sum("size").alias("total"), F.min("rest").alias("rest")
    )
    pivots = pivots.where("pivot != last").where(f"n > 2 OR rest * {100 + SIMILAR_PERCENT}L >= total * {SIMILAR_PERCENT}")
    members = stored(rows.join(pivots.select("region", "pivot"), "region").select("pivot", "short", "size").distinct(), "members")
    # a clash of two texts' short hashes leaves both sketches, and so only adds candidates
    sketches = surveyed.where("node IS NOT NULL").select("short", "sketch").distinct()
    members = stored(likely_members(members, sketches), "likely")
    sizes = surveyed.where("node IS NOT NULL").groupBy("node").agg(F.first("size").cast("long").alias("n_shingles"))
    grouped = members.select("short").distinct()
    if grouped.count() <= BROADCAST_NODES:
        grouped = F.broadcast(grouped)
    whole = stored(texts.join(grouped, "short", "left_semi").groupBy("node", "short").agg(F.first("text").alias("text")), "texts")
    return sizes, linked_groups(members, whole)


def near_duplicates(docs: DataFrame, key_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The near-duplicate group of every row.

    Returns the key, ``n_shingles`` and ``component_id``, the smallest key among all rows
    reachable by links. Rows with equal texts are linked; a null text or one without words
    has no shingles and is linked with nothing. Null keys are never the smallest unless a
    group has no other.
    """
    texts = document_nodes(docs, key_column, text_column)
    sizes, groups = node_groups(texts)
    known = texts.select("key", "node").join(sizes, "node").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = known.where("n_shingles > 0").groupBy("root").agg(F.min("key").alias("smallest"))
    component = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("key"))
    found = known.join(smallest, "root", "left")
    return found.select(F.col("key").alias(key_column), "n_shingles", component.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest key, with all its columns.

    Rows without words stay. Only rows that have a copy are shuffled.
    """
    texts = document_nodes(docs, key_column, text_column)
    sizes, groups = node_groups(texts)
    rows = texts.groupBy("node").agg(F.min("key").alias("key"), F.count("*").alias("copies"))
    known = rows.join(sizes.where("n_shingles > 0"), "node").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # a group's survivor is its node with the smallest key; nulls sort last
    best = known.groupBy("root").agg(F.min(F.struct(F.col("key").isNull(), "key", "node")).alias("best"), F.sum("copies").alias("rows"))
    grouped = known.join(best.where("rows > 1"), "root")
    decided = stored(grouped.select(F.col("node").alias("_node"), (F.col("node") == F.col("best.node")).alias("_stays")), "decisions")
    if decided.count() <= BROADCAST_NODES:
        decided = F.broadcast(decided)
    marked = docs.withColumn("_node", text_node(F.coalesce(F.col(text_column), F.lit("")))).join(decided, "_node", "left")
    whole = F.struct(*[F.col(c) for c in docs.columns])
    first = F.min_by(whole, F.struct(F.col(key_column).isNull(), key_column)).alias("row")
    single = marked.where("_stays IS NULL").select(*docs.columns)
    return single.union(marked.where("_stays").groupBy("_node").agg(first).select("row.*"))
