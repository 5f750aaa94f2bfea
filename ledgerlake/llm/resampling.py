"""Importance resampling: draw the documents of a corpus that look most like a target set.

Every run of one to ``words`` consecutive words is a feature and falls into one of a fixed
number of buckets. A document's weight adds up how much more common its buckets are among
the target texts than in the corpus. A random term that depends on the key alone turns the
highest scores into a draw in proportion to the weights, without replacement.

The draw is a parallel sort by regular sampling: every task sorts its own documents by score,
rows at regular places of these runs give the splitters, the pieces between two splitters are
brought together and merged, and the sizes of the pieces before it give each its first rank.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ledgerlake.llm.batches import slices
from ledgerlake.llm.storage import stored

# Bytes between words become spaces and A-Z is lower-cased; bytes of other scripts stay.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
REMEMBERED_FEATURES = 600_000
# At most this many pieces lie between splitters, which come from this many regular places each.
PIECE_ROWS, MOST_PIECES, PLACES = 1_000_000, 4_000, 32


@dataclass(frozen=True)
class Features:
    """How a text becomes counts of hashed features."""

    words: int = 1
    buckets: int = 10_000


class BucketReader(dict):
    """Buckets of features; as a dictionary it remembers those of common features."""

    def __init__(self, features: Features):
        self.features = features

    def __missing__(self, feature: bytes) -> int:
        bucket = zlib.crc32(feature) % self.features.buckets
        if len(self) < REMEMBERED_FEATURES:
            self[feature] = bucket
        return bucket

    def read(self, text: str | None) -> tuple[int, np.ndarray]:
        """The number of words, and the bucket of every feature, repeats included."""
        words = (text or "").encode().translate(WORD_BYTES).split()
        found = list(map(self.__getitem__, words))
        for n in range(2, self.features.words + 1):
            found.extend(self[b" ".join(words[i : i + n])] for i in range(len(words) - n + 1))
        return len(words), np.array(found, dtype=np.int64)


def bucket_counts(texts: DataFrame, features: Features, text_column: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts. Tasks send one row of counts each."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, total = BucketReader(features), np.zeros(features.buckets, dtype=np.int64)
        for part in slices(batches, 0):
            for text in part.column(0).to_pylist():
                total += np.bincount(reader.read(text)[1], minlength=features.buckets)
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = texts.select(text_column).mapInArrow(tally, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(features.buckets, dtype=np.int64)
    total[found["bucket"].to_numpy(dtype=np.int64)] = found["n"].to_numpy(dtype=np.int64)
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, rounded down."""
    size = len(corpus)
    t, s, all_t, all_s = target.tolist(), corpus.tolist(), int(target.sum()), int(corpus.sum())
    return np.array([math.floor(1000 * math.log((t[i] + 1) * (all_s + size) / ((s[i] + 1) * (all_t + size)))) for i in range(size)], dtype=np.int64)


def chance(key: object, seed: int) -> int:
    """The random term of a document, from its key and the seed alone."""
    drawn = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def weighted(docs: DataFrame, key: str, text: str, gains: np.ndarray, features: Features, seed: int, least_words: int) -> DataFrame:
    """Add ``n_features``, ``weight``, ``score`` and whether the row can be drawn (``open``)."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    key_place, text_place = docs.columns.index(key), docs.columns.index(text)
    added = [StructField(c, LongType()) for c in ("n_features", "weight", "score")]
    schema = StructType([*docs.schema.fields, *added, StructField("open", BooleanType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = BucketReader(features)
        for part in slices(batches, text_place):
            read = [reader.read(t) for t in part.column(text_place).to_pylist()]
            counts = np.array([(words, len(buckets), shared.value[buckets].sum()) for words, buckets in read], dtype=np.int64).reshape(-1, 3)
            drawn = np.array([chance(k, seed) for k in part.column(key_place).to_pylist()], dtype=np.int64)
            columns = [counts[:, 1], counts[:, 2], counts[:, 2] + drawn, counts[:, 0] >= least_words]
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, columns)], names=schema.names)

    return docs.mapInArrow(score, schema)


def numbered(rows: DataFrame, group: str, column: str) -> DataFrame:
    """Number the rows of every partition in their present order, from 0 again where ``group`` changes."""
    schema = StructType([*rows.schema.fields, StructField(column, LongType())])
    at = rows.columns.index(group)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, before = None, 0
        for batch in filter(len, batches):
            groups = batch.column(at).to_numpy(zero_copy_only=False)
            starts = np.r_[True, groups[1:] != groups[:-1]]
            first = np.maximum.accumulate(np.where(starts, np.arange(len(batch)), 0))
            places = np.arange(len(batch)) - first
            if groups[0] == last:
                places[first == 0] += before
            last, before = groups[-1], int(places[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], names=schema.names)

    return rows.mapInArrow(number, schema)


def in_pieces(runs: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Add ``piece``, the number of splitters above each row's score."""
    schema = StructType([*runs.schema.fields, StructField("piece", LongType())])
    at = runs.columns.index("score")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece = np.searchsorted(splitters, -batch.column(at).to_numpy(), side="left")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(piece.astype(np.int64))], names=schema.names)

    return runs.mapInArrow(find, schema)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    features: Features = Features(),
    least_words: int = 20,
    seed: int = 2024,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words`` words, in proportion to their weights.

    Every row of ``docs`` is returned with its columns and ``n_features``, ``weight``,
    ``score`` and ``rank``: 1 for the highest score, null for rows not drawn. Columns of these
    names are replaced. Equal scores are ordered by key, null keys last.

    A null text has no features. Repeated rows count and are drawn each by itself. With no
    target texts the weights favour what is rare in the corpus. Texts are read whole; a very
    long one is held by one task at about thirty times its size.
    """
    own = [c for c in docs.columns if c not in ("n_features", "weight", "score", "rank")]
    rows = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(own)])
    key, text = f"c{own.index(key_column)}", f"c{own.index(text_column)}"
    gains = bucket_gains(bucket_counts(rows, features, text), bucket_counts(target, features, text_column))
    order = [F.desc("score"), F.asc_nulls_last(key)]

    # every task sorts its own documents
    scored = weighted(rows, key, text, gains, features, seed, least_words)
    runs = stored(numbered(scored.sortWithinPartitions(F.desc("open"), *order), "open", "place"), "sorted-runs")
    n = runs.where("open").count()
    wanted = n * percent // 100
    pieces = min(MOST_PIECES, max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n // PIECE_ROWS))
    # regular places of all runs give the splitters
    step = max(1, n // (pieces * PLACES))
    places = np.sort([-r["score"] for r in runs.where(F.col("open") & (F.col("place") % step == step // 2)).select("score").collect()])
    splitters = np.unique(places[[len(places) * i // pieces for i in range(1, pieces)]]) if len(places) else places

    # the sizes of the pieces before it give a piece its first rank
    dealt = in_pieces(runs.drop("place"), splitters)
    sizes = sorted(in_pieces(runs.where("open").select("score"), splitters).groupBy("piece").count().collect())
    ends = np.cumsum([r["count"] for r in sizes], dtype=np.int64)
    first = {r["piece"]: int(end) - r["count"] for r, end in zip(sizes, ends)}
    last = max((piece for piece, before in first.items() if before < wanted), default=-1)
    starts = docs.sparkSession.createDataFrame(list(first.items()) or [(-1, 0)], "piece long, before long")
    reached = F.col("open") & (F.col("piece") <= last)
    merged = dealt.where(reached).repartition(pieces, "piece").sortWithinPartitions("piece", *order)
    merged = numbered(merged, "piece", "place").join(F.broadcast(starts), "piece")
    rank = F.col("before") + F.col("place") + 1
    result = [*[F.col(f"c{i}").alias(c) for i, c in enumerate(own)], "n_features", "weight", "score"]
    drawn = merged.select(*result, F.when(rank <= wanted, rank).alias("rank"))
    return drawn.union(dealt.where(~reached).select(*result, F.lit(None).cast("long").alias("rank")))
