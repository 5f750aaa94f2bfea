"""Score texts by the likelihood of their subword lattice.

A word can be cut into pieces of an existing vocabulary in many ways. The model gives every
piece a probability and sums over all cuts, by a forward recursion over the word's
characters in log space, so a score does not depend on one chosen segmentation. Piece
probabilities start from the vocabulary's own scores and are updated with how often the
pieces occur in the training texts.

The lattice is worked out once for each distinct word, not for each occurrence. The most
frequent words (a fixed number of bounded length) are sent to all tasks; the others are
joined by a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

FREQUENT_WORDS, FREQUENT_WORD_BYTES = 300_000, 64
COUNTED_WORDS = 400_000  # distinct words a task gathers before it passes their counts on
WORD_START = "▁"


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters between ASCII white space, with A-Z lower-cased, as UTF-8."""
    return (text or "").encode().lower().split()


@cache
def vocabulary(model_file: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word``, ``n`` (occurrences in training texts) over all texts; ``docs`` has ``text`` and ``learned``."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

        found: Counter[bytes] = Counter()
        for batch in batches:
            for text, learned in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                if learned:
                    found.update(words)
                else:
                    found.update(dict.fromkeys((w for w in words if w not in found), 0))
                if len(found) > COUNTED_WORDS:
                    yield told()
                    found.clear()
        yield told()

    return docs.select("text", "learned").mapInArrow(gather, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def piece_log_probabilities(words: DataFrame, texts: int, model_file: str) -> tuple[dict[str, float], float]:
    """Natural log probability of every piece, and of the end of a text."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model_file)
        total = np.zeros(pieces.get_piece_size())
        for batch in batches:
            cut = pieces.encode(batch.column(0).to_pylist(), num_threads=1)
            weights = np.repeat(batch.column(1).to_numpy().astype(float), [len(ids) for ids in cut])
            total += np.bincount(np.fromiter((i for ids in cut for i in ids), dtype=np.int64, count=len(weights)), weights, len(total))
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "n"])

    seen = words.where("n > 0").select("word", "n").mapInArrow(tally, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n"))
    pieces = vocabulary(model_file)
    size = pieces.get_piece_size()
    scores = np.array([pieces.get_score(i) for i in range(size)])
    # the vocabulary orders its pieces by score: a piece's prior falls with its rank
    prior = 1.0 / (10.0 + np.argsort(np.argsort(-scores, kind="stable")))
    mass = prior / prior.sum() * size
    for row in seen.collect():
        mass[row["piece"]] += row["n"]
    total = mass.sum() + texts + 1.0
    usable = [i for i in range(size) if not pieces.is_control(i) and not pieces.is_unknown(i)]
    return {pieces.id_to_piece(i): math.log(mass[i] / total) for i in usable}, math.log((texts + 1.0) / total)


@dataclass
class Lattice:
    """Marginal probability of words over all their segmentations."""

    pieces: dict[str, float]

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.pieces))

    def character(self, c: str) -> float:
        """A character outside the vocabulary is spelled in bytes."""
        return sum(self.pieces[f"<0x{b:02X}>"] for b in c.encode())

    def log_probability(self, word: str) -> float:
        text = WORD_START + word
        reached = [0.0]  # log probability of all cuts of the first i characters
        for end in range(1, len(text) + 1):
            ways = []
            for start in range(max(0, end - self.longest), end):
                piece = self.pieces.get(text[start:end])
                if piece is not None:
                    ways.append(reached[start] + piece)
            if text[end - 1] not in self.pieces:
                ways.append(reached[end - 1] + self.character(text[end - 1]))
            best = max(ways)
            reached.append(best if len(ways) == 1 else best + math.log(sum(math.exp(w - best) for w in ways)))
        return reached[-1]


def with_lattice(words: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Add ``lattice``, the log10 probability of each word."""
    shared = words.sparkSession.sparkContext.broadcast(pieces)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(shared.value)
        for batch in batches:
            found = [lattice.log_probability(w) / math.log(10) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], names=["word", "n", "lattice"])

    return words.select("word", "n").mapInArrow(score, "word string, n long, lattice double")


def score_texts(docs: DataFrame, learned: Column, model_file: str, key_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text with a model of those for which ``learned`` is true.

    Returns the key and

    * ``n_tokens``: words and one end; ``n_known``: those that occur in training texts
    * ``train_tokens``: tokens of all training texts
    * ``base_score``: log10 probability with add-one counts of whole words
    * ``score``: log10 probability of the text in the subword lattice

    A null text is an empty one: its only token is the end. Repeated rows are scored each.
    """
    texts = docs.select(F.col(key_column).alias("key"), F.col(text_column).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    counts = stored(word_counts(texts), "word-counts")
    training = texts.where("learned").count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    total, distinct = total + training, distinct + (training > 0)
    pieces, end = piece_log_probabilities(counts, training, model_file)
    words = stored(with_lattice(counts, pieces), "words")

    unit = math.log10(total + distinct + 1)
    short = words.where(F.octet_length("word") <= FREQUENT_WORD_BYTES)
    frequent = short.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(frequent.to_pydict())
    ends = (1 if training else 0, math.log10(training + 1) - unit, end / math.log(10))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {w.encode(): i for i, w in enumerate(shared.value["word"])}
        n = np.array(shared.value["n"], dtype=float)
        columns = np.stack([n > 0, np.log10(n + 1) - unit, np.array(shared.value["lattice"], dtype=float)], axis=1)
        context = TaskContext.get()
        numbers = count((context.partitionId() if context else 0) << 40)
        for batch in batches:
            sizes, sums, rare = [], [], []
            for text in batch.column(1).to_pylist():
                found = words_of(text)
                at = np.fromiter((place.get(w, -1) for w in found), dtype=np.int64, count=len(found))
                sizes.append(len(found) + 1)
                sums.append(columns[at[at >= 0]].sum(axis=0) + ends)
                rare.append([found[i] for i in np.nonzero(at < 0)[0]])
            known, base, lattice = np.array(sums, dtype=float).reshape(-1, 3).T
            arrays = [pa.array([next(numbers) for _ in sizes], pa.int64()), batch.column(0), pa.array(sizes, pa.int64())]
            arrays += [pa.array(known.astype(np.int64)), pa.array(base), pa.array(lattice), pa.array(rare, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    names = ["row", "key", "n_tokens", "n_known", "base", "lattice", "rare"]
    key = texts.schema["key"].dataType.simpleString()
    schema = f"row long, key {key}, n_tokens long, n_known long, base double, lattice double, rare array<string>"
    partial = stored(texts.select("key", "text").mapInArrow(score, schema), "scores")
    others = partial.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row")
    others = others.agg(
        F.sum(F.when(F.col("n") > 0, 1).otherwise(0)).alias("more_known"),
        F.sum(F.log10(F.col("n") + 1) - unit).alias("more_base"),
        F.sum("lattice").alias("more_lattice"),
    )
    zero = F.lit(0)
    return partial.drop("rare").join(others, "row", "left").select(
        F.col("key").alias(key_column),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("lattice") + F.coalesce("more_lattice", zero)).alias("score"),
    )
