"""Quality classifier that compares how well two dictionaries compress a text.

One zstandard dictionary is built from good labelled texts and one from bad ones. A text
is compressed with both; the difference of the two sizes, divided by the text's own size,
says which kind it resembles. A text that repeats itself shrinks to almost nothing with
either, so the size it shrinks to is the second input. A logistic curve fitted on other
labelled texts turns both into the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

# Bounds of the labelled sample that reaches the driver.
SAMPLE_PER_CLASS, SAMPLE_BYTES, LEAST_TEXTS = 1500, 24 << 20, 32
LONG_TEXT_BYTES = 16_384
DICTIONARY_BYTES = 112_640
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]  # of the two inputs, then the constant

    def inputs(self, texts: list[bytes]) -> np.ndarray:
        """Per text: the normalised size difference (bad less good dictionary), and the log of how far it shrinks."""
        import zstandard

        sizes = []
        for content in (self.bad, self.good):
            packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(content))
            sizes.append(np.array([len(packer.compress(t)) for t in texts], dtype=float))
        length = np.array([len(t) for t in texts], dtype=float) + 20.0
        return np.stack([(sizes[0] - sizes[1]) / length, np.log((sizes[0] + sizes[1]) / length)], axis=1)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        *slopes, constant = self.weights
        if not self.good:
            return np.full(len(texts), 1.0 / (1.0 + np.exp(-constant)))
        return 1.0 / (1.0 + np.exp(-np.clip(self.inputs(texts) @ np.array(slopes) + constant, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> tuple[float, ...]:
    """Slopes and constant by Newton's method; ``ridge`` keeps separable data finite."""
    centre, scale = x.mean(axis=0), np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    columns = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    penalty = np.array([ridge] * x.shape[1] + [1e-9])
    beta = np.zeros(columns.shape[1])
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(columns @ beta, -30, 30)))
        gradient = columns.T @ (weight * (y - p)) / weight.sum() - penalty * beta
        hessian = (columns * (weight * p * (1 - p))[:, None]).T @ columns / weight.sum() + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    slopes = beta[:-1] / scale
    return (*slopes.tolist(), float(beta[-1] - slopes @ centre))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """At most ``SAMPLE_PER_CLASS`` whole texts and ``SAMPLE_BYTES`` of each class.

    The rows are picked by a hash of their id, texts up to ``LONG_TEXT_BYTES`` before longer
    ones, and each class has at least ``LEAST_TEXTS`` if it has so many. Each row keeps how
    many rows of its class it stands for in ``weight``.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    totals = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    sizes = docs.where("text IS NOT NULL").groupBy("doc_id").agg(F.max(F.octet_length("text")).alias("size")).join(known, "doc_id")
    chosen = []
    for quality in (0, 1):
        order = [F.col("size") > LONG_TEXT_BYTES, F.xxhash64("doc_id"), F.col("doc_id")]
        held = 0
        for i, row in enumerate(sizes.where(F.col("quality") == quality).orderBy(*order).limit(SAMPLE_PER_CLASS).collect()):
            held += row["size"]
            if held > SAMPLE_BYTES and i >= LEAST_TEXTS:
                break
            chosen.append((row["doc_id"], quality))
    draws = docs.sparkSession.createDataFrame(chosen, StructType([docs.schema["doc_id"], StructField("quality", IntegerType())]))
    picked = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(draws), "doc_id").dropDuplicates(["doc_id"]).toPandas()
    share = picked.groupby("quality")["doc_id"].transform("size")
    return picked.assign(weight=picked["quality"].map(totals) / share).sort_values("doc_id", ignore_index=True)


def fit(docs: DataFrame, labels: DataFrame) -> CompressionModel:
    """Build both dictionaries from half of the sample and the curve from the other half.

    Without labelled texts of both classes the model gives every text the share of good
    labels (0.5 when there are none).
    """
    import zstandard

    sample = labelled_sample(docs, labels)
    content = [t.encode() for t in sample["text"]]
    learning = np.arange(len(sample)) % 2 == 0
    quality = sample["quality"].to_numpy()
    parts = [[t for t, a, q in zip(content, learning, quality) if a and q == wanted and t] for wanted in (1, 0)]
    if min(map(len, parts)) < 8:
        total = float(sample["weight"].sum())
        good = float(sample.loc[sample["quality"] == 1, "weight"].sum())
        share = (good + 0.5) / (total + 1.0)
        return CompressionModel(b"", b"", (0.0, 0.0, float(np.log(share / (1 - share)))))
    dictionaries = [zstandard.train_dictionary(DICTIONARY_BYTES, part).as_bytes() for part in parts]
    rest = ~learning
    x = CompressionModel(*dictionaries, ()).inputs([t for t, a in zip(content, rest) if a])
    return CompressionModel(*dictionaries, fit_logistic(x, quality[rest].astype(float), sample["weight"].to_numpy()[rest]))


def score(docs: DataFrame, model: CompressionModel, keep: list[str], text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of every row and ``score``, the probability that its text is good.

    Whole texts are compressed; a null text scores like an empty one. ``keep`` must not
    hold a column named ``score``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*keep, F.col(text_column).alias("_text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(len(keep)).to_pylist()]
            found = pa.array(shared.value.scores(texts), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], found], names=[*keep, "score"])

    return rows.mapInArrow(scored, StructType([*rows.schema.fields[: len(keep)], StructField("score", DoubleType())]))
