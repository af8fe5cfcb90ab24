"""Quality: a small convolutional network over bytes, in numpy.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it. Learned filters
slide over each chunk, the largest response of each filter is kept, and a linear layer turns
these into the chunk's score. The mean chunk score gives one probability for the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.labelled import in_fold, labelled_sample, sigmoid
from eventflow.session import ship_package
from eventflow.sources.tables import read_table

WIDTH = 5
FILTERS = 8
CHUNK = 256
#: Chunks start this far apart, so neighbours share a quarter.
STEP = 192
#: Chunks held at once when a long text is scored.
BLOCK = 256
#: Labelled rows used for fitting, each with all of its text.
MAX_TRAINING_ROWS = 2000


def chunks(data: np.ndarray, first: int = 0, count: int | None = None) -> np.ndarray:
    """Chunks ``first`` .. of the bytes; the last one is filled up with zeros."""
    total = n_chunks(len(data))
    count = total - first if count is None else min(count, total - first)
    part = data[first * STEP:(first + count - 1) * STEP + CHUNK]
    padded = np.zeros((count - 1) * STEP + CHUNK, np.uint8)
    padded[:len(part)] = part
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


def n_chunks(n_bytes: int) -> int:
    return 1 + max(0, -(-(n_bytes - CHUNK) // STEP))


@dataclass
class QualityModel:
    """filters[k, byte] holds each filter's weight for that byte at its k-th place."""

    filters: np.ndarray
    shift: np.ndarray
    output: np.ndarray
    bias: float

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Filter responses at every place: chunks x places x filters."""
        places = rows.shape[1] - WIDTH + 1
        total = self.filters[0][rows[:, :places]]
        for k in range(1, WIDTH):
            total += self.filters[k][rows[:, k:k + places]]
        return total

    def score(self, text: str | None) -> float:
        """Probability that ``text`` has quality label 1; a null text counts as empty."""
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
        total, n = 0.0, n_chunks(len(data))
        for first in range(0, n, BLOCK):
            pooled = self.responses(chunks(data, first, BLOCK)).max(axis=1)
            total += float((np.maximum(pooled + self.shift, 0) @ self.output).sum())
        return float(sigmoid(np.float64(total / n + self.bias)))


def fit(sample: list[tuple[str, int]], epochs: int = 4, seed: int = 7) -> QualityModel:
    """Fit on (text, 0 or 1) pairs by Adam on shuffled batches of all their chunks.

    Both classes weigh the same in total, and so do all texts of a class, however long.
    """
    rng = np.random.default_rng(seed)
    model = QualityModel(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
                         np.zeros(FILTERS, np.float32), rng.normal(0, 0.5, FILTERS).astype(np.float32), 0.0)
    labels = np.array([y for _, y in sample], dtype=np.float32)
    if not len(labels) or labels.min() == labels.max():
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        model.output[:], model.bias = 0, float(np.log(share / (1 - share)))
        return model
    found = [chunks(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)) for text, _ in sample]
    sizes = np.array([len(f) for f in found])
    x, y = np.concatenate(found), np.repeat(labels, sizes)
    of_class = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    weight = (np.repeat(of_class / sizes, sizes) * len(x)).astype(np.float32)
    parts = [model.filters, model.shift, model.output, np.zeros(1, np.float32)]
    first, second, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for batch in (order[i:i + 64] for i in range(0, len(order), 64)):
            seen = model.responses(x[batch])
            best = seen.argmax(axis=1)
            hidden = np.maximum(np.take_along_axis(seen, best[:, None], 1)[:, 0] + parts[1], 0)
            error = (sigmoid(hidden @ parts[2] + parts[3][0]) - y[batch]) * weight[batch] / len(batch)
            back = error[:, None] * parts[2] * (hidden > 0)
            gradients = [np.zeros_like(parts[0]), back.sum(0), hidden.T @ error, np.array([error.sum()])]
            for k in range(WIDTH):  # only the place of the largest response learns
                np.add.at(gradients[0][k], (np.take_along_axis(x[batch], best + k, 1), np.arange(FILTERS)), back)
            step += 1
            for p, g, m, v in zip(parts, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    model.bias = float(parts[3][0])
    return model


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """The probability in 0 to 1 that each text is of good quality."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(text)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit on labelled rows outside the held-out third (crc32 of the id mod 3 is 1)."""
    known = labels.where(~in_fold(F.col("doc_id"), 3, 1))
    return fit(labelled_sample(docs, known, "quality", max_rows))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality: doc_id, held_out, score, predicted (1 from 0.5 up).

    Null and empty texts score as one chunk of zeros. Repeated rows are scored each.
    """
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", quality_score(spark, model, F.col("text")).alias("score"))
    return scored.select("doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
