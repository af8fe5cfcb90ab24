"""Toxicity: a character n-gram linear classifier on naive Bayes log-count ratios.

A text's features are the distinct runs of 3 to 6 characters of its lower-cased form. Each
is scaled by its log-count ratio (how much more often toxic training texts hold it), and a
logistic regression weighs the scaled features. Only presence counts, so one insult in a
very long text weighs as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.labelled import in_fold, labelled_rows, sigmoid
from eventflow.session import ship_package
from eventflow.sources.tables import read_table

LENGTHS = (3, 4, 5, 6)
#: Characters hashed at a time, so that a very long text needs no more memory than this.
SLICE = 1 << 18
TABLE_BITS = 20
THRESHOLD = 0.3
#: Labelled rows used for fitting.
MAX_TRAINING_ROWS = 2000
MAX_FEATURES = 20_000


def ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """64-bit hashes of the character n-grams of ``text``, slice by slice, repeats included."""
    padded = " " + text.lower() + " "
    for start in range(0, len(padded), SLICE):
        part = padded[start:start + SLICE + max(LENGTHS) - 1]
        chars = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
        rolled = np.zeros(len(chars), np.uint64)
        for n in range(1, max(LENGTHS) + 1):
            if n > len(chars):
                break
            size = len(chars) - n + 1
            rolled = (rolled[:size] + chars[n - 1:] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            rolled ^= rolled >> np.uint64(29)
            if n in LENGTHS:
                # An n-gram that starts in the overlap belongs to the next slice.
                yield rolled[:SLICE]


@dataclass(frozen=True)
class ToxicityModel:
    """The hashes and weights of the features, no two of which share a slot of the lookup table."""

    names: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Each slot's hash and weight, made where texts are scored: the features alone travel."""
        tags, weights = np.zeros(1 << TABLE_BITS, np.uint64), np.zeros(1 << TABLE_BITS)
        slots = self.names >> np.uint64(64 - TABLE_BITS)
        tags[slots], weights[slots] = self.names, self.weights
        return tags, weights

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic; a null text counts as empty."""
        found = []
        tags, weights = self.table
        for hashes in ngram_hashes(text or ""):
            slots = hashes >> np.uint64(64 - TABLE_BITS)
            found.append(slots[tags[slots] == hashes])
        slots = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        return float(sigmoid(weights[slots].sum() + self.bias))


def fit(sample: list[tuple[str, int]], penalty: float = 1e-3, steps: int = 300) -> ToxicityModel:
    """Fit on (text, 0 or 1) pairs. Without both classes, every text scores the class's share."""
    labels = np.array([y for _, y in sample], dtype=float)
    if not len(labels) or labels.min() == labels.max():
        share = (labels.sum() + 0.5) / (len(labels) + 5)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    # Useful features appear in several toxic texts; in the others only these are looked up.
    distinct = lambda text: np.unique(np.concatenate(list(ngram_hashes(text))))
    names, in_toxic = np.unique(np.concatenate([distinct(t) for t, y in sample if y]), return_counts=True)
    keep = in_toxic >= min(3, int(labels.sum()))
    names, in_toxic = names[keep], in_toxic[keep].astype(float)
    rows, columns = [], []
    for i, (text, _) in enumerate(sample):
        hashes = distinct(text)
        at = np.searchsorted(names, hashes)
        at = at[names[np.minimum(at, len(names) - 1)] == hashes] if len(names) else at[:0]
        columns.append(at.astype(np.int32))
        rows.append(np.full(len(at), i, np.int32))
    row, column = np.concatenate(rows), np.concatenate(columns)
    n_toxic, n_clean = labels.sum(), (1 - labels).sum()
    in_clean = np.bincount(column, minlength=len(names)) - in_toxic
    toxic_rate, clean_rate = (in_toxic + 0.5) / (n_toxic + 1), (in_clean + 0.5) / (n_clean + 1)
    ratio = np.log(toxic_rate / clean_rate)
    # How far apart the two rates are, in standard errors.
    spread = np.abs(toxic_rate - clean_rate) / np.sqrt(toxic_rate / n_toxic + clean_rate / n_clean)
    order = np.lexsort((names, -spread))[:MAX_FEATURES]
    slots = names[order] >> np.uint64(64 - TABLE_BITS)
    chosen = np.sort(order[np.unique(slots, return_index=True)[1]])  # one feature a slot: the best
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[column] >= 0
    row, column, ratio = row[used], place[column[used]], ratio[chosen]
    weights, bias, rate = np.zeros(len(chosen)), float(np.log(n_toxic / n_clean)), np.ones(len(chosen) + 1)
    for _ in range(steps):  # gradient steps, each weight with its own rate (Adagrad)
        margin = np.bincount(row, (weights * ratio)[column], len(labels)) + bias
        error = (sigmoid(margin) - labels) / len(labels)
        gradient = np.append(ratio * np.bincount(column, error[row], len(chosen)) + penalty * weights, error.sum())
        rate += (1000 * gradient) ** 2
        step = 100 * gradient / np.sqrt(rate)
        weights, bias = weights - step[:-1], bias - step[-1]
    return ToxicityModel(names[chosen], weights * ratio, float(bias))


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The probability in 0 to 1 that each text is toxic."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on labelled rows outside the held-out quarter (crc32 of the id mod 4 is 2).

    The sample is bounded, so one task fits the model; only the model reaches the driver.
    """
    ship_package(docs.sparkSession)
    known = labels.where(~in_fold(F.col("doc_id"), 4, 2))

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist())]
        model = fit(rows)
        yield pa.RecordBatch.from_pydict({"names": [model.names.tobytes()], "weights": [model.weights.tobytes()], "bias": [model.bias]})

    found = labelled_rows(docs, known, "toxic", max_rows).coalesce(1).mapInArrow(fitted, "names binary, weights binary, bias double").first()
    if found is None:
        return fit([])
    return ToxicityModel(np.frombuffer(found.names, np.uint64), np.frombuffer(found.weights), found.bias)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity: doc_id, held_out, score, predicted (1 from 0.3 up).

    Null and empty texts score as a text without features. Repeated rows are scored each.
    """
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", toxicity_score(spark, model, F.col("text")).alias("score"))
    return scored.select("doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores below the threshold, all columns kept."""
    return docs.where(toxicity_score(docs.sparkSession, model, F.col("text")) < THRESHOLD)
