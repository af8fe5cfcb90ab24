"""Vector compression: each vector becomes a few one-byte codes, one for each of its parts.

Every part position has a codebook, whose entries move to the mean of their parts round by round.
The nearest entry is found with fixed pivots (LAESA). Each part's distances to the pivots are
computed once and stored beside it. In each round, a part and an entry can't be nearer to each other
than their distances to any one pivot differ. These bounds order the entries and rule most of them
out; what remains is compared exactly, in whole numbers.

Only codebooks and their sums, whose size is fixed by the parameters, pass through Spark's driver.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.storage import stored
from eventflow.session import ship_package
from eventflow.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
PIVOTS = 8
#: Components are whole multiples of one in SCALE.
SCALE = 1024
#: Vectors compared at a time.
BLOCK_ROWS = 1024


def distances(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distances of every row to every other row."""
    return np.sqrt(np.stack([((some - other) ** 2).sum(axis=1) for other in others], axis=1).astype(np.float64))


def spread_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` entries, each the farthest from those before."""
    chosen = [0]
    nearest = distances(entries, entries[:1])[:, 0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of each part's nearest entry, ties to the lower index."""
    known = distances(entries, pivots)
    bounds = np.zeros((len(parts), len(entries)))
    for pivot in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, pivot, None] - known[None, :, pivot]), out=bounds)
    # Below what rounding could have added, so that no entry is ruled out wrongly.
    bounds = np.maximum(bounds * (1 - 1e-9) - 1e-15 * (to_pivots.max() + known.max()), 0) ** 2
    order = bounds.argsort(axis=1)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    index = np.full(len(parts), len(entries))
    start, size = 0, 1
    while start < len(entries):
        open_ = np.flatnonzero(bounds[np.arange(len(parts)), order[:, start]] <= best)
        if not len(open_):
            break
        tried = order[open_, start:start + size]
        exact = ((parts[open_, None, :] - entries[tried]) ** 2).sum(axis=2)
        least = exact.min(axis=1)
        at = np.where(exact == least[:, None], tried, len(entries)).min(axis=1)
        better = (least < best[open_]) | ((least == best[open_]) & (at < index[open_]))
        best[open_[better]], index[open_[better]] = least[better], at[better]
        start, size = start + size, size * 4
    return index, best


def blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows with their values as an array of vectors x parts x components."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(at, BLOCK_ROWS)
            yield rows, rows.column("values").flatten().to_numpy().reshape(rows.num_rows, -1, width)


class Codebooks:
    """The entries of every part position (parts x entries x components) and the fixed pivots."""

    def __init__(self, entries: np.ndarray, pivots: np.ndarray):
        self.entries, self.pivots = entries, pivots
        self.width = entries.shape[2]

    def to_pivots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row with the distances of its parts to the pivots."""
        for rows, values in blocks(batches, self.width):
            found = np.stack([distances(values[:, p], self.pivots[p]) for p in range(len(self.entries))], axis=1)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(list(found.reshape(len(values), -1)), pa.list_(pa.float64()))],
                                             [*rows.schema.names, "to_pivots"])

    def assigned(self, rows: pa.RecordBatch, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) for each vector and part."""
        known = rows.column("to_pivots").flatten().to_numpy().reshape(len(values), len(self.entries), -1)
        found = [nearest_entries(values[:, p], known[:, p], self.entries[p], self.pivots[p]) for p in range(len(self.entries))]
        return np.stack([i for i, _ in found], axis=1), np.stack([d for _, d in found], axis=1)

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One task's sums of the parts of each entry."""
        totals, counts = np.zeros_like(self.entries), np.zeros(self.entries.shape[:2], np.int64)
        for rows, values in blocks(batches, self.width):
            for part, entry in enumerate(self.assigned(rows, values)[0].T):
                np.add.at(totals[part], entry, values[:, part])
                counts[part] += np.bincount(entry, minlength=counts.shape[1])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(entry, pa.int64()), pa.array(counts[part, entry]),
                                          pa.array(list(totals[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    def codes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values in blocks(batches, self.width):
            entry, squared = self.assigned(rows, values)
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), pa.array(["".join(f"{e:02x}" for e in code) for code in entry.tolist()], pa.string()),
                 pa.array(squared.sum(axis=1))], ["row", "code", "error"])

    def moved(self, table: DataFrame) -> Codebooks:
        """Every used entry at the mean of its parts, rounded down."""
        sums = table.select("values", "to_pivots").mapInArrow(self.sums, "part long, entry long, n long, sums array<long>")
        means = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(self.width)])
        entries = self.entries.copy()
        for part, entry, n, *total in means.collect():  # at most parts x entries rows
            entries[part, entry] = [s // n for s in total]
        return Codebooks(entries, self.pivots)


def whole_vectors(rows: DataFrame, parts: int) -> tuple[DataFrame, int]:
    """(row, values) of vectors without null or non-finite components, in whole multiples of 1 / SCALE, and
    the components of a part. Shorter vectors are filled up with zeros."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    typed = rows.select(F.struct("*").alias("row"), F.col("embedding").cast("array<double>").alias("vector")).where(finite)
    width = max(1, -(-(typed.agg(F.max(F.size("vector"))).first()[0] or 0) // parts))
    # Numbers so large that a squared distance would not fit 64 bits are held at the limit.
    limit = math.isqrt((1 << 60) // (parts * width))
    value = lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(float(limit))), F.lit(-float(limit)))).cast("long")
    filled = F.concat(F.transform("vector", value), F.array_repeat(F.lit(0).cast("long"), F.lit(parts * width) - F.size("vector")))
    return typed.select("row", filled.alias("values")), width


def compress(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(row, code, error) for every usable row of ``rows`` (vec_id, embedding and any others, kept in ``row``),
    and the codebooks (parts x entries x components).

    ``code`` holds two hexadecimal digits for each part, ``error`` the squared distance between the vector
    and what its code stands for. The codebooks start with the vectors of the smallest ids (one entry for
    each vector if there are fewer), equal ids by their values. Vectors that are null or hold null or
    non-finite components are left out. Repeated rows are coded each.
    """
    ship_package(rows.sparkSession)
    table, width = whole_vectors(rows, parts)
    first = table.orderBy(F.col("row.vec_id").asc_nulls_last(), "values").limit(entries).select("values").collect()
    start = np.array([r["values"] for r in first], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    if not first:
        return table.select("row", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), start
    books = Codebooks(start, np.stack([spread_pivots(part, PIVOTS) for part in start]))
    known = table.mapInArrow(books.to_pivots, table.withColumn("to_pivots", F.array(F.lit(0.0))).schema)
    table = stored(known, "vectors")
    for _ in range(rounds):
        books = books.moved(table)
    coded = table.mapInArrow(books.codes, table.select("row", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema)
    return coded, books.entries


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable vector, the error summed over each label, and a hash of the codebooks.

    Vectors without a label are summed together. A sum that does not fit 64 bits is null.
    """
    coded, books = compress(read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"))
    coded = stored(coded.select("row.vec_id", "row.label", "code", "error"), "codes")
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
