"""Word counting over lines of text.

``word_count`` is the map-side-combined count of every token. The approximate forms keep
bounded memory per task: HyperLogLog++ for the vocabulary size, and a Misra-Gries summary
per partition for heavy hitters, so the full vocabulary is never shuffled for them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventflow.functions.tokens import tokens
from eventflow.session import ship_package


def tokenize(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """One row per token: id, pos (0-based INT), token."""
    return lines.select(id_col, F.posexplode(tokens(F.col(line_col))).alias("pos", "token"))


def words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per token occurrence: ``word``."""
    return lines.select(F.explode(tokens(F.col(line_col))).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """word, count over all lines; partial counts are combined before the shuffle."""
    return words(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """rank, word, count of the ``k`` largest counts; ties by word in code-point order.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps k rows).
    """
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "count")


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01, line_col: str = "line") -> DataFrame:
    """tokens (exact) and distinct_words (HyperLogLog++, relative std. error ``rsd``)."""
    return words(lines, line_col).agg(
        F.count(F.lit(1)).alias("tokens"),
        F.approx_count_distinct("word", rsd).alias("distinct_words"))


def _misra_gries(capacity: int):
    """mapInArrow function: a Misra-Gries summary of the ``word`` column of one partition.

    Keeps at most ``capacity`` counters; each kept count undercounts by at most
    n / (capacity + 1) for a partition of n tokens. Batches are counted with Arrow, then
    merged into the summary.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary: dict[str, int] = {}
        for batch in batches:
            counted = pc.value_counts(batch.column("word"))
            values = counted.field("values").to_pylist()
            counts = counted.field("counts").to_pylist()
            for word, n in zip(values, counts):
                summary[word] = summary.get(word, 0) + n
            if len(summary) > capacity:
                cut = sorted(summary.values(), reverse=True)[capacity]
                summary = {w: c - cut for w, c in summary.items() if c > cut}
        yield pa.RecordBatch.from_pydict(
            {"word": list(summary.keys()), "count": list(summary.values())},
            schema=pa.schema([("word", pa.string()), ("count", pa.int64())]))

    return run


def approx_top_words(lines: DataFrame, k: int = 100, epsilon: float = 1e-4,
                     line_col: str = "line") -> DataFrame:
    """Heavy hitters: at most ``k`` (word, count) with count within epsilon * tokens.

    Each partition keeps a Misra-Gries summary of ceil(1/epsilon) counters; summaries are
    summed per word (at most partitions x counters rows are shuffled) and the top ``k``
    estimates are returned. Estimates never exceed the true count.
    """
    ship_package(lines.sparkSession)
    capacity = int(math.ceil(1.0 / epsilon))
    summaries = words(lines, line_col).mapInArrow(_misra_gries(capacity), "word STRING, count BIGINT")
    merged = summaries.groupBy("word").agg(F.sum("count").alias("count"))
    return top_words(merged, k).select("word", "count")
