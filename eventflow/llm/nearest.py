"""Approximate nearest neighbours by cosine with a hash-prefix forest.

The rows are dealt into shards. Each shard holds a forest: for every tree, a sorted array of
long hash strings, whose bits say on which side of random planes a vector lies. A query goes
down each tree to its longest matching prefix, and then up in all trees together, one bit at
a time, until enough rows share its prefix. These are compared exactly, on the original
vectors, and the best of all shards are merged.

Shards have the same size whatever the table's, so recall does not fall as it grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.session import fresh_dir, ship_package
from eventflow.sources.tables import read_table

TREES = 32
BITS = 24
SHARD_ROWS = 8192
QUERY_ROWS = 1024
#: Rows met on the way up, counted in every tree, as a share of the shard: enough for vectors
#: that are nearly random, whose neighbours are hardly nearer than the rest.
VISITS = 1.0


def planes(size: int, seed: int = 5) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(TREES, size, BITS))


def hash_strings(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """A BITS-bit string for each tree and vector, first bit highest."""
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None] - centre
    weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
    return np.stack([(unit @ p > 0) @ weights for p in planes(vectors.shape[1])])


def build(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard's forest: its ids and vectors, and for each tree the sorted strings and their order."""
    rows = rows.sort_values("vec_id")
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    centre = (vectors / np.linalg.norm(vectors, axis=1)[:, None]).mean(axis=0)
    strings = hash_strings(vectors, centre)
    order = strings.argsort(axis=1, kind="stable")
    return pd.DataFrame({"size": rows["size"].iloc[:1], "shard": rows["shard"].iloc[:1],
                         "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()],
                         "centre": [centre.tobytes()], "order": [order.astype(np.int32).tobytes()],
                         "strings": [np.take_along_axis(strings, order, 1).astype(np.int32).tobytes()]})


def pack(rows: pd.DataFrame) -> pd.DataFrame:
    """A block of queries as one row."""
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    return pd.DataFrame({"size": rows["size"].iloc[:1], "query_ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
                         "queries": [vectors.tobytes()]})


def prefix_ranges(strings: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the rows that share each query's first ``depth`` bits lie: depth x tree x query, from and to."""
    low = np.empty((BITS + 1, *wanted.shape), np.int64)
    high = np.empty_like(low)
    for depth in range(BITS + 1):
        prefix = wanted >> (BITS - depth) << (BITS - depth)
        for tree, sorted_ in enumerate(strings):
            low[depth, tree] = np.searchsorted(sorted_, prefix[tree])
            high[depth, tree] = np.searchsorted(sorted_, prefix[tree] + (1 << (BITS - depth)))
    return low, high


def search(shard: dict, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, ids, cosines): each query's ``k`` nearest rows of the shard that the forest finds."""
    size = shard["size"]
    ids, order = np.frombuffer(shard["ids"], np.int64), np.frombuffer(shard["order"], np.int32).reshape(TREES, -1)
    vectors = np.frombuffer(shard["vectors"]).reshape(-1, size)
    strings = np.frombuffer(shard["strings"], np.int32).reshape(TREES, -1)
    queries = np.frombuffer(shard["queries"]).reshape(-1, size)
    low, high = prefix_ranges(strings, hash_strings(queries, np.frombuffer(shard["centre"])))
    met = (high - low).sum(axis=1)
    # Up together: the deepest level at which the trees hold enough rows between them.
    enough = met >= max(VISITS * len(ids), TREES * (k + 1))
    depths = np.where(enough.any(axis=0), BITS - enough[::-1].argmax(axis=0), 0)
    norms = np.linalg.norm(vectors, axis=1)
    unit = vectors / norms[:, None]
    for i, query_id in enumerate(np.frombuffer(shard["query_ids"], np.int64)):
        seen = np.zeros(len(ids), bool)
        for tree in range(TREES):
            seen[order[tree, low[depths[i], tree, i]:high[depths[i], tree, i]]] = True
        near = np.flatnonzero(seen & (ids != query_id))
        rough = unit[near] @ (queries[i] / np.linalg.norm(queries[i]))
        if len(near) > k:  # all that rounding could bring among the best
            near = near[rough >= np.partition(rough, -k)[-k] - 1e-9]
        exact = (vectors[near] * queries[i]).sum(axis=1) / (norms[near] * np.linalg.norm(queries[i]))
        best = np.lexsort((ids[near], -exact))[:k]
        yield query_id, ids[near][best], exact[best]


def usable(rows: DataFrame) -> DataFrame:
    """(vec_id, vector, size): vectors without null or non-finite numbers that are not all zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    typed = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    return (typed.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
            .withColumn("size", F.size("vector")))


def nearest(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` nearest rows: query_id, rank, vec_id, score (cosine), ties to the smaller id.

    Both tables have vec_id and embedding. A row with the query's id is no candidate, and only
    vectors of one length are compared. Unusable vectors take no part; repeated rows count once.
    """
    ship_package(rows.sparkSession)
    path = fresh_dir(rows.sparkSession, "forest")
    rows, queries = usable(rows).distinct(), usable(queries).distinct()
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    dealt.groupBy("size", "shard").applyInPandas(
        build, "size int, shard int, ids binary, vectors binary, centre binary, order binary, strings binary"
    ).write.parquet(path)
    packed = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
              .groupBy("size", "block").applyInPandas(pack, "size int, query_ids binary, queries binary"))
    # Every shard meets all queries. Their copies grow with queries times shards, which the size estimate of
    # the planner does not show, so a merge join keeps them from being broadcast through the driver.
    copies = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    meetings = copies.hint("merge").join(rows.sparkSession.read.parquet(path), ["size", "shard"])

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                found = list(search(batch.slice(at, 1).to_pylist()[0], k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]), pa.int64()),
                     pa.array(np.concatenate([i for _, i, _ in found]), pa.int64()),
                     pa.array(np.concatenate([s for _, _, s in found]), pa.float64())], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = meetings.mapInArrow(search_all, "query_id long, vec_id long, score double")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest rows of every vector whose id is divisible by 50."""
    rows = read_table(spark, data_dir, "embeddings")
    return nearest(rows, rows.where(F.col("vec_id") % 50 == 0))
