"""Mixing sources to target weights with a hypergeometric splitting tree.

The documents of each source, in a hashed order, form one stream of words that is cut into
blocks. A source's target is an exact quota of draws from its permuted blocks: whole passes
over the stream first, then part of one. A binary tree splits the quotas of all sources among
the output shards: each half of a node gets a multivariate hypergeometric share, as if the
node's draws had been shuffled and cut in two. Every shard thus holds disjoint draws in nearly
the target mixture, and only has to shuffle them locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.storage import stored
from eventflow.operators.running import running_total
from eventflow.session import fresh_dir, ship_package
from eventflow.sources.tables import read_table

BLOCK_WORDS = 256
SHARDS = 64
#: No source, and so no document, is taken more often than this.
MOST_REPEATS = 3
#: Ranges of the hashed order within a source, over which the running sum is spread.
RANGES = 4096
#: Groups of sources whose draws are split among the shards first, on the driver; each group is then
#: split among its sources in a task of its own. There may be any number of sources.
SOURCE_GROUPS = 1024
WEIGHTS = (1, 2, 3)
SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")).cast("long")


@dataclass(frozen=True)
class Quota:
    """What the mix takes of one source."""

    source: str | None
    source_size: int
    target: float
    blocks: int
    #: Whole passes over the stream; then this many permuted blocks, and this many words of the next.
    passes: int
    partial: int
    rest: int
    factor: int
    shift: int

    @property
    def draws(self) -> int:
        return self.passes * self.blocks + self.partial + (self.rest > 0)


def targets(sizes: DataFrame) -> DataFrame:
    """``sizes`` (source, size; each source once) with ``target``, the words to take of each source.

    All words are shared by weight, and no source gives more than its most repeats: what is over goes
    to the others by weight. WEIGHTS repeat over the sources in code point order, null last.
    """
    ranked = running_total(sizes.select("source", "size", F.col("source").isNull().alias("last"), F.lit(1).alias("one")),
                           ["last", "source"], "one", "number")
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), ((F.col("number") - 1) % len(WEIGHTS)).cast("int"))
    weighted = stored(ranked.select("source", "size", weight.alias("weight"), (F.col("size") * MOST_REPEATS).alias("most")), "mix-weights")
    share, full = 0.0, -1
    while True:  # as sources fill up, the share of the others grows
        fills = F.col("most") <= F.col("weight") * share
        row = weighted.agg(F.sum("size"), F.sum(F.when(fills, F.col("most"))), F.sum(F.when(~fills, F.col("weight"))), F.count_if(fills)).first()
        if row[2] is None or row[3] == full:
            break
        share, full = ((row[0] or 0) - (row[1] or 0)) / row[2], row[3]
    return weighted.select("source", "size", F.least(F.col("most").cast("double"), F.col("weight") * F.lit(share)).alias("target"))


def quota(source: str | None, size: int, target: float, block: int, rng: np.random.Generator) -> Quota:
    """The draws that take ``target`` words, to the word, from a stream of ``size`` words."""
    blocks, wanted = max(1, -(-size // block)), round(target)
    factor = next(a for a in rng.integers(1, min(1 << 20, 2 * blocks + 2), 10_000).tolist() + [1] if math.gcd(a, blocks) == 1)
    shift = int(rng.integers(blocks))
    passes = wanted // size if size else 0
    left = wanted - passes * size
    # The stream's last block is short; it counts once its place in the permutation is reached.
    short, place = blocks * block - size, (factor * (blocks - 1) + shift) % blocks
    partial = left // block
    if partial > place:
        partial = max(place + 1, (left + short) // block)
    elif partial == place and left - place * block >= block - short:
        partial += 1
    rest = left - partial * block + short * (partial > place)
    return Quota(source, size, target, blocks, passes, partial, rest, factor, shift)


def log_factorials_apart(n: int, step: int) -> float:
    """log((n + step)! / n!) for large n, without the rounding of two large logarithms."""
    a, b = n + 1.0, n + 1.0 + step
    return step * math.log(a) + (b - 0.5) * math.log1p(step / a) - step + (1 / b - 1 / a) / 12


def large_hypergeometric(own: int, others: int, half: int, rng: np.random.Generator) -> int:
    """How many of ``own`` are among ``half`` drawn from own and others, for numbers beyond numpy's sampler.

    Exact rejection under an envelope that holds for every log-concave distribution: flat around the
    mode, then exponential.
    """
    total = own + others
    low, high = max(0, half - others), min(own, half)
    if low == high:
        return low
    mode = min(max((half + 1) * (own + 1) // (total + 2), low), high)
    if min(mode - low, high - mode) < 1000:  # near an end, the few likely values are tried one by one
        return _near_end(own, others, half, low, high, mode, rng)
    spread = half * (own / total) * (others / total) * ((total - half) / (total - 1))
    peak = 0.9 / math.sqrt(2 * math.pi * spread)  # surely below the mode's probability
    flat = 1 + peak / 2
    while True:
        if rng.random() <= flat / (1 + flat):
            away = rng.random() * flat / peak
        else:
            away = (flat + rng.standard_exponential()) / peak
        step = round(away) * (1 if rng.random() < 0.5 else -1)
        if low <= mode + step <= high:
            log_ratio = -(log_factorials_apart(mode, step) + log_factorials_apart(own - mode, -step)
                          + log_factorials_apart(half - mode, -step) + log_factorials_apart(others - half + mode, step))
            if math.log(1 - rng.random()) + min(0.0, flat - peak * away) <= log_ratio:
                return mode + step


def _near_end(own: int, others: int, half: int, low: int, high: int, mode: int, rng: np.random.Generator) -> int:
    """The same draw by adding up probabilities, relative to the mode's, outward from it until they vanish."""
    values, weights = [mode], [1.0]
    for step in (1, -1):
        at, weight = mode, 1.0
        while low <= at + step <= high and weight > 1e-18:
            x = at if step > 0 else at - 1
            ratio = ((own - x) / (x + 1)) * ((half - x) / (others - half + x + 1))
            weight, at = weight * ratio ** step, at + step
            values.append(at)
            weights.append(weight)
    return values[int(np.searchsorted(np.cumsum(weights), rng.random() * sum(weights)))]


def split_draws(draws: np.ndarray, half: int, rng: np.random.Generator) -> np.ndarray:
    """How many of each source's draws are among ``half`` drawn from all without replacement."""
    taken, rest, left = np.zeros_like(draws), int(draws.sum()), half
    for i, own in enumerate(draws.tolist()):
        others = rest - own
        draw = rng.hypergeometric if rest < 1_000_000_000 else partial(large_hypergeometric, rng=rng)
        taken[i] = n = int(draw(own, others, left)) if rest and left else 0
        rest, left = others, left - n
    return taken


def shard_draws(draws: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """The splitting tree: each source's draws in each shard (sources x shards)."""
    if shards == 1:
        return draws[:, None]
    first = shards // 2
    left = split_draws(draws, int(draws.sum()) * first // shards, rng)
    return np.concatenate([shard_draws(left, first, rng), shard_draws(draws - left, shards - first, rng)], axis=1)


PLAN_DDL = ("plan_source string, source_size long, target double, blocks long, passes long, partial long, "
            "rest long, factor long, shift long, ends array<long>")


def plan(sizes: DataFrame, shards: int, block: int, seed: int) -> DataFrame:
    """One row for each source: its quota and ``ends``, up to which of its draws each shard reaches."""
    def quotas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [quota(r["source"], r["size"], r["target"], block, np.random.default_rng([seed, r["key"] % 2**64])) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist([vars(q) | {"draws": q.draws, "part": key % SOURCE_GROUPS}
                                              for q, key in zip(found, batch.column("key").to_pylist())], schema=schema)

    names = ["source_size", "blocks", "passes", "partial", "rest", "factor", "shift", "draws", "part"]
    schema = pa.schema([("source", pa.string()), ("target", pa.float64()), *((n, pa.int64()) for n in names)])
    keyed = targets(sizes).withColumn("key", F.xxhash64("source"))
    drawn = stored(keyed.mapInArrow(quotas, "source string, target double, " + ", ".join(f"{n} long" for n in names)), "mix-quotas")
    totals = {r.part: r.draws for r in drawn.groupBy("part").agg(F.sum("draws").alias("draws")).orderBy("part").collect()}
    tree = shard_draws(np.array(list(totals.values()), np.int64), shards, np.random.default_rng(seed)) if totals else []
    shares = dict(zip(totals, tree))

    def split(rows: pa.Table) -> pa.Table:
        """The draws of one group of sources in each shard, split among its sources."""
        rows = rows.sort_by("source")
        part = rows.column("part")[0].as_py()
        rng, left, taken = np.random.default_rng([seed, part]), rows.column("draws").to_numpy(), []
        for wanted in shares[part].tolist():
            taken.append(split_draws(left, wanted, rng))
            left = left - taken[-1]
        ends = np.cumsum(taken, axis=0).T
        return (rows.drop_columns(["draws", "part"]).append_column("ends", pa.array(list(ends), pa.list_(pa.int64())))
                .rename_columns({"source": "plan_source"}).select([c.split()[0] for c in PLAN_DDL.split(", ")]))

    return stored(drawn.groupBy("part").applyInArrow(split, PLAN_DDL), "mix-plan")


def mix(docs: DataFrame, shards: int = SHARDS, block: int = BLOCK_WORDS, seed: int = 17) -> DataFrame:
    """What the mix takes of each row of ``docs`` (doc_id, text, source).

    Returns doc_id, text_hash, size, source, source_size, target and ``pieces``: an array of
    (shard, draw, from_word, n_words), one entry for each run of words taken, repeats included.
    Null and empty texts have size 0 and no pieces.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = fresh_dir(spark, "mix-sizes")
    docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", word_count(F.col("text")).alias("size")) \
        .withColumn("place", F.xxhash64("doc_id", "text_hash", F.lit(seed))).write.parquet(path)
    sizes = spark.read.parquet(path).withColumn("range", F.pmod("place", F.lit(RANGES)))
    ranges = sizes.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    quotas = plan(ranges.groupBy("source").agg(F.sum("range_size").alias("size")), shards, block, seed)
    # Where each row starts in its source's stream: the ranges before its own, then its place in that.
    before = F.sum("range_size").over(Window.partitionBy("source").orderBy("range")) - F.col("range_size")
    within = Window.partitionBy("source", "range").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    starts = ranges.select(F.col("source").alias("range_source"), F.col("range").alias("range_id"), before.alias("before"))
    placed = sizes.withColumn("within", F.sum("size").over(within) - F.col("size"))
    placed = placed.join(starts, placed["source"].eqNullSafe(F.col("range_source")) & (F.col("range") == F.col("range_id")))
    placed = placed.join(quotas, F.col("source").eqNullSafe(F.col("plan_source")))
    placed = placed.withColumn("start", F.col("before") + F.col("within"))

    def taken(number: Column) -> Column:
        """The pieces of the row in one block of the stream, for each pass."""
        position = (number * F.col("factor") + F.col("shift")) % F.col("blocks")
        first = F.greatest(number * block, F.col("start"))
        last = F.least((number + 1) * block, F.col("start") + F.col("size"))
        part = F.when(position < F.col("partial"), last).when(
            position == F.col("partial"), F.least(last, number * block + F.col("rest"))).otherwise(first)

        def piece(turn: Column) -> Column:
            draw = turn * F.col("blocks") + position
            return F.struct(F.size(F.filter("ends", lambda end: end <= draw)).alias("shard"), draw.alias("draw"),
                            (first - F.col("start")).alias("from_word"),
                            (F.when(turn < F.col("passes"), last).otherwise(part) - first).alias("n_words"))

        return F.transform(F.sequence(F.lit(0).cast("long"), F.col("passes")), piece)

    numbers = F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))
    pieces = F.filter(F.flatten(F.transform(numbers, taken)), lambda p: p["n_words"] > 0)
    pieces = F.when(F.col("size") > 0, pieces).otherwise(F.array().cast(
        "array<struct<shard:int,draw:bigint,from_word:bigint,n_words:bigint>>"))
    return placed.select("doc_id", "text_hash", "size", "source", "source_size", "target", pieces.alias("pieces"))


def shard_passages(docs: DataFrame, mixed: DataFrame, seed: int = 17) -> DataFrame:
    """The mixed texts, one row for each piece: shard, order, doc_id, source, n_words, text.

    ``order`` shuffles the draws of a shard. Rows lie sorted by it, in up to 1,024 parts for each shard.
    """
    def keyed(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"id_key": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), "no_id": F.col("doc_id").isNull()})

    # Plain equal keys, so that texts move once for both steps.
    keys = ["text_hash", "id_key", "no_id"]
    texts = keyed(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")).drop("doc_id").dropDuplicates(keys)
    joined = keyed(mixed.where(F.size("pieces") > 0).select("doc_id", "text_hash", "source", "pieces")).join(texts, keys)

    def passages(words: Column) -> Column:
        return F.transform("pieces", lambda piece: F.struct(
            piece["shard"].alias("shard"), F.xxhash64(piece["draw"], "source", F.lit(seed)).alias("order"), piece["n_words"].alias("n_words"),
            F.array_join(F.slice(words, (piece["from_word"] + 1).cast("int"), piece["n_words"].cast("int")), " ").alias("text")))

    # The outer list has one entry, the words: a text is split once, not for each piece.
    words = F.array(F.array_remove(F.split("text", SPACE), ""))
    found = joined.select("doc_id", "source", F.explode(F.flatten(F.transform(words, passages))).alias("piece"))
    found = found.select("piece.shard", "piece.order", "doc_id", "source", "piece.n_words", "piece.text")
    return found.repartition("shard", F.shiftright("order", 54)).sortWithinPartitions("shard", "order", "doc_id")


def mixed_passages(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` mixed to the sources' weights: see :func:`shard_passages`."""
    return shard_passages(docs, mix(docs))


def taken_words(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, size, source_size, target (its source's), taken (words with repeats), shards.

    ``shards`` lists (shard, n_words) for each shard that takes words of the row; taken is their sum.
    """
    def words(pieces: Column) -> Column:
        return F.aggregate(pieces, F.lit(0).cast("long"), lambda total, piece: total + piece["n_words"])

    numbers = F.array_sort(F.array_distinct(F.transform("pieces", lambda piece: piece["shard"])))
    shards = F.transform(numbers, lambda number: F.struct(
        number.alias("shard"), words(F.filter("pieces", lambda piece: piece["shard"] == number)).alias("n_words")))
    return (mix(docs).select("doc_id", "size", "source_size", "target", shards.alias("shards"))
            .select("doc_id", "size", "source_size", "target", words(F.col("shards")).alias("taken"), "shards"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed with source weights 1, 2, 3, repeating: see :func:`taken_words`."""
    return taken_words(read_table(spark, data_dir, "documents"))
