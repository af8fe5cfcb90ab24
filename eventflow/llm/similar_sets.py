"""N-gram Jaccard join: documents whose sets of word shingles are at least 75 % alike.

An inverted index lists, for each shingle, the documents that hold it among the first of
their set, rare shingles first: two similar sets share one of those. Two relations between
sets keep the work small.

* Lists are cut into blocks by set size, and each entry has its position in the set. Blocks
  and entries whose sizes or positions rule out enough common shingles are skipped.
* A list's first set answers for those that are similar to it. They are known to belong
  together, so only pairs that no such answer joins are compared afterwards, all of them.

Documents with equal sets count as one set, named by a 64-bit hash. They join its group at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.components import components
from eventflow.llm.storage import stored
from eventflow.llm.word_hashes import mixed, window_hashes, word_hashes
from eventflow.session import ship_package
from eventflow.sources.tables import read_table

SHINGLE = 5
#: Slots of the table that estimates how common a shingle is, and its parts when summed.
SLOTS, PARTS = 1 << 22, 64
#: Lists that may be longer than 2 to this power are spread over tasks.
LONG_LIST = 16
SPREAD = 64
BATCH_ROWS = 500


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingle hashes of a text, sorted; a text of fewer words is one shingle."""
    words = word_hashes(text, lower=True)
    return np.unique(window_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def set_key(found: np.ndarray) -> int | None:
    """A hash of a whole set of shingles; none for the empty set."""
    return int(mixed(found.sum(keepdims=True)).astype(np.int64)[0]) if len(found) else None


def sketch(found: np.ndarray) -> np.ndarray:
    """Parity bits of a set, by shingle: at least one bit for each, in a power of two of words.

    Two sets differ in at least as many shingles as bits. A sketch's halves give, by exclusive or,
    the sketch of half its size.
    """
    size = max(64, 1 << (len(found) - 1).bit_length())
    odd = np.bincount((found % np.uint64(size)).astype(np.int64), minlength=size) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set size, key and sketch, and at the end the task's shingle counts by slot, in parts.

    Counts are passed on as eighths of a power of two, so that one byte holds any of them.
    """
    counts = np.zeros(SLOTS, np.uint32)
    names = ["doc_id", "n_shingles", "key", "sketch", "part", "counts"]
    for batch in batches:
        sizes, keys, bits = [], [], []
        for text in batch.column("text"):
            found = shingles(text.as_py())
            sizes.append(len(found))
            keys.append(set_key(found))
            bits.append(sketch(found))
            counts[np.unique(found >> np.uint64(42))] += 1
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                                          pa.array(bits, pa.list_(pa.int64())),
                                          pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())], names)
    parts = [np.ceil(8 * np.log2(c + 1.0)).astype(np.uint8).tobytes() for c in counts.reshape(PARTS, -1)]
    yield pa.RecordBatch.from_arrays([*[pa.nulls(PARTS, pa.int64())] * 3, pa.nulls(PARTS, pa.list_(pa.int64())), pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], names)


def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all tasks' counts for each part, as powers of two."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
            total = sums.setdefault(part, np.zeros(SLOTS // PARTS))
            total += 2.0 ** (np.frombuffer(counts.as_py(), np.uint8) / 8.0) - 1
    levels = [np.ceil(np.log2(np.maximum(s, 1))).astype(np.uint8).tobytes() for s in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(levels, pa.binary())], ["part", "levels"])


def first_shingles(found: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The shingles of a set, rare ones first, of which a similar set shares at least one."""
    ordered = np.sort(levels[found >> np.uint64(42)].astype(np.uint64) << np.uint64(56) | found >> np.uint64(8))
    return ordered[:len(found) - (3 * len(found) + 3) // 4 + 1].astype(np.int64)


def packed(hashes: np.ndarray) -> bytes:
    """Sorted 48-bit hashes, 6 bytes each."""
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:]).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    full = np.zeros((len(data) // 6, 8), np.uint8)
    full[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return full.view("<u8")[:, 0]


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets have at least 75 % of their union in common."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    common = int((b[np.minimum(at, len(b) - 1)] == a).sum()) if len(b) else 0
    return common > 0 and 100 * common >= 75 * (len(a) + len(b) - common)


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of ``batches``, with their sets set_a and set_b, that are alike."""
    last, known = None, None
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b")):
            b = b.as_py()
            if b != last:  # neighbours often share this side
                last, known = b, unpacked(b)
            keep.append(alike(unpacked(a.as_py()), known))
        yield batch.select(["a", "b", "doc_a", "doc_b"]).filter(pa.array(keep, pa.bool_()))


def could_match(n: str, place: str, other_n: str, other_place: str) -> str:
    """SQL: sizes, and places of the first common shingle, that allow enough common shingles."""
    return (f"4 * least({n}, {other_n}) >= 3 * greatest({n}, {other_n}) and "
            f"7 * least({n} - {place}, {other_n} - {other_place}) >= 3 * ({n} + {other_n})")


def links(texts: DataFrame, keys: DataFrame, levels: np.ndarray) -> DataFrame:
    """Pairs (a, b) of documents that link each set with all sets that it reaches.

    ``keys`` has one row for each set: its key, one of its documents (doc), size (n) and sketch.
    """
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {None}  # a task passes each set on once, however many copies it reads
        for batch in batches:
            columns = [np.zeros(0, np.int64)], [], [], [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = shingles(text.as_py())
                key = set_key(found)
                if key not in seen:
                    seen.add(key)
                    first = first_shingles(found, shared.value)
                    for column, values in zip(columns, (first, key, doc, len(found), np.arange(len(first)))):
                        column.append(np.broadcast_to(values, len(first)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([columns[0][0], *c]), t) for c, t in
                                              zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                                             ["shingle", "key", "doc", "n", "place"])

    index = texts.mapInArrow(entries, "shingle long, key long, doc long, n int, place int")
    # Only lists with two sets matter. Long ones surely have them, so their entries may be spread.
    long_list = F.shiftrightunsigned("shingle", 56) >= LONG_LIST
    salt = F.when(long_list, F.pmod(F.xxhash64("key"), F.lit(SPREAD))).otherwise(F.lit(0))
    entry = Window.partitionBy("shingle", "salt")
    index = (index.withColumn("salt", salt).withColumn("low", F.min("key").over(entry)).withColumn("high", F.max("key").over(entry))
             .where(long_list | (F.col("low") < F.col("high")))
             .groupBy("shingle", "salt", "key", "n", "place").agg(F.min("doc").alias("doc")).drop("salt"))
    # Blocks of set sizes; sizes of similar sets lie in one block or in two neighbouring ones.
    index = stored(index.withColumn("block", F.floor(F.log("n") / F.log(F.lit(4 / 3)) + 1e-9).cast("int")), "set-index")

    # First answers: everyone against the first set of its lists, block by block. The first is the one
    # with the earliest document, as later ones are often changed copies of it.
    heads = index.groupBy("shingle", "block").agg(F.min(F.struct("doc", "key", "n", "place")).alias("head"))
    heads = heads.withColumn("block", F.explode(F.array("block", F.col("block") + 1)))
    asked = (index.join(heads, ["shingle", "block"]).where(f"key != head.key and {could_match('n', 'place', 'head.n', 'head.place')}")
             .select(F.greatest("key", "head.key").alias("a"), F.least("key", "head.key").alias("b")).distinct())
    asked = stored(promising(asked, keys), "set-pairs")
    found = stored(similar(asked, candidate_sets(texts, asked)), "set-links", BATCH_ROWS)
    known = stored(components(found), "set-groups")

    # What those answers leave open: pairs of a list that are not known to belong together.
    marked = index.join(known, F.col("key") == F.col("node"), "left").select(
        "shingle", "block", "key", "n", "place", F.coalesce("component", "key").alias("component"))
    chief = marked.groupBy("shingle").agg(F.min("component").alias("chief"), F.max("component").alias("other"))
    open_ = stored(marked.join(chief.where("chief != other"), "shingle").drop("other"), "open-lists")
    others = open_.where("component != chief").select(
        "shingle", *(F.col(c).alias(f"other_{c}") for c in ("key", "n", "place", "component")),
        F.explode(F.array(F.col("block") - 1, "block", F.col("block") + 1)).alias("block"))
    left = (open_.join(others, ["shingle", "block"])
            # Of two sets outside the chief group, each pair is taken once.
            .where("component != other_component and (component = chief or key < other_key)")
            .where(could_match("n", "place", "other_n", "other_place"))
            .select(F.greatest("key", "other_key").alias("a"), F.least("key", "other_key").alias("b")).distinct())
    left = stored(promising(left.join(asked, ["a", "b"], "left_anti"), keys), "open-pairs")
    more = stored(similar(left, candidate_sets(texts, left)), "more-links", BATCH_ROWS)
    return found.union(more).select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"))


def promising(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of set keys whose sketches allow them to be alike, with a document of each set.

    Sets that are alike differ in at most a seventh of their summed sizes.
    """
    for side in ("a", "b"):
        pairs = pairs.join(keys.select(F.col("key").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("doc", "n", "sketch"))), side)

    def folded(x: str, y: str) -> str:
        """SQL: sketch ``x``, halved if it is longer than ``y``; sizes of candidates are never further apart."""
        return (f"if(size({x}) > size({y}), zip_with(slice({x}, 1, size({y})), slice({x}, size({y}) + 1, size({y})), (p, q) -> p ^ q), {x})")

    differing = (f"aggregate(zip_with({folded('sketch_a', 'sketch_b')}, {folded('sketch_b', 'sketch_a')}, (p, q) -> bit_count(p ^ q)), "
                 "0, (total, bits) -> total + bits)")
    return pairs.where(f"7 * {differing} <= n_a + n_b").select("a", "b", "doc_a", "doc_b")


def candidate_sets(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """(doc, set) of the documents in ``pairs``, and of a few others.

    A table of bits, of a fixed size, says which texts are needed, so that texts need no shuffle.
    """
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(SLOTS, bool)
        for batch in batches:
            held[batch.column("slot").to_numpy()] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(held).tobytes()], pa.binary())], ["bits"])

    spark = texts.sparkSession
    slots = pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc")).select(
        F.pmod(F.xxhash64("doc"), F.lit(SLOTS)).cast("int").alias("slot")).distinct()
    needed = np.zeros(SLOTS // 8, np.uint8)
    for row in slots.coalesce(8).mapInArrow(bits, "bits binary").toLocalIterator():
        needed |= np.frombuffer(row.bits, np.uint8)
    shared = spark.sparkContext.broadcast(needed)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(held[batch.column("slot").to_numpy()]))
            found = [packed(np.unique(shingles(t.as_py()) >> np.uint64(16) << np.uint64(16))) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc", "set"])

    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int").alias("slot")
    return stored(texts.select("doc_id", "text", slot).mapInArrow(sets, "doc long, set binary"), "sets")


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` whose sets are alike."""
    first = sets.select(F.col("doc").alias("doc_a"), F.col("set").alias("set_a"))
    second = sets.select(F.col("doc").alias("doc_b"), F.col("set").alias("set_b"))
    return pairs.join(first, "doc_a").join(second, "doc_b").mapInArrow(compare, "a long, b long, doc_a long, doc_b long")


def similar_groups(docs: DataFrame) -> DataFrame:
    """Each row's doc_id, n_shingles and component_id, the smallest doc_id it is linked with.

    Texts without words are linked with nothing. Rows that share an id are one node, linked if
    any of their texts is. Rows without an id have no component.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiled = stored(texts.mapInArrow(profile, "doc_id long, n_shingles long, key long, sketch array<long>, part int, counts binary"), "set-sizes")
    counts = profiled.where("part is not null").select("part", "counts").repartition(PARTS, "part")
    levels = {r.part: r.levels for r in counts.mapInArrow(add_counts, "part int, levels binary").collect()}
    levels = np.frombuffer(b"".join(levels[p] for p in sorted(levels)), np.uint8) if levels else np.zeros(SLOTS, np.uint8)
    sizes = profiled.where("part is null").select("doc_id", "n_shingles", "key", "sketch")
    held = sizes.where("doc_id is not null and key is not null")
    keys = stored(held.groupBy("key").agg(F.min("doc_id").alias("doc"), F.max("doc_id").alias("last"),
                                          F.max("n_shingles").alias("n"), F.max("sketch").alias("sketch")), "set-keys")
    copies = held.select("doc_id", "key").join(keys.where("doc < last"), "key").where("doc_id != doc").select(F.col("doc_id").alias("a"), F.col("doc").alias("b"))
    groups = components(copies.union(links(texts.where("doc_id is not null"), keys, levels)))
    return sizes.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents: see :func:`similar_groups`."""
    return similar_groups(read_table(spark, data_dir, "documents"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the row of the smallest id of each near-duplicate group; rows without an id stay."""
    groups = similar_groups(docs).where("doc_id != component_id").select(F.col("doc_id").alias("copy")).distinct()
    held = docs.select(F.struct("*").alias("doc"))
    return held.join(groups, F.col("doc.doc_id") == F.col("copy"), "left_anti").select("doc.*")
