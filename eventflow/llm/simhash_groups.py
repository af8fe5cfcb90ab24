"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in a few bits.

Similar fingerprints are found with covering locality-sensitive hashing. Every bit gets a small
vector, and each table looks only at the bits whose vector is not orthogonal to the table's own.
``radius`` vectors never span ``radius + 1`` dimensions, so for any ``radius`` differing bits there
is a table that looks at none of them: no pair within the radius is missed, whatever the data.

Fingerprints that look alike to a table are a bucket. Exact copies share one fingerprint and
count once. A crowded bucket is split by tables over the bits that its own table ignores, which
again cover every pair, and then holds at most 2**16 fingerprints. Within a bucket, only links
that connect something new are returned, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.components import components
from eventflow.llm.storage import stored
from eventflow.session import ship_package
from eventflow.sources.tables import read_table

SHINGLE = 4
RADIUS = 4
SEED = 42
#: Buckets of more fingerprints are split.
CROWD = 2048


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over ``bits`` (positions) so that any ``radius`` of them are all missing from at least one mask."""
    tables = range(1, 1 << (radius + 1))
    vectors = {bit: 1 + at % len(tables) for at, bit in enumerate(bits)}
    return [sum(1 << bit for bit, vector in vectors.items() if (vector & table).bit_count() % 2) for table in tables]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint(text: str | None) -> int:
    """Bit b is 1 if it is set in over half the hashes of the word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(SHINGLE, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[start:end], SEED) for start, end in zip(starts, ends[size - 1:].tolist())),
                         "<u8", len(starts))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""
    return F.arrow_udf(lambda texts: pa.array([fingerprint(t.as_py()) for t in texts], pa.int64()), "long")(text)


def connecting_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within the radius that connect all fingerprints that are connected: each one reached is
    compared with those that nothing has reached yet."""
    waiting, reached, found = prints, [], []
    while len(waiting):
        if not reached:
            reached, waiting = [waiting[0]], waiting[1:]
        at = reached.pop()
        near = np.bitwise_count((waiting ^ at).view(np.uint64)) <= radius
        if near.any():
            found += [(int(at), other) for other in waiting[near].tolist()]
            reached += list(waiting[near])
            waiting = waiting[~near]
    return found


def close_pairs(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(a, b): links between different fingerprints that differ in at most ``radius`` bits, enough of them
    to connect all that are connected. ``prints`` holds each fingerprint once, in column ``print``."""
    masks = covering_masks(list(range(64)), radius)
    keyed = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(signed(m))) for m in masks])).alias("table", "seen"))
    buckets = stored(keyed.groupBy("table", "seen").agg(F.count("*").alias("n"), F.min("print").alias("a"), F.max("print").alias("b"))
                     .where("n > 1"), "buckets")
    pairs = buckets.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)).select("a", "b")

    members = keyed.join(buckets.where("n > 2").select("table", "seen", "n"), ["table", "seen"])
    finer = F.array(*[F.array(*[F.lit(signed(m | part)) for part in covering_masks([b for b in range(64) if not m >> b & 1], radius)])
                      for m in masks])
    split = (members.where(F.col("n") > CROWD).select("print", "table", F.posexplode(F.get(finer, "table")).alias("part", "mask"))
             .select("print", "table", "part", F.col("print").bitwiseAND(F.col("mask")).alias("seen")))
    whole = members.where(F.col("n") <= CROWD).select("print", "table", F.lit(-1).alias("part"), "seen")
    crowds = whole.union(split).groupBy("table", "part", "seen").agg(F.collect_list("print").alias("prints")).where("size(prints) > 1")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {pair for prints in batch.column("prints") for pair in connecting_links(prints.values.to_numpy(), radius)}
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], ["a", "b"])

    return pairs.union(crowds.select("prints").mapInArrow(link, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, print (fingerprint) and component_id, the smallest
    doc_id that is reachable over fingerprints at most ``radius`` bits apart, the row's own included.

    Texts without words have fingerprint 0 and are linked like any other. Rows without an id take
    part in links; a group of such rows alone has no component_id. Repeated rows are returned each.
    """
    ship_package(docs.sparkSession)
    rows = stored(docs.select("doc_id", fingerprints(F.col("text")).alias("print")), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "prints")
    groups = components(close_pairs(prints.select("print"), radius)).withColumnRenamed("node", "print")
    firsts = prints.join(groups, "print").groupBy("component").agg(F.min("first").alias("group_first"))
    known = prints.join(groups.join(firsts, "component"), "print", "left").select(
        "print", F.coalesce("group_first", "first").alias("component_id"))
    return rows.join(known, "print").select("doc_id", "print", "component_id")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
