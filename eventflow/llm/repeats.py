"""Substring dedup with fixed-block anchors.

Every text is indexed by its non-overlapping blocks of 10 words, and probed with every rolling
window of 10 words. A repeated passage of 20 words holds a whole block of its first place, so
only windows around a hit can be repeated. Those are extended to windows of 20 words and
compared with each other: a window whose words also start earlier is covered, and runs of
such windows are the maximal exact repeats.

Hashes travel in packets, sorted arrays for one range of hash values, made by each task from
about two million words. A packet names a window once, however often its texts repeat it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.word_hashes import mixed, window_hashes, word_hashes
from eventflow.session import ship_package
from eventflow.sources.tables import read_table

WINDOW = 20
#: With blocks of this many words, each window holds a whole one.
BLOCK = WINDOW // 2
PACKET_WORDS = 2_000_000
#: Size of the table of anchors that were hit. As it fills up, more windows are compared than needed.
FILTER_BITS = 27
#: The id that rows without one are given: they come after all others.
NO_ID = (1 << 63) - 1


def planes(values: np.ndarray) -> bytes:
    """The bytes of 64-bit values by significance, so that equal high bytes compress to nothing."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unplaned(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8")[:, 0]


def packets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """(ids and text hashes, word hashes) of texts, about PACKET_WORDS words at a time."""
    ids, texts, words = [], [], 0
    for batch in batches:
        for doc, key, text in zip(batch.column("doc").to_pylist(), batch.column("key").to_pylist(), batch.column("text")):
            hashes = word_hashes(text.as_py())
            if len(hashes) < BLOCK:
                continue
            ids.append((doc, key))
            texts.append(hashes)
            words += len(hashes)
            if words >= PACKET_WORDS:
                yield np.array(ids, np.int64), texts
                ids, texts, words = [], [], 0
    if texts:
        yield np.array(ids, np.int64), texts


def by_range(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The slice of sorted ``hashes`` for each value of their first ``bits`` bits."""
    edges = np.searchsorted(hashes, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    edges = [0, *edges.tolist(), len(hashes)]
    for number in range(1 << bits):
        if edges[number] < edges[number + 1]:
            yield number, slice(edges[number], edges[number + 1])


def anchors(bits: int) -> Callable:
    """Packets of rolling windows: (range, hashes, indexed as a block, met more than once)."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in packets(batches):
            rolled = [window_hashes(t, BLOCK) for t in texts]
            blocks = np.sort(np.concatenate([r[::BLOCK] for r in rolled]))
            # 48 bits will do: a false hit only costs a comparison.
            hashes, counts = np.unique(np.concatenate(rolled) >> np.uint64(16) << np.uint64(16), return_counts=True)
            is_block = np.zeros(len(hashes), bool)
            is_block[np.searchsorted(hashes, blocks >> np.uint64(16) << np.uint64(16))] = True
            rows = [(number, planes(np.diff(hashes[part], prepend=np.uint64(0))), np.packbits(is_block[part]).tobytes(),
                     np.packbits(counts[part] > 1).tobytes()) for number, part in by_range(hashes, bits)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))], ["range", "hashes", "blocks", "repeated"])

    return make


def hits(bits: int) -> Callable:
    """One range's share of the filter: the anchors that are blocks somewhere and occur elsewhere too."""
    def meet(rows: pa.Table) -> pa.Table:
        hashes = [np.cumsum(unplaned(h.as_py())) for h in rows.column("hashes")]
        flags = [np.concatenate([np.unpackbits(np.frombuffer(f.as_py(), np.uint8), count=len(h)) for f, h in zip(rows.column(c), hashes)])
                 for c in ("blocks", "repeated")]
        values, at, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        is_block, repeated = (np.bincount(at, f, len(values)) > 0 for f in flags)
        found = values[is_block & (repeated | (counts > 1))]
        share = np.zeros(1 << (FILTER_BITS - bits), bool)
        share[(found << np.uint64(bits) >> np.uint64(64 - FILTER_BITS + bits)).astype(np.int64)] = True
        return pa.table({"range": rows.column("range")[:1], "share": pa.array([np.packbits(share).tobytes()])})

    return meet


def repeated_windows(bits: int, table) -> Callable:
    """Packets of the windows around hits: (range, hashes, docs, keys, places), each window's first place.

    Later places in the same packet are known to be covered; they travel with a null hash list.
    """
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.frombuffer(table.value, np.uint8)
        for ids, texts in packets(batches):
            hashes, docs, keys, places = [], [], [], []
            for (doc, key), words in zip(ids.tolist(), texts):
                if len(words) < WINDOW:
                    continue
                slots = (window_hashes(words, BLOCK) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                near = np.concatenate([[0], np.cumsum(held[slots >> 3] >> (7 - (slots & 7)) & 1, dtype=np.int64)])
                starts = np.flatnonzero(near[WINDOW - BLOCK + 1:] > near[:len(words) - WINDOW + 1])
                if len(starts):
                    hashes.append(window_hashes(words, WINDOW)[starts])
                    docs.append(np.full(len(starts), doc))
                    keys.append(np.full(len(starts), key).view(np.uint64))
                    places.append(starts)
            if not hashes:
                continue
            hashes, docs, keys, places = map(np.concatenate, (hashes, docs, keys, places))
            order = np.lexsort((places, keys, docs, hashes))
            hashes, docs, keys, places = (v[order] for v in (hashes, docs, keys, places))
            first, covered = firsts(hashes, docs, keys, places)
            later = docs[covered], keys[covered], places[covered]
            hashes, docs, keys, places = (v[first] for v in (hashes, docs, keys, places))
            rows = []
            for number, part in by_range(hashes, bits):
                order = np.lexsort((places[part], keys[part], docs[part]))
                rows.append((number, *(planes(v[part][order]) for v in (hashes, docs, keys, places))))
            order = np.lexsort(later[::-1])
            rows.append((int(ids[0, 0]) % (1 << bits), None, *(planes(v[order]) for v in later)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int32(), *[pa.binary()] * 4))], ["range", "hashes", "docs", "keys", "places"])

    return make


def firsts(hashes: np.ndarray, *at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of rows sorted by hash and place (id, text, word): each hash's first row, and the rows that come after it.

    Repeated rows of a table stand at one place, so none of them is after the other.
    """
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    first = np.flatnonzero(new)
    own = first[np.cumsum(new) - 1]
    return first, np.flatnonzero(np.any([v != v[own] for v in at], axis=0))


def covered_windows(owners: int) -> Callable:
    """The windows of one range that also start earlier: (owner, docs, keys, places), one row for each
    of ``owners`` groups of texts, so that the rows don't grow with texts times ranges."""
    def meet(rows: pa.Table) -> pa.Table:
        read = [[unplaned(v.as_py()) if v.is_valid else None for v in rows.column(c)] for c in ("hashes", "docs", "keys", "places")]
        read[1] = [docs.view(np.int64) for docs in read[1]]  # ids may be negative
        known = [at for h, *at in zip(*read) if h is None]
        open_ = [r for r in zip(*read) if r[0] is not None]
        if open_:
            hashes, *at = (np.concatenate(c) for c in zip(*open_))
            order = np.lexsort((*at[::-1], hashes))
            later = order[firsts(hashes[order], *(v[order] for v in at))[1]]
            known.append([v[later] for v in at])
        docs, keys, places = (np.concatenate(c) for c in zip(*known))
        # Texts that share an id, or have none, go to different owners.
        owner = (mixed(docs.view(np.uint64) + keys) % np.uint64(owners)).astype(np.int32)
        order = np.lexsort((places, keys, docs, owner))
        edges = np.searchsorted(owner[order], np.arange(owners + 1))
        parts = [(n, order[edges[n]:edges[n + 1]]) for n in range(owners) if edges[n] < edges[n + 1]]
        return pa.table({"owner": pa.array([n for n, _ in parts], pa.int32())} | {
            name: pa.array([planes(v[p]) for _, p in parts], pa.binary())
            for name, v in (("docs", docs), ("keys", keys), ("places", places))})

    return meet


def by_text(rows: pa.Table) -> pa.Table:
    """(doc, key, starts): the covered windows of each text of one group, in one list."""
    docs, keys, places = (np.concatenate([unplaned(v.as_py()) for v in rows.column(c)]).view(np.int64) for c in ("docs", "keys", "places"))
    order = np.lexsort((places, keys, docs))
    docs, keys, places = docs[order], keys[order], places[order]
    edges = np.flatnonzero(np.concatenate([[True], (docs[1:] != docs[:-1]) | (keys[1:] != keys[:-1])])[:len(docs)])
    starts = pa.ListArray.from_arrays(pa.array([*edges, len(docs)], pa.int32()), pa.array(places, pa.int32()))
    return pa.table({"doc": docs[edges], "key": keys[edges], "starts": starts})


def keep_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its covered words: counts and the kept words."""
    for batch in batches:
        rows = []
        for text, lists in zip(batch.column("text"), batch.column("starts")):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            removed = 0
            if lists.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                starts = lists.values.to_numpy()
                np.add.at(change, starts, 1)
                np.add.at(change, starts + WINDOW, -1)
                kept = np.cumsum(change[:-1]) == 0
                removed = len(words) - int(kept.sum())
                n_words, words = len(words), list(compress(words, kept))
            else:
                n_words = len(words)
            rows.append((n_words, removed, b" ".join(words)))
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
             pa.array(columns[2], pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) without repeated passages: doc_id, n_words, n_removed, kept.

    A word goes if a window of 20 words around it also starts earlier: in a text with a smaller
    id, or further up in its own. ``kept`` has the other words, joined by one space. Null and
    empty texts have no words. Of rows that share an id but not the text, one counts as earlier;
    equal rows are the same text, and rows without an id come last.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # Packets are cut finer than partitions; there are enough ranges for the size of the input.
    bits = min(14, max(6, (int(spark.conf.get("spark.sql.shuffle.partitions")) * 4 - 1).bit_length()))
    # Texts that share an id, or have none, are told apart by their hashes.
    texts = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                        F.xxhash64("text").alias("key"))
    probed = texts.mapInArrow(anchors(bits), "range int, hashes binary, blocks binary, repeated binary")
    shares = {r.range: r.share for r in probed.groupBy("range").applyInArrow(hits(bits), "range int, share binary").collect()}
    empty = bytes(1 << (FILTER_BITS - bits - 3))
    table = spark.sparkContext.broadcast(b"".join(shares.get(i, empty) for i in range(1 << bits)))
    windows = texts.mapInArrow(repeated_windows(bits, table), "range int, hashes binary, docs binary, keys binary, places binary")
    covered = (windows.groupBy("range").applyInArrow(covered_windows(max(16, (1 << bits) // 8)), "owner int, docs binary, keys binary, places binary")
               .groupBy("owner").applyInArrow(by_text, "doc long, key long, starts array<int>"))
    return (texts.join(covered, ["doc", "key"], "left").select("doc_id", "text", "starts")
            .mapInArrow(keep_first, "doc_id long, n_words long, n_removed long, kept string"))


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated passages: doc_id, n_words, n_removed, kept_sha256."""
    kept = without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
