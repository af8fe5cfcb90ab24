"""Runs: stretches of words that repeat with a period, such as one line copied over and over.

If words repeat with period ``q`` from ``start`` on, the text from ``start`` and the text from
``start + q`` begin alike, and the words to their left differ. Such a *maximal pair* of equal
stretches, ``q`` apart and long enough for that distance, is exactly one run: it starts where the
first stretch starts and ends where the second ends, so nothing has to be extended.

The pairs come from the LCP-interval tree of each text's suffixes, from the leaves up. A node
stands for a stretch of words that occurs several times. It lists the places in text order, each
with the word to its left as its class. Where two children meet, neighbours of different classes
are maximal pairs. Neighbours suffice: a place between the two would give a smaller period.

Suffixes are sorted by doubling, many texts at a time. Places whose next words stand nowhere
else in their text drop out early, so ordinary prose costs little more than splitting it.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.session import ship_package

#: A run has at least this many words, and at least this many times its period.
MIN_WORDS, MIN_REPEATS = 24, 3
#: Words of the texts that are sorted together; a longer text is sorted alone.
SLICE_WORDS = 500_000

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.struct([("runs", pa.list_(RUN)), ("collapsed", pa.string())])
FOUND_DDL = "runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed STRING"


def grouped(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first index, size) of each stretch of equal keys."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    starts = np.flatnonzero(new)
    return starts, np.diff(starts, append=len(new))


def repeated_suffixes(codes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The places whose next ``depth`` codes (a power of two) stand elsewhere too, in suffix order, and
    the number of their group: those with the same ``depth`` codes. The last code of a text stands once."""
    order = np.argsort(codes, kind="stable")
    starts, sizes = grouped(codes[order])
    rank = np.empty(len(codes), np.int64)
    rank[order] = np.repeat(starts, sizes)
    places = order[np.repeat(sizes > 1, sizes)]
    length, deep, groups = 1, places[:0], places[:0]
    while len(places):
        if length == depth:
            deep, groups = places, rank[places]
        own, following = rank[places], rank[places + length]
        order = np.lexsort((following, own))
        places, own, following = places[order], own[order], following[order]
        starts, sizes = grouped(own, following)
        outer, outer_sizes = grouped(own)
        rank[places] = own + np.repeat(starts, sizes) - np.repeat(outer, outer_sizes)
        places = places[np.repeat(sizes > 1, sizes)]
        length *= 2
    order = np.argsort(rank[deep])
    return deep[order], groups[order]


def common_lengths(codes: np.ndarray, places: np.ndarray, groups: np.ndarray, depth: int) -> np.ndarray:
    """How many codes each place shares with the one before it in suffix order; 0 for a group's first.

    In text order this number falls by at most one from place to place, so the codes are read once.
    """
    before = np.full(len(places), -1)
    before[1:] = np.where(groups[1:] == groups[:-1], places[:-1], -1)
    in_text = np.argsort(places)
    words, shared, last, found = codes.tolist(), depth, 0, []
    for place, other in zip(places[in_text].tolist(), before[in_text].tolist()):
        if other < 0:
            found.append(0)
            shared = depth
        else:
            shared = max(depth, shared - place + last)
            while words[place + shared] == words[other + shared]:
                shared += 1
            found.append(shared)
        last = place
    lengths = np.empty(len(places), np.int64)
    lengths[in_text] = found
    return lengths


def may_hold_runs(places: np.ndarray, groups: np.ndarray, lengths: np.ndarray, repeats: int) -> np.ndarray:
    """Places of groups in which some two are near enough for the longest stretch that any two share."""
    starts, sizes = grouped(groups)
    if not len(starts):
        return np.zeros(0, bool)
    number = np.repeat(np.arange(len(starts)), sizes)
    in_text = places[np.lexsort((places, number))]
    gaps = np.diff(in_text, prepend=0)
    gaps[starts] = np.iinfo(np.int64).max // repeats
    nearest, longest = np.minimum.reduceat(gaps, starts), np.maximum.reduceat(lengths, starts)
    return np.repeat(nearest * (repeats - 1) <= longest, sizes)


def maximal_pairs(places: np.ndarray, lengths: np.ndarray, left: np.ndarray, min_words: int,
                  repeats: int) -> dict[tuple[int, int], int]:
    """(start, length) -> period of the runs among places in suffix order, from the tree of their common lengths."""
    classes, runs, open_ = left.tolist(), {}, []

    def joined(some: list[int], others: list[int], shared: int) -> list[int]:
        """The places of two children of a node, whose next ``shared`` codes are the same."""
        few, many = (some, others) if len(some) < len(others) else (others, some)
        for place in few:
            at = bisect(many, place)
            for other in many[max(0, at - 1):at + 1]:
                period = abs(place - other)
                if (period * (repeats - 1) <= shared and period + shared >= min_words
                        and classes[place] != classes[other]):
                    run = min(place, other), period + shared
                    # The pair of a multiple of the period spans the same words.
                    runs[run] = min(period, runs.get(run, period))
        if len(few) < 16:
            for place in few:
                insort(many, place)
            return many
        return sorted(many + few)

    child: list[int] = []
    for place, shared in zip([*places.tolist(), -1], [*lengths.tolist(), 0]):
        while open_ and open_[-1][0] > shared:
            depth, others = open_.pop()
            child = joined(others, child, depth)
        if shared and open_ and open_[-1][0] == shared:
            open_[-1] = shared, joined(open_[-1][1], child, shared)
        elif shared:
            open_.append((shared, child))
        child = [place]
    return runs


def find_runs(codes: np.ndarray, min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> np.ndarray:
    """(start, length, period) of every run, by start. Each text in ``codes`` ends with a code of its own."""
    shortest = max(1, min_words * (repeats - 1) // repeats)
    depth = 1 << (shortest.bit_length() - 1)
    places, groups = repeated_suffixes(codes, depth)
    lengths = common_lengths(codes, places, groups, depth)
    kept = may_hold_runs(places, groups, lengths, repeats)
    left = np.concatenate([[-1], codes[:-1]])
    runs = maximal_pairs(places[kept], lengths[kept], left, min_words, repeats)
    return np.array(sorted((start, length, period) for (start, length), period in runs.items()), np.int64).reshape(-1, 3)


def slices(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, about SLICE_WORDS at a time. ``bytes.split`` parts at ASCII white space alone."""
    found, words = [], 0
    for text in texts:
        found.append((text.as_py() or "").encode("utf-8", "surrogatepass").split())
        words += len(found[-1])
        if words >= SLICE_WORDS:
            yield found
            found, words = [], 0
    if found:
        yield found


def runs_of_texts(texts: list[list[bytes]], min_words: int, repeats: int) -> Iterator[tuple[list[dict], str]]:
    """Each text's runs, and its words with every run cut down to one period."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1) - 1
    flat = pa.array([w for t in texts for w in (*t, b"")], pa.large_binary()).dictionary_encode()
    codes = flat.indices.to_numpy().astype(np.int64) * len(texts) + np.repeat(np.arange(len(texts)), sizes + 1)
    found = find_runs(codes, min_words, repeats)
    owners = np.searchsorted(ends, found[:, 0])
    edges = np.searchsorted(owners, np.arange(len(texts) + 1)).tolist()
    for number, words in enumerate(texts):
        runs = found[edges[number]:edges[number + 1]] - [ends[number] - sizes[number], 0, 0]
        if len(runs):
            # Starts and ends of the repeats after each first period: what lies inside any of them goes.
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
            np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
            words = compress(words, (np.cumsum(depth[:-1]) == 0).tolist())
        yield ([dict(zip(("start", "length", "period"), run)) for run in runs.tolist()],
               b" ".join(words).decode("utf-8", "surrogatepass"))


def periodic_runs(text: Column, min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> Column:
    """A struct for each text: ``runs`` (start, length, period; in words from 0, by start) and ``collapsed``,
    the words joined by one space with every run cut down to its first period.

    A null or empty text has no runs and an empty collapsed text. Runs may overlap; each is as long
    as its smallest period lets it be.
    """
    def find(texts: pa.Array) -> pa.Array:
        found = [row for part in slices(texts) for row in runs_of_texts(part, min_words, repeats)]
        return pa.StructArray.from_arrays([pa.array([r for r, _ in found], FOUND[0].type),
                                           pa.array([t for _, t in found], pa.string())], fields=list(FOUND))

    return F.arrow_udf(find, FOUND_DDL)(text)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its runs, the one that repeats most, and hashes of the results.

    ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of length / period) of
    the run with the most repeats, null without runs, the earliest among equals; ``runs_sha256`` over a line
    ``start,length,period`` for each run; ``collapsed_sha256`` over the text with every run cut down to one
    period. Null texts have no words. Repeated rows are reported each.
    """
    ship_package(docs.sparkSession)
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # Compared by cross-multiplying, which is exact.
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    line = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(line, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
