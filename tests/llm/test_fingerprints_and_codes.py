"""SimHash groups and vector codes against plain versions. All texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm import simhash_groups, vector_codes


def test_every_few_bits_are_ignored_by_some_table():
    masks = simhash_groups.covering_masks(list(range(64)), 4)
    rng = random.Random(1)
    for _ in range(20_000):
        bits = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not mask & bits for mask in masks)
    few = simhash_groups.covering_masks([3, 5, 8, 9, 20, 40, 41], 3)
    assert all(any(not mask & sum(1 << b for b in bits) for mask in few) for bits in itertools.combinations([3, 5, 8, 9, 20, 40, 41], 3))
    assert all(30 <= mask.bit_count() <= 34 for mask in masks)


def groups_of(prints: dict, radius: int = 4) -> dict:
    """Group of each key, by comparing every pair."""
    group = {key: key for key in prints}

    def root(key):
        while group[key] != key:
            key = group[key]
        return key

    for a, b in itertools.combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius:
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return {key: root(key) for key in prints}


def test_fingerprints_equal_the_bitwise_majority(spark):
    rng = random.Random(2)
    texts = [None, "", "  ", "One", "one  TWO\tthree", "É é 漢字 x y z ÀB", "a " * 50]
    texts += [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    shingles, owners = [], []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        found = [" ".join(words[at:at + 4]) for at in range(max(1, len(words) - 3))] if words else []
        shingles += found
        owners += [i] * len(found)
    # Spark's own XXH64 with the same seed.
    hashes = [r[0] % 2**64 for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
    expected = []
    for i in range(len(texts)):
        own = [h for h, owner in zip(hashes, owners) if owner == i]
        expected.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in own) > len(own)))
    assert [simhash_groups.fingerprint(t) % 2**64 for t in texts] == expected


@pytest.mark.parametrize("crowd", [2048, 3])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash_groups, "CROWD", crowd)
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for centre in list(prints)[:12]:  # chains and clouds of near fingerprints
        at = centre
        for _ in range(25):
            at ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6)))
            prints |= {at, centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))}
    signed = sorted(simhash_groups.signed(p) for p in prints)
    links = simhash_groups.close_pairs(spark.createDataFrame([(p,) for p in signed], "print long").repartition(4)).collect()
    assert all(0 < ((a ^ b) % 2**64).bit_count() <= 4 for a, b in links)
    expected = groups_of({p: p % 2**64 for p in signed})
    linked = {p: p for p in signed}
    for _ in signed:
        before = dict(linked)
        for a, b in links:
            linked[a] = linked[b] = min(linked[a], linked[b])
        if linked == before:
            break
    assert linked == expected


def test_document_groups(spark):
    rng = random.Random(4)
    base = [f"w{rng.randrange(10**5)}" for _ in range(400)]
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base[:-1]), " ".join(base[1:]), None, "", "lonely words here", "other text", "other text"]
    docs = [(i + 10, t, i) for i, t in enumerate(texts)] + [(10, texts[0], 0), (None, texts[0], 0), (None, "nobody owns this", 0)]
    rows = simhash_groups.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string, print long").repartition(3)).collect()
    assert len(rows) == len(docs)
    assert [r.print for r in rows if r.doc_id in (14, 15)] == [0, 0]
    by_id = {i: simhash_groups.fingerprint(t) % 2**64 for i, t, _ in docs if i is not None}
    expected = groups_of(by_id)
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == expected
    assert sorted((r.component_id for r in rows if r.doc_id is None), key=str) == [10, None]
    assert expected[11] == expected[12] == 10
    assert simhash_groups.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted(((i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)), key=lambda r: r[0])
    width = len(kept[0][1]) // parts
    vectors = [(i, [[math.floor(1024 * x) for x in v[p * width:(p + 1) * width]] for p in range(parts)]) for i, v in kept]
    books = [[v[p] for _, v in vectors[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            owned = [nearest(v[p], book)[1] for _, v in vectors]
            books[p] = [[sum(column) // len(column) for column in zip(*own)] if (own := [v[p] for (_, v), o in zip(vectors, owned) if o == at])
                        else entry for at, entry in enumerate(book)]
    coded = []
    for i, vector in vectors:
        found = [nearest(vector[p], books[p]) for p in range(parts)]
        coded.append((i, "".join(f"{at:02x}" for _, at in found), sum(d for d, _ in found)))
    return coded, books


@pytest.mark.parametrize("count, entries, spread", [(300, 16, 1.0), (40, 64, 0.01), (200, 8, 3000.0)])
def test_codes_equal_comparing_all_entries(spark, count, entries, spread):
    rng = np.random.default_rng(count)
    rows = [(i, (rng.normal(size=12) * spread).tolist()) for i in range(count)]
    rows += [(count + i, rows[i % 7][1]) for i in range(20)]  # ties
    rows += [(-1, None), (-2, [None] * 12), (-3, [float("nan")] * 12), (-4, [float("inf")] * 12)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, code string").repartition(5)
    coded, books = vector_codes.compress(df, 4, entries, 4)
    expected, expected_books = plain_codes(rows, 4, entries, 4)
    assert sorted((r.row.vec_id, r.code, r.error) for r in coded.collect()) == expected
    assert books.tolist() == expected_books


def test_odd_vectors_are_coded(spark):
    schema = "vec_id long, embedding array<float>, label int"
    rows = [(1, [1e30, 0.0, 0.0], 1), (1, [1e30, 0.0, 0.0], None), (None, [-1e30], 1), (3, [], None), (4, [0.5] * 5, 2)]
    coded, _ = vector_codes.compress(spark.createDataFrame(rows, schema))
    assert [r.error for r in coded.collect()] == [0] * 5
    for odd in ([], [(1, None, 1)]):
        assert vector_codes.compress(spark.createDataFrame(odd, schema))[0].collect() == []


def test_embedding_report(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).tolist(), [None, 1, 2][i % 3]) for i in range(600)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    report = {r.vec_id: r for r in vector_codes.compress_embeddings(spark, str(tmp_path)).collect()}
    expected, books = plain_codes([r[:2] for r in rows], 4, 256, 4)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    for i, code, error in expected:
        assert tuple(report[i]) == (i, code, error, sum(e for j, _, e in expected if j % 3 == i % 3), digest)
