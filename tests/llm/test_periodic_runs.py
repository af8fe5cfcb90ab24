"""Runs of repeated words against a plain search over all periods. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from eventflow.llm import periodic_runs


def plain_runs(words: list, min_words: int = 24, repeats: int = 3) -> list[tuple[int, int, int]]:
    """Every stretch in which words ``q`` apart are equal, for every ``q``, smallest first."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = None
        for at in range(len(words) - period + 1):
            same = at + period < len(words) and words[at] == words[at + period]
            if same and start is None:
                start = at
            elif not same and start is not None:
                length = at + period - start
                if length >= max(min_words, repeats * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def made_text(seed: int) -> list[str]:
    """Prose of few or many different words, with repeated stretches, some inside others."""
    rng = random.Random(seed)
    words = [str(rng.randrange(rng.choice([1, 2, 3, 50]))) for _ in range(rng.randrange(0, 60))]
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(words) + 1)
        part = words[at:at + rng.randrange(1, 30)]
        times = rng.randrange(2, 12)
        words[at:at] = part * times + part[:rng.randrange(len(part) + 1)]
    return words


@pytest.mark.parametrize("min_words, repeats", [(24, 3), (6, 2), (10, 4)])
def test_runs_equal_a_search_over_all_periods(min_words, repeats):
    texts = [[w.encode() for w in made_text(seed)] for seed in range(300)]
    got = [[tuple(run.values()) for run in runs] for runs, _ in periodic_runs.runs_of_texts(texts, min_words, repeats)]
    assert got == [plain_runs(t, min_words, repeats) for t in texts]
    assert sum(map(len, got)) > 100


def test_long_runs_in_one_text():
    rng = np.random.default_rng(1)
    line = [b"%d" % x for x in rng.integers(0, 10**6, 40)]
    text = [b"a"] * 100_000 + line * 3000 + [b"%d" % x for x in rng.integers(0, 30, 50_000)]
    (runs, collapsed), = periodic_runs.runs_of_texts([text], 24, 3)
    assert [tuple(r.values()) for r in runs] == [(0, 100_000, 1), (100_000, 120_000, 40)]
    assert len(collapsed.split()) == 1 + 40 + 50_000


def test_report(spark):
    texts = [None, "", " \t ", "x " * 24, "x " * 23, "a b c " * 9 + "y " * 30, "é ü " * 30, "p q " * 20 + "r " + "s t " * 20]
    docs = [(i, t, "n", 1) for i, t in enumerate(texts)] + [(3, texts[3], "n", 1), (None, "z " * 50, None, None)]
    rows = periodic_runs.run_report(spark.createDataFrame(docs, "doc_id long, text string, runs string, start long").repartition(3)).collect()
    assert len(rows) == len(docs)
    report = {r.doc_id: r for r in rows}
    for doc_id, text, *_ in docs:
        words = (text or "").encode().split()
        runs = plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        collapsed = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        most = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0]), default=(None,) * 3)
        exponent = 1000 * most[1] // most[2] if runs else None
        assert tuple(report[doc_id]) == (doc_id, len(runs), *most, exponent, hashlib.sha256(lines.encode()).hexdigest(),
                                         hashlib.sha256(collapsed).hexdigest())


def test_no_rows_give_no_rows(spark):
    assert periodic_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
