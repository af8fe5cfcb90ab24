"""Online-time fold: hand-written cases, a brute-force model and splitting across partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventflow.operators import session_fold as fold
from session_model import fold_account

# (events as (code, ts) in order, look-ahead total, bracket total); None = no row.
CASES = [
    ([(0, 10), (1, 25)], 15, 15),
    ([(0, 10), (2, 40)], 30, 30),
    ([(0, 10), (3, 20), (7, 30), (1, 50)], 40, 40),
    ([(0, 10), (4, 20), (7, 30), (1, 50)], 40, 10),
    ([(0, 10), (4, 20), (1, 50)], 10, 10),
    ([(1, 5), (0, 10), (1, 20)], 10, 10),
    ([(0, 10), (1, 20), (0, 30)], 10, 10),
    ([(0, 10), (4, 25)], 15, 15),
    ([(0, 10), (0, 20), (1, 35), (1, 40)], 35, 35),
    ([(0, 10), (3, 20), (1, 50)], 0, 40),
    ([(0, 10), (3, 20), (4, 30), (7, 40), (1, 50)], 0, 20),
    ([(4, 10), (7, 18)], 0, 8),
    ([(0, 10), (4, 10), (7, 10), (1, 30)], 20, 0),
    ([(0, 10), (1, 20), (0, 20), (1, 45)], 35, 35),
    ([(0, 10), (3, 15), (0, 20), (1, 30), (7, 35), (1, 50)], 40, 40),
]


def _events_df(spark, accounts: dict[str, list[tuple[int, int]]]):
    rows = []
    seq = 0
    for account, events in accounts.items():
        for code, ts in events:
            seq += 1
            rows.append((account, seq, code, ts))
    random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, "account STRING, seq BIGINT, code INT, ts BIGINT")


@pytest.mark.parametrize("rules,column", [(fold.LOOKAHEAD, 1), (fold.BRACKET, 2)])
def test_hand_cases(spark, rules, column):
    accounts = {f"case{i}": case[0] for i, case in enumerate(CASES)}
    got = {r.account: r.online_time for r in fold.online_time(_events_df(spark, accounts), rules).collect()}
    assert got == {f"case{i}": case[column] for i, case in enumerate(CASES)}


def _random_accounts(seed: int, n_accounts: int, max_len: int):
    rng = random.Random(seed)
    codes = [0, 0, 1, 2, 3, 4, 7, 7]
    out = {}
    for a in range(n_accounts):
        ts = rng.randint(0, 50)
        events = []
        for _ in range(rng.randint(1, max_len)):
            ts += rng.choice([0, 0, 1, 5, 30])
            events.append((rng.choice(codes), ts))
        out[f"acct{a:03d}"] = events
    # One hot account with most of the rows, so it spans many partitions.
    hot = []
    ts = 0
    for _ in range(3000):
        ts += rng.choice([0, 1, 7])
        hot.append((rng.choice(codes), ts))
    out["hot"] = hot
    return out


@pytest.mark.parametrize("partitions, block", [(1, 64), (3, 64), (16, 64), (61, 64), (20, 3)])
@pytest.mark.parametrize("rules", fold.RULES)
def test_matches_model_under_any_partitioning(spark, monkeypatch, rules, partitions, block):
    monkeypatch.setattr(fold, "BLOCK", block)  # with small blocks, segments are joined level by level
    accounts = _random_accounts(partitions, 40, 60)
    df = _events_df(spark, accounts)
    stats = {r.account: (r.total, r.closes, r.unmatched_logouts, r.unmatched_resumes, r.open_at_end)
             for r in fold.fold_stats(df, rules, partitions=partitions).collect()}
    closes = sorted(tuple(r) for r in fold.fold_closes(df, rules, partitions=partitions)
                    .select("account", "close_seq", "close_code", "start_ts", "end_ts").collect())
    seq = 0
    expected_stats, expected_closes = {}, []
    for account, events in accounts.items():
        numbered = []
        for code, ts in events:
            seq += 1
            numbered.append((seq, code, ts))
        total, cl, (n, ul, ur, open_end) = fold_account(rules, numbered)
        expected_stats[account] = (total, n, ul, ur, open_end)
        expected_closes += [(account, s, c, st, en) for s, c, st, en in cl]
    assert stats == expected_stats
    assert closes == sorted(expected_closes)


def test_order_by_event_time_breaks_ties_by_seq(spark):
    df = spark.createDataFrame(
        [("a", 1, 0, 10), ("a", 2, 1, 5), ("a", 3, 1, 30)],
        "account STRING, seq BIGINT, code INT, ts BIGINT")
    by_seq = fold.online_time(df, fold.LOOKAHEAD).first().online_time
    by_time = fold.online_time(df, fold.LOOKAHEAD, order_by=("ts", "seq")).first().online_time
    assert (by_seq, by_time) == (-5, 20)


def test_hot_account_is_split_across_tasks(spark):
    accounts = _random_accounts(5, 3, 5)
    df = _events_df(spark, accounts)
    passed = fold._pass(df, fold.LOOKAHEAD, ("seq",), False, 8)
    segments = passed.where(F.col("kind") == fold.KIND_SEGMENT).where(F.col("account") == "hot")
    assert segments.count() > 2


@pytest.mark.parametrize("partitions", [1, 7, 50])
def test_next_code_under_any_partitioning(spark, partitions):
    from eventflow.operators.sessions import with_next_code

    accounts = _random_accounts(11, 20, 30)
    df = _events_df(spark, accounts).select("seq", "account", "code")
    got = {r.seq: r.next_code for r in with_next_code(df, partitions).collect()}
    expected = {}
    seq = 0
    for events in accounts.values():
        seqs = list(range(seq + 1, seq + len(events) + 1))
        seq += len(events)
        for i, s in enumerate(seqs):
            expected[s] = events[i + 1][0] if i + 1 < len(events) else None
    assert got == expected
