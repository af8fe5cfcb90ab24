"""Session reports and click sketches against brute-force Python on the small table."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb

from eventflow.plans import clicks, sessions
from session_model import fold_account

KEEP = ("0", "1", "2", "3", "4", "7")


def _log(data_dir):
    return duckdb.connect().execute(
        f"SELECT seq, log_file, code, ts, account FROM read_parquet('{data_dir}/session_log.parquet')"
    ).fetchall()


def _clean(code):
    return code[1:] if code is not None and code.startswith("\ufeff") else code


def _typed(data_dir):
    import re

    out = collections.defaultdict(list)
    for seq, _, code, ts, account in _log(data_dir):
        c = _clean(code)
        if account is not None and c in KEEP and ts is not None and re.fullmatch(r"-?[0-9]{1,18}", ts):
            out[account].append((seq, int(c), int(ts)))
    return {a: sorted(ev) for a, ev in out.items()}


def test_reports_match_fold_model(spark, small_dir):
    typed = _typed(small_dir)
    look = {a: fold_account("lookahead", ev) for a, ev in typed.items()}
    brk = {a: fold_account("bracket", ev) for a, ev in typed.items()}
    got = {r.account: (r.lookahead, r.bracket, r.difference)
           for r in sessions.online_time_rules_compare(spark, small_dir).collect()}
    assert got == {a: (look[a][0], brk[a][0], brk[a][0] - look[a][0]) for a in typed}
    ranked = sorted(((-t[0], a) for a, t in look.items()))[:100]
    got = [(r.rank, r.account, r.online_time)
           for r in sessions.top_online_accounts(spark, small_dir).orderBy("rank").collect()]
    assert got == [(i + 1, a, -t) for i, (t, a) in enumerate(ranked)]
    durations = sorted(end - start for a in look for _, _, start, end in look[a][1])
    q = sessions.session_length_quantiles(spark, small_dir).first()
    n = len(durations)
    assert (q.sessions, q.min_seconds, q.max_seconds) == (n, durations[0], durations[-1])
    for target, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        assert sum(x <= v for x in durations) >= (target - 0.01) * n
        assert sum(x < v for x in durations) <= (target + 0.01) * n


def test_history_and_daily_sketch(spark, small_dir):
    kept = collections.defaultdict(list)
    for seq, _, code, ts, account in _log(small_dir):
        if account is not None and _clean(code) in KEEP:
            kept[account].append((seq, int(_clean(code)), ts))
    got = {r.account: ([tuple(e) for e in r.events], r.n_events)
           for r in sessions.account_event_history(spark, small_dir).collect()}
    assert got == {a: (sorted(ev), len(ev)) for a, ev in kept.items()}
    typed = _typed(small_dir)
    per_day = collections.defaultdict(lambda: [0, set()])
    for a, ev in typed.items():
        for _, _, ts in ev:
            day = (ts // 86400)
            per_day[day][0] += 1
            per_day[day][1].add(a)
    got = {(r.day.toordinal() - 719163): (r.events, r.accounts)
           for r in sessions.approx_active_accounts_per_day(spark, small_dir).collect()}
    assert set(got) == set(per_day)
    for day, (events, accounts) in per_day.items():
        assert got[day][0] == events
        assert abs(got[day][1] - len(accounts)) <= 0.05 * len(accounts)


def test_click_sketches_and_shares(spark, small_dir):
    rows = duckdb.connect().execute(
        f"SELECT click_id, user_id, ad_id FROM read_parquet('{small_dir}/adclick_log.parquet')").fetchall()
    per_ad = collections.defaultdict(lambda: [0, set()])
    for _, user, ad in rows:
        if ad is not None:
            per_ad[ad][0] += 1
            if user is not None:
                per_ad[ad][1].add(user)
    got = {r.ad_id: (r.clicks, r.users) for r in clicks.approx_distinct_users_per_ad(spark, small_dir).collect()}
    assert set(got) == set(per_ad)
    for ad, (n, users) in per_ad.items():
        assert got[ad][0] == n and abs(got[ad][1] - len(users)) <= 0.05 * max(1, len(users))
    n = len({r[0] for r in rows})
    shares = clicks.weighted_assignment_check(spark, small_dir).collect()
    assert abs(sum(r.drawn_share for r in shares) - 1) < 1e-9
    for r in shares:
        p = r.expected_share
        if r.weight == 0:
            assert r.drawn_share == 0
        else:
            assert abs(r.drawn_share - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_account_session_summary(spark, small_dir):
    typed = _typed(small_dir)
    got = {r.account: (r.online_time, r.sessions, r.longest_seconds)
           for r in sessions.account_session_summary(spark, small_dir).collect()}
    expected = {}
    for a, ev in typed.items():
        total, closes, _ = fold_account("lookahead", ev)
        if closes:
            expected[a] = (total, len(closes), max(en - st for _, _, st, en in closes))
    assert got == expected


def _closes(small_dir):
    typed = _typed(small_dir)
    return [(a, s, c, st, en) for a, ev in typed.items()
            for s, c, st, en in fold_account("lookahead", ev)[1]]


def test_online_time_per_day_exact(spark, small_dir):
    expected = collections.defaultdict(lambda: [0, 0])
    for a, _, _, st, en in _closes(small_dir):
        key = (a, en // 86400)
        expected[key][0] += en - st
        expected[key][1] += 1
    got = {(r.account, r.day.toordinal() - 719163): [r.online_time, r.sessions]
           for r in sessions.online_time_per_day(spark, small_dir).collect()}
    assert got == dict(expected)


def test_online_accounts_per_hour_exact(spark, small_dir):
    # Union each account's hour ranges, then sweep +1/-1 marks over the hours.
    ranges = collections.defaultdict(list)
    for a, _, _, st, en in _closes(small_dir):
        if en > st:
            ranges[a].append((st // 3600, (en - 1) // 3600 + 1))
    marks = collections.Counter()
    for spans in ranges.values():
        spans.sort()
        lo, hi = spans[0]
        for s, e in spans[1:] + [(None, None)]:
            if s is not None and s <= hi:
                hi = max(hi, e)
                continue
            marks[lo] += 1
            marks[hi] -= 1
            if s is not None:
                lo, hi = s, e
    expected, level = {}, 0
    points = sorted(marks)
    for h, nxt in zip(points, points[1:]):
        level += marks[h]
        if level > 0:
            for hour in range(h, nxt):
                expected[hour] = level
    epoch = dt.datetime(1970, 1, 1)
    got = {(r.hour - epoch) // dt.timedelta(hours=1): r.accounts
           for r in sessions.online_accounts_per_hour(spark, small_dir).collect()}
    assert got == expected
