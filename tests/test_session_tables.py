"""Session jobs over the small table: the fold against the brute-force model, odd rows."""

from __future__ import annotations

import collections
import os

import duckdb
import pytest

from eventflow.plans import sessions
from session_model import fold_account


def _kept_events(data_dir, order="seq"):
    rows = duckdb.connect().execute(f"""
        SELECT account, seq, CAST(c AS INTEGER), CAST(ts AS BIGINT) FROM (
          SELECT account, seq, ts,
                 CASE WHEN starts_with(code, chr(65279)) THEN substr(code, 2) ELSE code END AS c
          FROM read_parquet('{data_dir}/session_log.parquet'))
        WHERE account IS NOT NULL AND c IN ('0','1','2','3','4','7')
          AND regexp_full_match(ts, '-?[0-9]{{1,18}}')""").fetchall()
    by = collections.defaultdict(list)
    for account, seq, code, ts in rows:
        by[account].append((seq, code, ts))
    key = (lambda e: e[0]) if order == "seq" else (lambda e: (e[2], e[0]))
    return {a: sorted(ev, key=key) for a, ev in by.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_and_bracket_match_model(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    events = _kept_events(data_dir)
    for job, rules in ((sessions.online_time_report, "lookahead"),
                       (sessions.online_time_bracket, "bracket")):
        got = {r.account: r.online_time for r in job(spark, data_dir).collect()}
        assert got == {a: fold_account(rules, ev)[0] for a, ev in events.items()}


def test_event_time_order_matches_model(spark, small_dir):
    events = _kept_events(small_dir, order="time")
    got = {r.account: r.online_time for r in sessions.online_time_by_event_time(spark, small_dir).collect()}
    assert got == {a: fold_account("lookahead", ev)[0] for a, ev in events.items()}


def test_per_day_sums_to_report(spark, small_dir):
    report = {r.account: r.online_time for r in sessions.online_time_report(spark, small_dir).collect()}
    per_day = collections.Counter()
    for r in sessions.online_time_per_day(spark, small_dir).collect():
        per_day[r.account] += r.online_time
    assert all(report[a] == t for a, t in per_day.items())


def test_accounts_per_hour_matches_expansion(spark, small_dir):
    closes = sessions.session_intervals(spark, small_dir).where("seconds > 0").collect()
    hours = collections.defaultdict(set)
    for c in closes:
        if (c.end_ts - c.start_ts) // 3600 > 2000:
            continue
        for h in range(c.start_ts // 3600, (c.end_ts - 1) // 3600 + 1):
            hours[h].add(c.account)
    got = {int(r.hour.timestamp()) // 3600: r.accounts
           for r in sessions.online_accounts_per_hour(spark, small_dir).collect()}
    long_spans = [c for c in closes if (c.end_ts - c.start_ts) // 3600 > 2000]
    if not long_spans:
        assert got == {h: len(a) for h, a in hours.items()}
    else:
        assert all(got.get(h, 0) >= len(a) for h, a in hours.items())
