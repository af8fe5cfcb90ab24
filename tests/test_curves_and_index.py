"""Accounts online at once, online time by log file, and the news index, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from eventflow.operators import running
from eventflow.operators.running import open_at_once, running_total
from eventflow.plans import news, sessions
from eventflow.sources.tables import read_table
from session_model import fold_account


@pytest.mark.parametrize("n", [0, 1, 3000])
def test_running_total_equals_a_loop(spark, n):
    rng = random.Random(n)
    rows = [(i, rng.randint(-9, 9)) for i in range(n)]
    rng.shuffle(rows)
    got = running_total(spark.createDataFrame(rows, "at long, step long").repartition(5), ["at"], "step").collect()
    total, expected = 0, []
    for at, step in sorted(rows):
        total += step
        expected.append((at, step, total))
    assert sorted((r["at"], r.step, r.total) for r in got) == expected


def online_curve(spans):
    """A sweep over every second."""
    online = Counter()
    for second in range(min(s for _, s, _ in spans) - 1, max(e for *_, e in spans) + 2):
        online[second] = len({k for k, start, end in spans if start <= second < end})
    return sorted((second, n) for second, n in online.items() if second - 1 in online and online[second - 1] != n)


def test_keys_with_overlapping_spans_count_once(spark):
    rng = random.Random(5)
    spans = [(rng.choice(["a", "b", "B", "b ", "hot", "hot", "hot"]), start, start + rng.randint(-3, 25))
             for start in (rng.randint(-50, 200) for _ in range(400))]
    rows = open_at_once(spark.createDataFrame(spans, "k string, start long, stop long").repartition(4), "k", "start", "stop").collect()
    assert sorted(map(tuple, rows)) == online_curve(spans)
    assert max(rows)[1] == 0


def test_spans_that_meet_repeat_or_have_no_key(spark):
    spans = [("a", 1, 5), ("a", 5, 9), ("a", 5, 7), ("a", 1, 5), ("a", 9, 9), (None, 3, 5), (None, 5, 6), ("b", 5, 9), ("b", 2, 5)]
    rows = open_at_once(spark.createDataFrame(spans, "k string, start long, stop long").repartition(4), "k", "start", "stop").collect()
    assert sorted(map(tuple, rows)) == online_curve(spans) == [(1, 1), (2, 2), (3, 3), (6, 2), (9, 0)]


def test_steps_are_dealt_out_once_and_then_travel_without_their_key(spark, monkeypatch):
    plans = []

    def seen(rows, order_by, value, name):
        total = running_total(rows, order_by, value, name)
        plans.append([df._jdf.queryExecution().optimizedPlan().toString() for df in (rows, total.select("at", name))])
        return total

    monkeypatch.setattr(running, "running_total", seen)
    open_at_once(spark.createDataFrame([("a", 1, 5)], "k string, start long, stop long"), "k", "start", "stop")
    steps, total = plans[0]
    assert "Aggregate" not in steps
    assert "key#" not in "".join(line for line in total.splitlines() if "Relation [" not in line)


def test_no_window_over_all_rows(spark):
    rows = spark.range(1000).select(F.col("id").alias("at"), F.lit(1).alias("step"))
    plan = running_total(rows, ["at"], "step")._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "windowspecdefinition" in line]
    assert len(windows) == 2 and "windowspecdefinition(_range" in windows[0]
    assert "_sum" in windows[1] and "Aggregate [_range" in plan  # the only other one runs over one row for each range


def folded(spark, data_dir, key):
    """fold_account over the typed events of each key."""
    from eventflow.operators.sessions import typed_events

    events = {}
    for r in sorted(typed_events(read_table(spark, data_dir, "session_log")).collect(), key=lambda r: r.seq):
        events.setdefault(key(r), []).append((r.seq, r.code, r.ts))
    return {k: fold_account("lookahead", rows) for k, rows in events.items()}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_online_accounts_over_time(spark, data_root, tables):
    data = os.path.join(data_root, tables)
    steps = Counter()
    for account, (_, closes, _) in folded(spark, data, lambda r: r.account).items():
        end_of_last = None
        for start, end in sorted((start, end) for _, _, start, end in closes if end > start):
            start = start if end_of_last is None else max(start, end_of_last)
            if end > start:
                steps[start] += 1
                steps[end] -= 1
                end_of_last = end
    online, expected = 0, []
    for at in sorted(steps):
        online += steps[at]
        if steps[at]:
            expected.append((at, online))
    assert sorted(map(tuple, sessions.online_accounts_over_time(spark, data).collect())) == expected


def test_one_log_file_is_folded_again_alone(spark, small_dir, tmp_path):
    table = str(tmp_path / "table")
    got = {(r.account, r.log_file): r.online_time for r in sessions.online_time_per_log_file(spark, small_dir, table).collect()}
    assert got == {k: v[0] for k, v in folded(spark, small_dir, lambda r: (r.account, r.log_file)).items()}

    def files():
        return {name: sorted(os.listdir(os.path.join(table, name))) for name in os.listdir(table) if name.startswith("log_file=")}

    before, again = files(), sorted({log_file for _, log_file in got})[3]
    log = read_table(spark, small_dir, "session_log").where(F.col("log_file") == again)
    sessions.online_time_per_log_file(spark, small_dir, table, [again])
    after = files()
    assert [unquote(name) for name in before if before[name] != after[name]] == [f"log_file={again}"]
    sessions.write_online_time_per_file(log.withColumn("ts", F.concat("ts", F.lit("x"))), table)  # none of its lines can be used now
    left = spark.read.schema(sessions.ONLINE_PER_FILE_DDL).parquet(table).where("account is not null")
    assert {(r.account, r.log_file): r.online_time for r in left.collect()} == {k: v for k, v in got.items() if k[1] != again}


def test_index_after_later_loads(spark, tmp_path):
    rng = random.Random(6)
    words = ["rain", "Rain", "sun", "a,b", "\t", "é", "wind", ""]
    latest, line_id, index_dir = {}, 0, str(tmp_path / "index")
    for load in range(4):
        rows = []
        for _ in range(40 if load == 0 else 8):
            line_id += 1
            topic = rng.choice([None] + [" ".join(rng.choices(words, k=rng.randint(0, 5)))] * 9)
            rows.append((rng.randint(-3, 30), topic, rng.choice([None, dt.datetime(2026, 1, rng.randint(1, 28))]), line_id))
        for row in rows:
            order = (row[2] or dt.datetime.min, row[3])
            if row[0] not in latest or order > latest[row[0]][0]:
                latest[row[0]] = order, row[1]
        incoming = spark.createDataFrame(rows, "id long, topic string, createtime timestamp_ntz, line_id long")
        if load == 2:  # a load that stopped before its index was written
            news.upsert_latest(spark, news.jr.latest_versions(incoming), os.path.join(index_dir, "records"))
            continue
        got = {r.word: (r.ids, r.records) for r in news.index_news(spark, news.jr.latest_versions(incoming), index_dir).collect()}
        expected = {}
        for record, (_, topic) in sorted(latest.items()):
            for word in set((topic or "").split(" ")) - {""}:
                expected.setdefault(word, []).append(record)
        assert got == {word: (ids, len(ids)) for word, ids in expected.items()}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_news_index_of_the_table(spark, data_root, tables):
    data = os.path.join(data_root, tables)
    expected = {}
    for r in news.news_latest_by_id(spark, data).collect():
        for word in set((r.topic or "").split(" ")) - {""}:
            expected.setdefault(word, []).append(r.id)
    got = {r.word: r.ids for r in news.news_search_index(spark, data).collect()}
    assert got == {word: sorted(ids) for word, ids in expected.items()}
