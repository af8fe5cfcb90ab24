"""Work and memory of one task in the jobs over the login/logout log."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventflow import session
from eventflow.functions.session_codes import is_epoch_seconds
from eventflow.operators import session_fold as fold
from eventflow.operators import sessions as operators
from eventflow.plans import sessions


def test_closed_sessions_leave_the_pass_in_blocks(spark):
    events = spark.range(6000).select(
        F.format_string("a%04d", F.expr("id div 2")).alias("account"), F.col("id").alias("seq"),
        (F.col("id") % 2).cast("int").alias("code"), F.col("id").alias("ts"))
    assert fold._pass(events, fold.LOOKAHEAD, ("seq",), True, 4).count() <= 4 * 4
    closes = fold.fold_closes(events, partitions=4)
    assert closes.agg(F.count("*"), F.sum("seconds"), F.countDistinct("account")).first() == (3000, 3000, 3000)


def test_next_codes_leave_the_pass_in_blocks():
    n = 5000
    rows = pa.RecordBatch.from_pydict({"seq": list(range(n)), "account": ["a"] * n, "code": pa.array([i % 5 for i in range(n)], pa.int32())})
    packed = list(operators._next_in_blocks(iter([rows])))
    assert sum(batch.num_rows for batch in packed) == 3  # the first and the last row, and all others in one
    finish = operators.blocks.finish_open(operators._link_edges, operators._NEXT_SCHEMA, operators._OUT_SCHEMA)
    got = {r["seq"]: r["next_code"] for batch in finish(iter(packed)) for r in batch.to_pylist()}
    assert got == {i: (i + 1) % 5 if i + 1 < n else None for i in range(n)}


@pytest.mark.parametrize("run", [operators._next_in_blocks, fold.packed_pass(fold.BRACKET, True)])
def test_a_long_task_makes_more_groups_of_blocks(run):
    def batches(n=17_000):
        for start in range(0, 20 * n, n):
            seq = range(start, start + n)
            yield pa.RecordBatch.from_pydict({
                "account": [f"a{i // 2:07d}" for i in seq], "seq": list(seq), "code": pa.array([i % 2 for i in seq], pa.int32()),
                "ts": list(seq), "ord1": list(seq), "ord2": [0] * n})

    groups = Counter(r["bucket"] for batch in run(batches()) for r in batch.select(["kind", "bucket"]).to_pylist()
                     if r["kind"] == operators.blocks.FINISHED)
    assert sum(groups.values()) >= 20 and max(groups.values()) <= operators.blocks.GROUP


@pytest.mark.parametrize("job, rows", [(sessions.session_log_dedup, 40), (sessions.online_accounts_over_time, 40), (sessions.online_accounts_per_hour, 1)])
def test_partitions_follow_the_rows(spark, tmp_path, monkeypatch, job, rows):
    lines = spark.range(40).selectExpr("id as seq", "'one.csv' as log_file", "string(id % 2) as code", "string(id * 2) as ts", "string(id div 2) as account")
    lines.write.parquet(str(tmp_path / "session_log.parquet"))
    monkeypatch.setattr(session, "TASK_ROWS", 2)
    seen = []
    settings = session.settings
    monkeypatch.setattr(session, "settings", lambda spark, values: (seen.append(values["spark.sql.shuffle.partitions"]), settings(spark, values))[1])
    assert job(spark, str(tmp_path)).count() == rows
    assert seen == ["20"]


def test_the_fold_sorts_in_its_own_tasks_and_in_more_of_them_for_a_longer_log(spark):
    assert [fold.ranges_for(rows) for rows in (0, 500_001, 20_000_000, 90_000_000)] == [2, 2, 130, 180]
    assert [fold.ranges_for(rows, cores=8) for rows in (9_000, 900_000, 9_000_000)] == [2, 8, 18]
    events = spark.range(999, -1, -1).select(  # stored last to first
        F.format_string("é%02d", F.expr("id div 100")).alias("account"), F.col("id").alias("seq"),
        (F.col("id") % 2).cast("int").alias("code"), (F.col("id") * 3 % 1000).alias("ts"))
    closes = fold.fold_closes(events, partitions=7)
    assert "Sort [account" not in closes._jdf.queryExecution().toString()
    assert closes.agg(F.count("*"), F.sum("seconds")).first() == (500, sum((i + 1) * 3 % 1000 - i * 3 % 1000 for i in range(0, 1000, 2)))
    columns = ["account", "total", "closes", "unmatched_logouts", "open_at_end"]
    for order in (("seq",), ("ts", "seq")):
        spread, whole = (fold.fold_stats(events, order_by=order, partitions=n).select(columns).orderBy("account").collect() for n in (7, None))
        assert spread == whole


@pytest.mark.parametrize("order", [("seq",), ("ts", "seq")])
def test_events_are_dealt_into_ranges_without_copies_of_their_order(spark, order):
    events = spark.createDataFrame([("a", 1, 0, 5)], "account string, seq long, code int, ts long")
    ordered = fold._ordered(events, order, None)
    after, before = ordered._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")
    assert "AS ord1" in after and "AS ord2" in after and "AS ord" not in before
    assert ordered.select("account", "ord1", "ord2").first() == (("a", 1, 0) if order == ("seq",) else ("a", 5, 1))


def test_epoch_seconds_are_digits_only(spark):
    good = ["0", "-0", "007", "-7", "9" * 18, "-" + "9" * 18, "0" * 18]
    bad = ["", "-", "+7", " 7", "7 ", "7\n", "1.5", "1e3", "٣", "1" + "0" * 18, "-1" + "0" * 18, "0" * 19, "9" * 30, None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "ts string")
    assert [r[0] for r in rows.select(is_epoch_seconds(F.col("ts"))).collect()] == [True] * len(good) + [False] * len(bad)
