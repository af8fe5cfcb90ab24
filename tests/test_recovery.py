"""Jobs on clean or one-sided input, after a stopped run, and with values that nearly match."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from eventflow.operators import session_fold as fold
from eventflow.operators.assign import assign_weighted
from eventflow.operators.sessions import with_next_code
from eventflow.plans import news, sessions

LOG = "seq long, log_file string, code string, ts string, account string"


def write(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(path))


def test_clean_log_has_an_empty_quarantine(spark, tmp_path):
    write(spark, tmp_path / "session_log.parquet", [(1, "a", "0", "10", "x")], LOG)
    assert sessions.session_log_quarantine(spark, str(tmp_path)).collect() == []


def test_news_without_objects_loads_an_empty_table(spark, tmp_path):
    write(spark, tmp_path / "json_lines.parquet", [(1, "f", "[1]"), (2, "f", None)], "line_id long, file_name string, line string")
    out = str(tmp_path / "out")
    assert news.news_table_load(spark, str(tmp_path), out).collect() == []
    assert news.read_news_quarantine(spark, out).count() == 2


def test_unfinished_news_version_is_passed_over(spark, tmp_path):
    def rows(topic, line):
        return spark.createDataFrame([(1, topic, dt.datetime(2026, 1, line), line)],
                                     "id long, topic string, createtime timestamp_ntz, line_id long")

    table = str(tmp_path / "news")
    news.upsert_latest(spark, rows("old", 1), table)
    os.makedirs(os.path.join(table, "version=000001"))  # a run that stopped before its end
    assert [r.topic for r in news.upsert_latest(spark, rows("new", 2), table).collect()] == ["new"]
    assert [r.topic for r in news.upsert_latest(spark, rows("older", 1), table).collect()] == ["new"]


def test_range_passes_have_one_consumer(spark):
    # With two, adaptive execution may merge partitions differently for each.
    events = spark.createDataFrame([("a", 1, 0, 5), ("a", 2, 1, 9)], "account string, seq long, code int, ts long")
    for df in (fold.fold_closes(events), with_next_code(events)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") == 1
    assert [tuple(r)[:5] for r in fold.fold_closes(events).collect()] == [("a", 2, 1, 5, 9)]


def test_weighted_draw_is_an_equi_join(spark):
    options = spark.range(1, 2001).select("id", F.lit(1).alias("weight"))
    drawn = assign_weighted(spark.range(5000).withColumnRenamed("id", "row"), options, "row", "s")
    assert "NestedLoop" not in drawn._jdf.queryExecution().executedPlan().toString()
    assert drawn.count() == 5000
