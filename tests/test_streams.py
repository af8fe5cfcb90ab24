"""Streaming jobs over files landing in a folder, with restarts on the same checkpoint."""

from __future__ import annotations

import os
import tempfile
from eventflow.operators.text import word_count

TEXT_SCHEMA = "line_id BIGINT, arrived_at TIMESTAMP, channel STRING, line STRING"
LOG_SCHEMA = "seq BIGINT, log_file STRING, code STRING, ts STRING, account STRING"


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_latest_by_id_rerun_changes_nothing(spark, small_dir):
    from eventflow.plans.news import news_latest_by_id

    table_dir = tempfile.mkdtemp(prefix="latest-")
    once = sorted(tuple(r) for r in news_latest_by_id(spark, small_dir, table_dir).collect())
    twice = sorted(tuple(r) for r in news_latest_by_id(spark, small_dir, table_dir).collect())
    assert once == twice
