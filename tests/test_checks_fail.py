"""Jobs that must refuse bad input instead of producing a result."""

from __future__ import annotations

import os
import tempfile

import pytest

from eventflow.operators.assign import assign_weighted
from eventflow.operators.sessions import typed_events
from eventflow.plans.clicks import encode_click_lines


def test_strict_typing_fails_on_bad_epoch_seconds(spark):
    # Made-up log lines with a damaged timestamp.
    log = spark.createDataFrame(
        [(1, "f", "0", "10", "a"), (2, "f", "1", "1.5e1", "a"), (3, "f", "9", "x", "a")],
        "seq BIGINT, log_file STRING, code STRING, ts STRING, account STRING")
    assert [r.seq for r in typed_events(log).collect()] == [1]
    with pytest.raises(Exception, match="invalid epoch seconds"):
        typed_events(log, strict=True).collect()


@pytest.mark.parametrize("weights", [[1, -1], [0, 0]])
def test_weighted_draw_rejects_bad_weights(spark, weights):
    options = spark.createDataFrame([(i + 1, w) for i, w in enumerate(weights)], "id BIGINT, weight INT")
    rows = spark.range(5).withColumnRenamed("id", "row_id")
    with pytest.raises(ValueError):
        assign_weighted(rows, options, "row_id", "seed")


def test_encode_sets_rejects_aside_with_reason(spark, small_dir):
    rejects = os.path.join(tempfile.mkdtemp(prefix="rejects-"), "out")
    accepted = encode_click_lines(spark, small_dir, rejects)
    reasons = {r.reject for r in spark.read.parquet(rejects).collect()}
    assert reasons <= {"null_field", "space_in_field"} and reasons
    total = spark.read.parquet(os.path.join(small_dir, "adclick_log.parquet")).count()
    assert accepted.count() + spark.read.parquet(rejects).count() == total
