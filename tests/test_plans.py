"""Physical plans: shuffles, partial aggregation, pushdown, and no row-at-a-time Python."""

from __future__ import annotations

import contextlib
import io
import re

from eventflow.plans import clicks, sessions, text


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def _nodes(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.M)


def test_fold_is_one_range_shuffle_and_arrow_batches(spark, small_dir):
    plan = _plan(sessions.online_time_report(spark, small_dir))
    nodes = _nodes(plan)
    assert nodes.count("Exchange") == 2  # the range shuffle and the small merge shuffle
    assert "rangepartitioning" in plan
    assert "MapInArrow" in nodes and "FlatMapGroupsInArrow" in nodes
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(account)]" in plan
    assert re.search(r"ReadSchema: struct<seq:bigint,code:string,ts:string,account:string>", plan)


def test_word_count_combines_before_the_shuffle(spark, small_dir):
    nodes = _nodes(_plan(text.word_count(spark, small_dir)))
    first_exchange = nodes.index("Exchange")
    assert "HashAggregate" in nodes[:first_exchange]
    assert nodes.count("Exchange") == 1


def test_click_reports_prune_and_push_down(spark, small_dir):
    plan = _plan(clicks.ad_clicks_per_area_city_ad_day(spark, small_dir))
    assert "EqualTo(topic,adclick)" in plan
    assert "offset" not in re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
