"""Jobs against brute-force Python over the small tables (sf0.001 and the odd rows)."""

from __future__ import annotations

import collections
import datetime as dt
import os

import duckdb
import pytest

import models as m
from eventflow.plans import clicks, news, text

FOLDERS = ["sf0.001", "odd"]


def _rows(data_dir, table, cols):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(f"SELECT {cols} FROM read_parquet('{data_dir}/{table}.parquet')").fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_jobs(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = _rows(d, "json_lines", "line_id, file_name, line")
    parsed = {lid: m.json_value(line) for lid, _, line in rows}
    got = {r.line_id: r.kind for r in news.json_lines_classify(spark, d).collect()}
    assert got == {lid: kind for lid, (_, kind) in parsed.items()}
    objects = {lid: v for lid, (v, kind) in parsed.items() if kind == "object"}
    got = {r.line_id: (r.id, r.topic, r.createtime) for r in news.json_news_fields(spark, d).collect()}
    assert got == {lid: m.news_fields(v) for lid, v in objects.items()}
    best = {}
    for lid, v in objects.items():
        i, topic, t = m.news_fields(v)
        if i is None:
            continue
        key = (t is not None, t or dt.datetime.min, lid)
        if i not in best or key > best[i][0]:
            best[i] = (key, (topic, t, lid))
    got = {r.id: (r.topic, r.createtime, r.line_id) for r in news.news_latest_by_id(spark, d).collect()}
    assert got == {i: b[1] for i, b in best.items()}
    maps = {r.line_id: (r.fields, r.n_keys) for r in news.json_object_to_map(spark, d).collect()}
    for lid, v in objects.items():
        fields, n = maps[lid]
        assert n == len(v) and set(fields) == set(v)
        for k, x in v.items():
            if isinstance(x, str) or x is None:
                assert fields[k] == x
            else:
                assert m.json_value(fields[k])[0] == x or m.json_value("[" + fields[k] + "]")[0] == [x]
