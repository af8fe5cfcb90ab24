"""Tokenizer and JSON classing on small hand-written rows, odd ones included."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventflow.functions.tokens import tokens
from eventflow.operators import json_records as jr
from eventflow.sources.tables import read_table

TOKEN_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("A a,", ["A", "a,"]),
    ("x y z", ["x y", "z"]),
    (None, None),
]

JSON_CASES = [
    ('{"id":3,"topic":"Café 菜单","createtime":"2024-03-01 08:00:00"}', "object"),
    ("{}", "object"),
    (' \t{"a":{"b":[1,null]}}\r\n', "object"),
    ('{"a":1,"a":2}', "object"),
    ("[1,2]", "other"),
    ("42", "invalid"),
    ('"s"', "invalid"),
    ("null", "invalid"),
    ('{"id":', "invalid"),
    ("{'id':1}", "invalid"),
    ('{"a":1} x', "invalid"),
    ('{"a":1}] x', "invalid"),
    ('{"a":1},{"a":2}', "invalid"),
    ("", "invalid"),
    ("   ", "invalid"),
    (None, "invalid"),
    ('{"a":1}\u00a0', "invalid"),  # a no-break space is not JSON white space
    ('{"a":1} ', "object"),
]


def test_tokens(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(TOKEN_CASES)],
                               "i INT, line STRING")
    got = {r.i: r.t for r in df.select("i", tokens(F.col("line")).alias("t")).collect()}
    assert [got[i] for i in range(len(TOKEN_CASES))] == [t for _, t in TOKEN_CASES]


def test_json_kinds(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(JSON_CASES)],
                               "line_id BIGINT, line STRING")
    got = {r.line_id: r.kind for r in jr.classify(df).select("line_id", "kind").collect()}
    assert [got[i] for i in range(len(JSON_CASES))] == [k for _, k in JSON_CASES]


def test_object_members_keep_written_values():
    line = ' {"n": 1.50, "e":1e2, "s":"caf\\u00e9", "t": true, "z": null,' \
           ' "a": [1, "x y" ,{"k" : "\\u00e9"}], "n": -0}'
    assert jr.object_members(line) == {
        "e": "1e2", "s": "café", "t": "true", "z": None,
        "a": '[1,"x y",{"k":"\\u00e9"}]', "n": "-0"}


def test_news_fields_types(spark):
    rows = [(1, '{"id": 7, "topic": "a\\"b", "createtime": "2026-02-03 04:05:06"}'),
            (2, '{"id": 7.0, "topic": 5, "createtime": "2026-02-30 04:05:06"}'),
            (3, '{"id": "7", "createtime": "2026-02-03T04:05:06"}'),
            (4, '{"id": 18446744073709551616}')]
    df = spark.createDataFrame(rows, "line_id BIGINT, line STRING")
    got = {r.line_id: (r.id, r.topic, r.createtime is not None)
           for r in jr.news_fields(jr.object_lines(df)).collect()}
    assert got == {1: (7, 'a"b', True), 2: (None, None, False), 3: (None, None, False),
                   4: (None, None, False)}


def test_json_map_on_table(spark, small_dir):
    lines = read_table(spark, small_dir, "json_lines")
    maps = jr.object_to_map(jr.object_lines(lines))
    assert maps.count() == jr.object_lines(lines).count()


def test_tokens_match_plain_split_on_random_lines(spark):
    import random

    from models import tokens as model_tokens

    rng = random.Random(3)
    alphabet = [" ", " ", " ", "a", "B", "\t", " ", "é", "é", "-", "😀", ","]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    lines += [None, "", " ", "  x  ", "x" * 5000 + " " + "y"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i INT, line STRING")
    got = {r.i: r.t for r in df.select("i", tokens(F.col("line")).alias("t")).collect()}
    for i, line in enumerate(lines):
        expected = model_tokens(line) if line is not None else None
        assert (got[i] if got[i] is not None else None) == (expected if line is not None else None)
