"""JSON-lines news records: classing, typed fields, maps, key profiles and latest versions."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.json_text import (
    KIND_OBJECT,
    allow_duplicate_keys,
    integer_field,
    json_kind,
    json_type,
    news_time,
    parse_whole,
    string_field,
)
from eventflow.session import ship_package


def classify(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``value`` (VARIANT of an object or array line, else null) and ``kind``."""
    allow_duplicate_keys(lines.sparkSession)
    parsed = lines.withColumn("value", parse_whole(F.col(line_col)))
    return parsed.withColumn("kind", json_kind(F.col("value")))


def object_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Only the lines classed 'object', with their parsed ``value``."""
    return classify(lines, line_col).where(F.col("kind") == KIND_OBJECT)


def news_fields(objects: DataFrame) -> DataFrame:
    """Typed news fields of object lines: id BIGINT, topic STRING, createtime TIMESTAMP_NTZ."""
    value = F.col("value")
    return objects.select(
        "*",
        integer_field(value, "$.id").alias("id"),
        string_field(value, "$.topic").alias("topic"),
        news_time(string_field(value, "$.createtime")).alias("createtime"),
    ).drop("value")


def latest_versions(news: DataFrame) -> DataFrame:
    """Per non-null id, the version with the greatest createtime (null lowest), then line_id.

    ``max_by`` over a (createtime, line_id) struct is a plain aggregate: it is combined
    map-side, so an id with many versions does not gather them in one task.
    """
    ranked = F.struct(F.coalesce(F.col("createtime").isNotNull(), F.lit(False)).alias("has_time"),
                      F.col("createtime"), F.col("line_id"))
    best = F.max_by(F.struct("topic", "createtime", "line_id"), ranked)
    return (news.where(F.col("id").isNotNull()).groupBy("id").agg(best.alias("b"))
            .select("id", "b.topic", "b.createtime", "b.line_id"))


def key_profile(objects: DataFrame) -> DataFrame:
    """Per top-level key: object lines holding it and the sorted JSON types of its values."""
    fields = objects.select(F.explode(
        F.variant_get(F.col("value"), "$", "map<string,variant>")).alias("key", "v"))
    return (fields.groupBy("key")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.array_sort(F.collect_set(json_type(F.col("v")))).alias("types")))


# ----------------------------------------------------------------------------------------
# Object line -> map of top-level key to value text, values kept as written.

_WS = " \t\r\n"


def _skip_ws(s: str, i: int) -> int:
    while i < len(s) and s[i] in _WS:
        i += 1
    return i


def _string_end(s: str, i: int) -> int:
    """Index just past the JSON string starting at s[i] == '"'."""
    i += 1
    while True:
        c = s[i]
        if c == "\\":
            i += 2
        elif c == '"':
            return i + 1
        else:
            i += 1


def _value_end(s: str, i: int) -> int:
    """Index just past the JSON value starting at s[i]."""
    c = s[i]
    if c == '"':
        return _string_end(s, i)
    if c in "{[":
        depth = 0
        while True:
            c = s[i]
            if c == '"':
                i = _string_end(s, i)
                continue
            if c in "{[":
                depth += 1
            elif c in "}]":
                depth -= 1
                if depth == 0:
                    return i + 1
            i += 1
    while i < len(s) and s[i] not in ",}]" + _WS:
        i += 1
    return i


def _compact(raw: str) -> str:
    """A JSON array/object text with white space outside strings removed."""
    out = []
    i = 0
    while i < len(raw):
        c = raw[i]
        if c == '"':
            j = _string_end(raw, i)
            out.append(raw[i:j])
            i = j
        else:
            if c not in _WS:
                out.append(c)
            i += 1
    return "".join(out)


def object_members(line: str) -> dict[str, str | None]:
    """Top-level members of a valid JSON object line as key -> value text.

    A string gives its unescaped text; a number, true or false its text as written; null
    gives None; an array or object its text without insignificant white space, strings
    as written. With a repeated key the last occurrence wins.
    """
    members: dict[str, str | None] = {}
    i = _skip_ws(line, 0) + 1
    while True:
        i = _skip_ws(line, i)
        if line[i] == "}":
            return members
        if line[i] == ",":
            i = _skip_ws(line, i + 1)
        j = _string_end(line, i)
        key = json.loads(line[i:j])
        i = _skip_ws(line, j) + 1  # past ':'
        i = _skip_ws(line, i)
        j = _value_end(line, i)
        raw = line[i:j]
        if raw[0] == '"':
            value = json.loads(raw)
        elif raw[0] in "{[":
            value = _compact(raw)
        elif raw == "null":
            value = None
        else:
            value = raw
        members.pop(key, None)
        members[key] = value
        i = j


_MAP_SCHEMA = pa.schema([
    ("line_id", pa.int64()),
    ("entries", pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())]))),
])


def _members_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("line_id").to_pylist()
        lines = batch.column("line").to_pylist()
        entries = [[{"key": k, "value": v} for k, v in object_members(line).items()]
                   for line in lines]
        yield pa.RecordBatch.from_pydict({"line_id": ids, "entries": entries}, schema=_MAP_SCHEMA)


def object_to_map(objects: DataFrame, line_col: str = "line") -> DataFrame:
    """line_id, fields MAP<STRING,STRING> of top-level members as written, n_keys INT.

    Values must keep their written form (``1.50`` stays ``1.50``), which the JVM JSON
    readers normalise, so a small Arrow-batched scanner splits the already validated line.
    """
    ship_package(objects.sparkSession)
    entries = objects.select("line_id", F.col(line_col).alias("line")).mapInArrow(
        _members_batches, "line_id BIGINT, entries ARRAY<STRUCT<key: STRING, value: STRING>>")
    return entries.select("line_id", F.map_from_entries("entries").alias("fields"),
                          F.size("entries").alias("n_keys"))


def kinds_per_file(classified: DataFrame) -> DataFrame:
    """file_name, kind, lines."""
    return classified.groupBy("file_name", "kind").agg(F.count(F.lit(1)).alias("lines"))


def news_per_day(news: DataFrame) -> DataFrame:
    """Per creation day: records (lines with a createtime) and distinct non-null ids."""
    dated = news.where(F.col("createtime").isNotNull())
    return (dated.groupBy(F.to_date("createtime").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("id").alias("distinct_ids")))

