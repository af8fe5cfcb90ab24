"""Plain-Python models of the jobs' rules, for brute-force checks on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re

EPOCH = dt.datetime(1970, 1, 1)


def tokens(line):
    """Single-space tokens with trailing empties dropped."""
    if line is None:
        return []
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    return [] if trimmed == "" else trimmed.split(" ")


def _reject(value):
    raise ValueError(value)


def json_value(line):
    """(value, kind) of a line under strict RFC 8259 parsing."""
    if line is None:
        return None, "invalid"
    try:
        value = json.loads(line.strip(" \t\r\n"), parse_constant=_reject)
    except ValueError:
        return None, "invalid"
    if isinstance(value, dict):
        return value, "object"
    if isinstance(value, list):
        return value, "other"
    return None, "invalid"


def is_long(x):
    return isinstance(x, int) and not isinstance(x, bool) and -(2 ** 63) <= x < 2 ** 63


def news_time(x):
    if not isinstance(x, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", x):
        return None
    try:
        return dt.datetime.strptime(x, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def news_fields(value):
    topic = value.get("topic")
    return (value.get("id") if is_long(value.get("id")) else None,
            topic if isinstance(topic, str) else None, news_time(value.get("createtime")))


def click(value):
    """Typed fields of an ad-click message value, or None when malformed."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
    parts = text.split(" ")
    if len(parts) != 5 or "" in parts:
        return None
    if not (re.fullmatch(r"-?[0-9]+", parts[0]) and re.fullmatch(r"[0-9]+", parts[3])
            and re.fullmatch(r"[0-9]+", parts[4])):
        return None
    ts, user, ad = int(parts[0]), int(parts[3]), int(parts[4])
    if not -(2 ** 63) <= ts < 2 ** 63 or user >= 2 ** 31 or ad >= 2 ** 31:
        return None
    return ts, parts[1], parts[2], user, ad


def utc_naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t
