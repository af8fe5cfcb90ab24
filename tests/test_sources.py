"""File sources and sinks: CSV with a byte-order mark, JSON-lines files, text output."""

from __future__ import annotations

import os
import tempfile

import pytest

from eventflow.operators.filters import keep_multiples
from eventflow.operators.text import word_count
from eventflow.plans.news import classify_json_files
from eventflow.session import settings
from eventflow.sources.files import from_values, read_session_csv, write_counts_text, write_session_csv
from eventflow.sources.messages import kafka_records, socket_lines, write_kafka


def test_values_and_multiples(spark):
    values = from_values(spark, [(i,) for i in range(1, 11)], "value INT")
    assert [r.value for r in keep_multiples(values, "value").orderBy("value").collect()] == [2, 4, 6, 8, 10]


def test_session_csv_reads_bom_and_file_order(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    day1 = os.path.join(root, "log_file=day1")
    day2 = os.path.join(root, "log_file=day2")
    os.makedirs(day1)
    os.makedirs(day2)
    # Made-up log lines; the first file starts with a byte-order mark.
    with open(os.path.join(day1, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write("\ufeff0,10,a\n1,25,a\n")
    with open(os.path.join(day2, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write('3,30,"b,c"\n,,""\n')
    rows = [tuple(r) for r in read_session_csv(spark, root).orderBy("seq").collect()]
    assert rows == [(1, "day1", "0", "10", "a"), (2, "day1", "1", "25", "a"),
                    (3, "day2", "3", "30", "b,c"), (4, "day2", None, None, "")]


def test_session_csv_keeps_line_breaks_inside_values(spark):
    # Made-up accounts with line breaks, quotes and the escape character itself.
    accounts = ["a\nb", "c\r\n", "\u0010n", "\u0010\n", '"d",\n"', "\n", "", None, "e\\nf"]
    log = from_values(spark, [(i, "day1", "0", "10", a) for i, a in enumerate(accounts, 1)],
                      "seq BIGINT, log_file STRING, code STRING, ts STRING, account STRING")
    target = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_session_csv(log, target)
    back = read_session_csv(spark, target).orderBy("seq").collect()
    assert [(r.seq, r.code, r.ts, r.account) for r in back] == [(i, "0", "10", a) for i, a in enumerate(accounts, 1)]


def test_session_csv_is_scanned_once_to_count_and_once_to_read(spark, tmp_path):
    # Made-up log lines: a log file in two parts, a file without a line, and lines whose log file has no name.
    files = {"log_file=b/part-0.csv": 40, "log_file=b/part-1.csv": 1, "log_file=a/part-0.csv": 30, "log_file=c/part-0.csv": 0,
             "log_file=__HIVE_DEFAULT_PARTITION__/part-0.csv": 3}
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("".join(f"0,{i},{name[9]}{name[-5]}\n" for i in range(lines)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50"}):  # so that files are read in several splits
        log = read_session_csv(spark, str(tmp_path))
        assert log._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2
        rows = [(r.seq, r.log_file, r.ts, r.account) for r in log.orderBy("seq").collect()]
    expected = [("a", str(i), "a0") for i in range(30)] + [("b", str(i), "b0") for i in range(40)] + [("b", "0", "b1")]
    assert rows == [(seq, *line) for seq, line in enumerate(expected, 4)]  # the three lines without a file name count before all others


class Wiring:
    """Stands in for a stream reader or a writer: records what it is told, and loads ``rows``."""

    def __init__(self, rows=None):
        self.rows, self.options, self.kind, self.saved = rows, {}, None, False
        self.readStream = self

    def format(self, kind):
        self.kind = kind
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.rows

    def save(self):
        self.saved = True


def test_kafka_source_subscribes_to_its_topics():
    reader = Wiring()
    kafka_records(reader, "host:9092", ["a", "b"], maxOffsetsPerTrigger="10")
    assert reader.kind == "kafka"
    assert reader.options == {"kafka.bootstrap.servers": "host:9092", "subscribe": "a,b",
                              "startingOffsets": "earliest", "maxOffsetsPerTrigger": "10"}


def test_socket_source_gives_lines_with_their_arrival(spark):
    reader = Wiring(spark.sql("select 'x y' as value, timestamp'2026-02-01 00:00:00' as timestamp"))
    lines = socket_lines(reader, "host", 9999)
    assert (reader.kind, reader.options) == ("socket", {"host": "host", "port": 9999, "includeTimestamp": "true"})
    assert lines.columns == ["line", "arrived_at"] and lines.first().line == "x y"


def test_kafka_sink_writes_text_values_to_one_topic(spark, monkeypatch):
    writer, written = Wiring(), []
    messages = from_values(spark, [(7, b"k", "left out")], "value INT, key BINARY, other STRING")
    monkeypatch.setattr(type(messages), "write", property(lambda df: written.append(df.schema.simpleString()) or writer))
    write_kafka(messages, "host:9092", "clicks")
    assert written == ["struct<value:string,key:binary>"]
    assert writer.saved and writer.kind == "kafka"
    assert writer.options == {"kafka.bootstrap.servers": "host:9092", "topic": "clicks"}


def test_json_files_are_classed_per_line(spark):
    root = tempfile.mkdtemp(prefix="json-")
    # Made-up JSON lines, one of them with trailing junk.
    with open(os.path.join(root, "a.json"), "w", encoding="utf-8") as f:
        f.write('{"id": 1}\n[1]\n{"id": 2} junk\n\n')
    kinds = sorted((r.line, r.kind) for r in classify_json_files(spark, root).collect())
    assert kinds == [("", "invalid"), ('[1]', "other"), ('{"id": 1}', "object"),
                     ('{"id": 2} junk', "invalid")]


def test_counts_text_is_unescaped_and_refuses_existing_folder(spark):
    lines = from_values(spark, [("a, a,",), ("",)], "line STRING")
    target = os.path.join(tempfile.mkdtemp(prefix="counts-"), "out")
    write_counts_text(word_count(lines), target)
    written = sorted(r.value for r in spark.read.text(target).collect())
    assert written == ["(,1)", "(a,,2)"]
    with pytest.raises(Exception):
        write_counts_text(word_count(lines), target)
