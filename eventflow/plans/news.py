"""Jobs over the JSON-lines news table ``json_lines`` (line_id, file_name, line)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import json_records as jr
from eventflow.operators import text
from eventflow.operators.search_index import merge_postings
from eventflow.session import fresh_dir
from eventflow.sources.sinks import write_tables
from eventflow.sources.tables import read_table

NEWS_COLUMNS = ("line_id", "file_name", "id", "topic", "createtime")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "json_lines")


def _news(spark: SparkSession, data_dir: str) -> DataFrame:
    return jr.news_fields(jr.object_lines(_lines(spark, data_dir)))


def json_lines_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its kind: object, other (array) or invalid; bad lines never fail."""
    return jr.classify(_lines(spark, data_dir)).select("line_id", "kind")


def json_kind_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality report: lines per file and kind."""
    return jr.kinds_per_file(jr.classify(_lines(spark, data_dir)))


def json_news_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed news fields of each object line: line_id, id, topic, createtime."""
    return _news(spark, data_dir).select("line_id", "id", "topic", "createtime")


def json_object_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each object line as a map of its top-level keys to value text, with the key count."""
    return jr.object_to_map(jr.object_lines(_lines(spark, data_dir)))


def json_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level key: object lines holding it and the JSON types of its values."""
    return jr.key_profile(jr.object_lines(_lines(spark, data_dir)))


def news_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """News records and distinct ids per creation day."""
    return jr.news_per_day(_news(spark, data_dir))


def news_topic_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the topics of the latest version of each record."""
    latest = jr.latest_versions(_news(spark, data_dir))
    return text.word_count(latest.select(F.col("topic").alias("line")))


def news_table_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole load job: object lines into a typed news table, other lines into a quarantine.

    Writes ``out_dir/table=news`` (line_id, file_name, id, topic, createtime) and
    ``out_dir/table=quarantine`` (line_id, file_name, kind, line) in one pass; returns the
    news table.
    """
    out_dir = out_dir or fresh_dir(spark, "news-load")
    load_news(jr.classify(_lines(spark, data_dir)), out_dir)
    return read_news(spark, out_dir)


def load_news(classified: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Write classified lines in one pass: objects typed to ``table=news``, the rest with
    their kind and raw text to ``table=quarantine``."""
    is_object = F.col("kind") == jr.KIND_OBJECT
    typed = jr.news_fields(classified)
    write_tables(typed.select(
        *NEWS_COLUMNS, F.when(~is_object, F.col("kind")).alias("kind"),
        F.when(~is_object, F.col("line")).alias("line"),
        F.when(is_object, F.lit("news")).otherwise(F.lit("quarantine")).alias("table")), out_dir, mode)


def _loaded(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """One of the tables of a load; empty if the load had no such lines."""
    schema = ("line_id BIGINT, file_name STRING, id BIGINT, topic STRING, createtime TIMESTAMP_NTZ, "
              "kind STRING, line STRING, `table` STRING")
    return spark.read.schema(schema).parquet(out_dir).where(F.col("table") == table)


def read_news(spark: SparkSession, out_dir: str) -> DataFrame:
    """The news rows written by :func:`load_news`."""
    return _loaded(spark, out_dir, "news").select(*NEWS_COLUMNS)


def read_news_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined lines written by :func:`load_news`."""
    return _loaded(spark, out_dir, "quarantine").select("line_id", "file_name", "kind", "line")


def news_latest_by_id(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the latest version of each record into a news table keyed by id.

    The table is kept as numbered versions below ``table_dir``; each run merges the
    current version with the new input and writes the next one, so rerunning on the
    same input leaves the rows unchanged.
    """
    table_dir = table_dir or fresh_dir(spark, "news-latest")
    incoming = jr.latest_versions(_news(spark, data_dir))
    return upsert_latest(spark, incoming, table_dir)


def upsert_latest(spark: SparkSession, incoming: DataFrame, table_dir: str) -> DataFrame:
    """Merge (id, topic, createtime, line_id) rows into the versioned table; return the result."""
    current = _latest_version(spark, table_dir)
    merged = incoming.select("id", "topic", "createtime", "line_id")
    if current is not None:
        merged = merged.unionByName(spark.read.parquet(current))
    merged = jr.latest_versions(merged)
    # A version that a stopped run left unfinished keeps its number and is never read.
    target = os.path.join(table_dir, f"version={_next_number(spark, table_dir):06d}")
    merged.write.parquet(target)
    return spark.read.parquet(target)


def news_search_index(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """For each topic word, the ids of the records whose latest version contains it: word, ids, records.

    Below ``index_dir`` a load keeps the latest records (``records``) and the index (``words``) as tables. A
    later load merges only the records that are new or changed into the lists.
    """
    index_dir = index_dir or fresh_dir(spark, "news-index")
    return index_news(spark, jr.latest_versions(_news(spark, data_dir)), index_dir)


def index_news(spark: SparkSession, incoming: DataFrame, index_dir: str) -> DataFrame:
    """Merge (id, topic, createtime, line_id) rows into the index; return the whole index."""
    records_dir, words_dir = os.path.join(index_dir, "records"), os.path.join(index_dir, "words")
    # The index has the number of the records that it was made from. After a load that stopped between the
    # two, the next one starts from the older records that the index still stands for.
    base = _latest_version(spark, words_dir)
    number = os.path.basename(base) if base else None
    latest = upsert_latest(spark, incoming, records_dir)
    index, old, new = None, latest.limit(0), latest
    if base:
        before = spark.read.schema(latest.schema).parquet(os.path.join(records_dir, number))
        index = spark.read.parquet(base)
        old = before.join(latest, ["id", "line_id"], "left_anti")
        new = latest.join(before, ["id", "line_id"], "left_anti")
    target = os.path.join(words_dir, os.path.basename(_latest_version(spark, records_dir)))
    merge_postings(index, old, new).write.parquet(target)
    return spark.read.parquet(target).select("word", "ids", F.size("ids").cast("long").alias("records"))


def _versions(spark: SparkSession, table_dir: str) -> dict[str, bool]:
    """The table's version folders, and whether each was written to its end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    done = spark._jvm.org.apache.hadoop.fs.Path
    return {str(s.getPath().getName()): fs.exists(done(s.getPath(), "_SUCCESS")) for s in fs.listStatus(path)
            if str(s.getPath().getName()).startswith("version=")}


def _next_number(spark: SparkSession, table_dir: str) -> int:
    return max((int(name.split("=")[1]) + 1 for name in _versions(spark, table_dir)), default=0)


def _latest_version(spark: SparkSession, table_dir: str) -> str | None:
    names = [name for name, complete in _versions(spark, table_dir).items() if complete]
    return os.path.join(table_dir, max(names)) if names else None


def classify_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole classing job over JSON-lines files: file_name, line, kind for every line."""
    from eventflow.sources.files import read_json_lines

    return jr.classify(read_json_lines(spark, path)).select("file_name", "line", "kind")
