"""File sources and sinks: text lines, headerless session CSV, JSON lines, word-count text.

Readers declare their schema (no inference) so a job reads each file once and the scan is
split freely. Writers fail when the target exists unless told otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

SESSION_CSV_SCHEMA = "code STRING, ts STRING, account STRING"

# Options that make a CSV value read back exactly as written: no trimming, nulls as an
# unquoted empty field, quotes escaped by doubling. Empty strings are written as a quoted
# empty field (the writer's default). On reading, the null marker is a NUL character the
# reader maps unquoted empty fields to, so a quoted empty field stays an empty string.
_CSV_EXACT = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}
# Line breaks inside a value are written as a control character (U+0010) and a letter, so that
# every row is one line and large files can still be read in splits.
_LINE_ESCAPES = [("\u0010", "\u0010e"), ("\n", "\u0010n"), ("\r", "\u0010r")]


def _on_one_line(name: str) -> Column:
    value = F.col(name)
    for plain, escaped in _LINE_ESCAPES:
        value = F.replace(value, F.lit(plain), F.lit(escaped))
    return value.alias(name)


def _with_line_breaks(name: str) -> Column:
    """Undo :func:`_on_one_line`."""
    value = F.col(name)
    for plain, escaped in reversed(_LINE_ESCAPES):
        value = F.replace(value, F.lit(escaped), F.lit(plain))
    return value.alias(name)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: ``line STRING``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_session_csv(log: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write each ``log_file`` as one headerless CSV file of code, ts, account, in seq order.

    Files land in ``path/log_file=<name>/``. Rows are shuffled by log file (one daily file
    per task) and sorted by seq inside it; ``seq`` itself is not written. Line breaks inside
    values are escaped, and :func:`read_session_csv` restores them.
    """
    (log.select("log_file", "seq", *map(_on_one_line, ("code", "ts", "account")))
     .repartition("log_file")
     .sortWithinPartitions("log_file", "seq")
     .drop("seq")
     .write.mode(mode).options(**_CSV_EXACT).partitionBy("log_file").csv(path))


def read_session_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless session CSV files back with a declared three-string schema.

    Returns seq, log_file, code, ts, account. ``seq`` is the line's position in the whole
    log, files taken in ``log_file`` order: the lines before its split plus the line's position
    in the split. One more scan, which parses no values, counts the lines of each split. Those
    counts, one row per split, are summed in order and joined back; adaptive execution
    broadcasts them when their measured size is small.
    """
    raw = (spark.read.schema(SESSION_CSV_SCHEMA + ", log_file STRING")
           .options(**_CSV_EXACT).option("nullValue", "\u0000").option("multiLine", "false")
           .csv(path)
           .select("log_file", *map(_with_line_breaks, ("code", "ts", "account")),
                   F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_row")))
    splits = (raw.groupBy("log_file", "_file", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")))
    earlier = Window.orderBy("log_file", "_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .where(F.col("log_file").isNotNull())  # lines outside any named log file count, but are not returned
               .select("_file", "_block", "_first", "_before"))
    return (raw.join(offsets, ["_file", "_block"])
            .select((F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("seq"),
                    "log_file", "code", "ts", "account"))


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines files as raw lines: file_name, line. Nothing is parsed or dropped.

    Parsing and classing happen in ``eventflow.operators.json_records.classify``, so a
    bad line never fails the scan.
    """
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"),
                                        F.col("value").alias("line"))


def from_values(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small in-memory collection as a DataFrame with a declared schema."""
    return spark.createDataFrame(rows, schema)


def write_counts_text(counts: DataFrame, path: str) -> None:
    """Write word counts as '(word,count)' text lines into a new folder; fail if it exists.

    Tokens are not escaped: the token 'a,' gives '(a,,1)' and the empty token '(,1)'.
    """
    lines = counts.select(F.format_string("(%s,%d)", F.col("word"), F.col("count")).alias("line"))
    lines.write.mode("errorifexists").text(path)


def write_lines_text(lines: DataFrame, path: str) -> None:
    """Write a ``line`` column as text part files into a new folder; fail if it exists."""
    lines.select("line").write.mode("errorifexists").text(path)
