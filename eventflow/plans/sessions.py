"""Jobs over the login/logout log table ``session_log``.

Every job takes the SparkSession and the folder holding the tables, and returns a
DataFrame. Jobs that must also write a table take an output folder, defaulting to a new
folder below the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventflow.functions.epoch import MAX_SECONDS, MIN_SECONDS, utc_date_from_seconds, utc_ntz_from_seconds
from eventflow.operators import session_fold as fold
from eventflow.operators.running import open_at_once
from eventflow.operators.sessions import (
    event_history,
    fold_input,
    keep_codes,
    kept_rows,
    typed_events,
    validate_lines,
    with_next_code,
)
from eventflow.session import fresh_dir, small_tasks
from eventflow.sources.files import read_session_csv, write_session_csv
from eventflow.sources.sinks import write_tables
from eventflow.sources.tables import read_table


# Hours expanded per task piece by online_accounts_per_hour.
HOUR_CHUNK = 1024


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_log")


def _ranges(spark: SparkSession, data_dir: str) -> int:
    """Range partitions for a fold of the log. Counting a stored table reads no column."""
    return fold.ranges_for(_log(spark, data_dir).count(), spark.sparkContext.defaultParallelism)


def session_code_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines whose code is a session code by exact text: seq, code INT, ts, account."""
    return keep_codes(_log(spark, data_dir))


def session_next_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept line with the code of the same account's next kept line in file order."""
    return with_next_code(kept_rows(_log(spark, data_dir)))


def account_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's kept events (seq, code, ts) as one list in file order."""
    return event_history(kept_rows(_log(spark, data_dir)))


def typed_session_events(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Kept lines typed: seq, account, code INT, ts BIGINT, event_time TIMESTAMP_NTZ."""
    return typed_events(_log(spark, data_dir), strict=strict).select(
        "seq", "account", "code", "ts", "event_time")


def online_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online seconds per account under the look-ahead rules, events in file (seq) order."""
    return fold.online_time(fold_input(_log(spark, data_dir)), fold.LOOKAHEAD, partitions=_ranges(spark, data_dir))


def online_time_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online seconds per account under the bracket rules."""
    return fold.online_time(fold_input(_log(spark, data_dir)), fold.BRACKET, partitions=_ranges(spark, data_dir))


def online_time_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look-ahead online seconds with each account's events ordered by (ts, seq)."""
    return fold.online_time(fold_input(_log(spark, data_dir)), fold.LOOKAHEAD, partitions=_ranges(spark, data_dir),
                            order_by=("ts", "seq"))


def online_time_rules_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rule sets side by side per account, with bracket - lookahead."""
    events, ranges = fold_input(_log(spark, data_dir)), _ranges(spark, data_dir)
    look = fold.online_time(events, fold.LOOKAHEAD, partitions=ranges).withColumnRenamed("online_time", "lookahead")
    brk = fold.online_time(events, fold.BRACKET, partitions=ranges).withColumnRenamed("online_time", "bracket")
    return (look.join(brk, "account")
            .select("account", "lookahead", "bracket",
                    (F.col("bracket") - F.col("lookahead")).alias("difference")))


def session_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every closed look-ahead session: account, close_seq, close_code, start_ts, end_ts, seconds."""
    return fold.fold_closes(fold_input(_log(spark, data_dir)), fold.LOOKAHEAD, partitions=_ranges(spark, data_dir))


def session_intervals_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every closed bracket span, including free-standing idle-to-resume spans."""
    return fold.fold_closes(fold_input(_log(spark, data_dir)), fold.BRACKET, partitions=_ranges(spark, data_dir))


def unmatched_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: closes, logouts and resumes the fold could not match, entries left open."""
    return fold.fold_stats(fold_input(_log(spark, data_dir)), fold.LOOKAHEAD, partitions=_ranges(spark, data_dir)).select(
        "account", "closes", "unmatched_logouts", "unmatched_resumes", "open_at_end")


def top_online_accounts(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` accounts with the most look-ahead online time; ties by account."""
    top = online_time_report(spark, data_dir).orderBy(
        F.col("online_time").desc(), F.col("account").asc()).limit(k)
    rank = Window.orderBy(F.col("online_time").desc(), F.col("account").asc())
    return top.select(F.row_number().over(rank).alias("rank"), "account", "online_time")


def online_time_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look-ahead online seconds and closes per account and UTC day of each close."""
    closes = session_intervals(spark, data_dir)
    return (closes.groupBy("account", utc_date_from_seconds(F.col("end_ts")).alias("day"))
            .agg(F.sum("seconds").alias("online_time"), F.count(F.lit(1)).alias("sessions")))


def session_length_quantiles(spark: SparkSession, data_dir: str,
                             accuracy: int = 10000) -> DataFrame:
    """Count, exact min/max and approximate p50/p90/p99 of look-ahead session lengths.

    ``percentile_approx`` keeps a bounded sketch per task; rank error is 1/accuracy.
    """
    closes = session_intervals(spark, data_dir)
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return (closes.agg(F.count(F.lit(1)).alias("sessions"), F.min("seconds").alias("min_seconds"),
                       F.max("seconds").alias("max_seconds"), q.alias("q"))
            .select("sessions", "min_seconds", "max_seconds",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def _hour_marks(closes: DataFrame) -> DataFrame:
    """(h, d): by how much the number of accounts online changes at each hour."""
    closes = (closes.where(F.col("seconds") > 0)
              .where((F.col("end_ts") > MIN_SECONDS) & (F.col("start_ts") <= MAX_SECONDS)))
    first_hour = F.floor(F.greatest("start_ts", F.lit(MIN_SECONDS)) / 3600)
    end_hour = F.floor(F.least(F.col("end_ts") - 1, F.lit(MAX_SECONDS)) / 3600) + 1  # exclusive
    marks = closes.select("account", F.explode(F.array(
        F.struct(first_hour.alias("h"), F.lit(1).alias("d")),
        F.struct(end_hour.alias("h"), F.lit(-1).alias("d")))).alias("m"))
    marks = (marks.groupBy("account", F.col("m.h").alias("h"))
             .agg(F.sum(F.col("m.d")).alias("d")).where(F.col("d") != 0))
    per_account = Window.partitionBy("account").orderBy("h")
    depth = marks.select("account", "h", F.sum("d").over(per_account).alias("depth"),
                         F.lead("h").over(per_account).alias("next_h"))
    covered = depth.where((F.col("depth") > 0) & F.col("next_h").isNotNull())
    # One +1 at the start and -1 at the end of each covered range of each account.
    return (covered.select(F.explode(F.array(
        F.struct(F.col("h").alias("h"), F.lit(1).alias("d")),
        F.struct(F.col("next_h").alias("h"), F.lit(-1).alias("d")))).alias("m"))
        .groupBy(F.col("m.h").alias("h")).agg(F.sum(F.col("m.d")).alias("d")))


def online_accounts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts online in each UTC hour, from closes with positive length.

    Work is kept proportional to the answer, not to interval lengths: each account's
    intervals become +1/-1 marks at hour boundaries, summed per (account, hour) before
    the shuffle; a running sum per account (rows bounded by the hours it touches) gives
    the hour ranges it covers; those ranges become global +1/-1 marks per hour whose
    running sum is the account count, and only covered hours are expanded.

    Only hours that a timestamp can show count: intervals are cut to the years 1 to 9999.
    """
    path = fresh_dir(spark, "hour-marks")
    with small_tasks(spark, _log(spark, data_dir).count()):
        _hour_marks(session_intervals(spark, data_dir)).write.parquet(path)
    global_marks = spark.read.parquet(path)
    timeline = Window.orderBy("h")
    counts = global_marks.select("h", F.sum("d").over(timeline).alias("accounts"),
                                 F.lead("h").over(timeline).alias("next_h"))
    # Covered ranges are cut into chunks of HOUR_CHUNK hours and spread over tasks before
    # they are expanded, so one very long range does not expand in a single task.
    chunk = F.lit(HOUR_CHUNK)
    pieces = (counts.where((F.col("accounts") > 0) & F.col("next_h").isNotNull())
              .select(F.explode(F.sequence(F.col("h"), F.col("next_h") - 1, chunk)).alias("c"),
                      "next_h", "accounts")
              .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "c"))
    hours = pieces.select(
        F.explode(F.sequence(F.col("c"), F.least(F.col("c") + chunk, F.col("next_h")) - 1))
        .alias("h"), "accounts")
    return hours.select(
        utc_ntz_from_seconds(F.col("h") * 3600).alias("hour"),
        F.col("accounts").cast("bigint").alias("accounts"))


def account_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account with a closed look-ahead session: online seconds, sessions, the longest
    and the mean session, and the first and last close time (UTC)."""
    closes = session_intervals(spark, data_dir)
    return closes.groupBy("account").agg(
        F.sum("seconds").alias("online_time"), F.count(F.lit(1)).alias("sessions"),
        F.max("seconds").alias("longest_seconds"),
        F.avg("seconds").alias("mean_seconds"),
        utc_ntz_from_seconds(F.min("end_ts")).alias("first_close"),
        utc_ntz_from_seconds(F.max("end_ts")).alias("last_close"))


def daily_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events per account, UTC day of ts and code."""
    typed = typed_events(_log(spark, data_dir))
    return (typed.groupBy("account", F.to_date(F.col("event_time")).alias("day"), "code")
            .agg(F.count(F.lit(1)).alias("events")))


def account_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: first and last ts, typed event count and distinct log files."""
    typed = typed_events(_log(spark, data_dir))
    return typed.groupBy("account").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"), F.countDistinct("log_file").alias("files"))


def approx_active_accounts_per_day(spark: SparkSession, data_dir: str,
                                   rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact typed event count and HyperLogLog++ distinct accounts."""
    typed = typed_events(_log(spark, data_dir))
    return (typed.groupBy(F.to_date(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("account", rsd).alias("accounts")))


def session_log_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per log file and validation outcome."""
    checked = validate_lines(_log(spark, data_dir))
    return checked.groupBy("log_file", "outcome").agg(F.count(F.lit(1)).alias("lines"))


def session_log_quarantine(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Split raw lines into a clean table and a quarantine table with the first failing reason.

    One pass writes both, as the partitions ``table=clean`` and ``table=quarantine`` of
    ``out_dir``; clean rows have a null reason. Returns the quarantine rows.
    """
    out_dir = out_dir or fresh_dir(spark, "session-quarantine")
    checked = validate_lines(_log(spark, data_dir))
    failed = F.col("outcome") != "ok"
    split = checked.select("seq", "log_file", "code", "ts", "account",
                           F.when(failed, F.col("outcome")).alias("reason"),
                           F.when(failed, F.lit("quarantine")).otherwise(F.lit("clean")).alias("table"))
    write_tables(split, out_dir)
    # With the schema declared, a log without bad lines reads as an empty quarantine.
    return spark.read.schema(split.schema).parquet(out_dir).where("table = 'quarantine'").select(
        "seq", "log_file", "code", "ts", "account", "reason")


def session_log_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop repeated lines (same log_file, code, ts, account, nulls equal), keeping the first.

    Grouping keys treat nulls as equal; ``min(seq)`` is combined map-side. The result is
    written as a table and read back.
    """
    out_dir = out_dir or fresh_dir(spark, "session-dedup")
    log = _log(spark, data_dir)
    deduped = log.groupBy("log_file", "code", "ts", "account").agg(F.min("seq").alias("seq"))
    with small_tasks(spark, log.count()):
        deduped.select("seq", "log_file", "code", "ts", "account").write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def session_csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log as headerless CSV, one file per log file, and read it back in file order."""
    out_dir = out_dir or fresh_dir(spark, "session-csv")
    write_session_csv(_log(spark, data_dir), out_dir)
    return read_session_csv(spark, out_dir).select("seq", "code", "ts", "account")


def online_time_from_csv(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole report job: headerless CSV log files in, online seconds per account out.

    Reads the files with a declared three-string schema (a byte-order mark at a file's
    start is dropped by the reader), numbers lines in file order, folds with the
    look-ahead rules, writes the result as a Parquet table and returns it.
    """
    out_dir = out_dir or fresh_dir(spark, "online-time")
    log = read_session_csv(spark, csv_dir)
    fold.online_time(fold_input(log), fold.LOOKAHEAD).write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def print_online_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print every row of the online-time report on the driver, one partition at a time."""
    from eventflow.sources.sinks import print_rows

    result = online_time_report(spark, data_dir)
    print_rows(result)
    return result


# ----------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB), used by the tests to state what the jobs above return.

_CODE_SQL = "CASE WHEN starts_with(code, chr(65279)) THEN substr(code, 2) ELSE code END"
_KEPT_CODES_SQL = "('0', '1', '2', '3', '4', '7')"
_TYPED_SQL = f"""
SELECT seq, log_file, account, CAST({_CODE_SQL} AS INTEGER) AS code, CAST(ts AS BIGINT) AS ts,
       make_timestamp(CAST(ts AS BIGINT) * 1000000) AS event_time
FROM session_log
WHERE account IS NOT NULL AND {_CODE_SQL} IN {_KEPT_CODES_SQL}
  AND regexp_full_match(ts, '-?[0-9]{{1,18}}')
"""

SESSION_CODE_FILTER_SQL = f"""
SELECT seq, CAST({_CODE_SQL} AS INTEGER) AS code, ts, account
FROM session_log WHERE {_CODE_SQL} IN {_KEPT_CODES_SQL}
"""

ACCOUNT_EVENT_HISTORY_SQL = f"""
WITH kept AS (
  SELECT seq, account, CAST({_CODE_SQL} AS INTEGER) AS code, ts FROM session_log
  WHERE account IS NOT NULL AND {_CODE_SQL} IN {_KEPT_CODES_SQL})
SELECT account, list({{'seq': seq, 'code': code, 'ts': ts}} ORDER BY seq) AS events,
       count(*)::BIGINT AS n_events
FROM kept GROUP BY account
"""

SESSION_NEXT_CODE_SQL = f"""
WITH kept AS (
  SELECT seq, account, CAST({_CODE_SQL} AS INTEGER) AS code FROM session_log
  WHERE account IS NOT NULL AND {_CODE_SQL} IN {_KEPT_CODES_SQL})
SELECT seq, account, code, lead(code) OVER (PARTITION BY account ORDER BY seq) AS next_code
FROM kept
"""

TYPED_SESSION_EVENTS_SQL = f"""
SELECT seq, account, code, ts, event_time FROM ({_TYPED_SQL})
"""

DAILY_CODE_COUNTS_SQL = f"""
SELECT account, CAST(event_time AS DATE) AS day, code, count(*)::BIGINT AS events
FROM ({_TYPED_SQL}) GROUP BY ALL
"""

ACCOUNT_FIRST_LAST_SEEN_SQL = f"""
SELECT account, min(ts) AS first_ts, max(ts) AS last_ts, count(*)::BIGINT AS events,
       count(DISTINCT log_file)::BIGINT AS files
FROM ({_TYPED_SQL}) GROUP BY account
"""

_OUTCOME_SQL = f"""
CASE WHEN account IS NULL THEN 'null_account'
     WHEN code IS NULL OR NOT regexp_full_match({_CODE_SQL}, '[0-9]') THEN 'bad_code'
     WHEN ts IS NULL OR NOT regexp_full_match(ts, '-?[0-9]{{1,18}}') THEN 'bad_ts'
     ELSE 'ok' END
"""

SESSION_LOG_VALIDATION_SUMMARY_SQL = f"""
SELECT log_file, {_OUTCOME_SQL} AS outcome, count(*)::BIGINT AS lines
FROM session_log GROUP BY ALL
"""

SESSION_LOG_QUARANTINE_SQL = f"""
SELECT * FROM (SELECT seq, log_file, code, ts, account, {_OUTCOME_SQL} AS reason FROM session_log)
WHERE reason <> 'ok'
"""

SESSION_LOG_DEDUP_SQL = """
SELECT min(seq) AS seq, log_file, code, ts, account FROM session_log
GROUP BY log_file, code, ts, account
"""

SESSION_CSV_ROUND_TRIP_SQL = """
SELECT seq,
       CASE WHEN seq = min(seq) OVER (PARTITION BY log_file) AND starts_with(code, chr(65279))
            THEN substr(code, 2) ELSE code END AS code,
       ts, account
FROM session_log
"""


def online_accounts_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accounts are online at the same moment: one row for each second at which the number changes.

    An account is online from the anchor of a closed look-ahead session to the second before its close.
    """
    log = _log(spark, data_dir)
    with small_tasks(spark, log.count()):
        closes = fold.fold_closes(fold_input(log), fold.LOOKAHEAD)
        return open_at_once(closes, "account", "start_ts", "end_ts").select(F.col("at").alias("ts"), F.col("n").alias("online"))


ONLINE_PER_FILE_DDL = "account STRING, online_time BIGINT, log_file STRING"


def write_online_time_per_file(log: DataFrame, table_dir: str) -> None:
    """Fold each log file of ``log`` by itself, and replace the rows of those files in the table at ``table_dir``.

    Nothing carries over from one file to another. The rows of files that ``log`` does not hold stay.
    Each file also gets a row without an account, so that a file whose lines are all unusable is replaced too.
    """
    events = typed_events(log)
    # A file's share of an account is folded like an account of its own. File names hold no NUL.
    parts = events.select(F.concat("log_file", F.lit("\0"), "account").alias("account"), "seq", "code", "ts")
    file_length = F.instr("account", "\0") - 1
    marks = log.select(F.lit(None).cast("string").alias("account"), F.lit(None).cast("long").alias("online_time"), "log_file").distinct()
    (fold.online_time(parts, fold.LOOKAHEAD)
     .select(F.substring("account", file_length + 2, F.length("account")).alias("account"), "online_time",
             F.substring("account", F.lit(1), file_length).alias("log_file")).union(marks)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log_file").parquet(table_dir))


def online_time_per_log_file(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                             log_files: list[str] | None = None) -> DataFrame:
    """Online seconds per account and log file, each file folded by itself, kept in a table by file.

    With ``log_files`` only those are folded again, from their rows alone, and only their rows are replaced.
    """
    table_dir = table_dir or fresh_dir(spark, "online-time-per-file")
    log = _log(spark, data_dir)
    write_online_time_per_file(log if log_files is None else log.where(F.col("log_file").isin(log_files)), table_dir)
    table = spark.read.schema(ONLINE_PER_FILE_DDL).parquet(table_dir)
    return table.where(F.col("account").isNotNull()).select("account", "log_file", "online_time")
