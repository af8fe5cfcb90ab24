"""Row-level operators over the raw login/logout log (``seq, log_file, code, ts, account``).

Three row sets recur:

* *code-kept* rows: the code, after one leading byte-order mark, is exactly a session code;
* *kept* rows: code-kept with a non-null account (what the next-code and history views use);
* *typed* rows: kept rows whose ``ts`` is valid epoch seconds (what every fold uses).

Filters are plain column predicates, so they run in the scan stage and, for the null
checks, reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.epoch import utc_ntz_from_seconds
from eventflow.operators import blocks
from eventflow.session import ship_package
from eventflow.functions.session_codes import (
    code_int,
    is_epoch_seconds,
    is_session_code,
    ts_long,
    validation_outcome,
)


def keep_codes(log: DataFrame) -> DataFrame:
    """Rows whose code is a session code by exact text; seq, code INT, ts, account."""
    return (log.where(is_session_code(F.col("code")))
            .select("seq", code_int(F.col("code")).alias("code"), "ts", "account"))


def kept_rows(log: DataFrame) -> DataFrame:
    """Code-kept rows with a non-null account; ts stays text."""
    return keep_codes(log.where(F.col("account").isNotNull()))


def typed_events(log: DataFrame, strict: bool = False) -> DataFrame:
    """Kept rows with valid epoch seconds: seq, account, code INT, ts BIGINT, event_time.

    With ``strict`` the job fails instead when a kept row has a null or invalid ts.
    """
    kept = log.where(F.col("account").isNotNull() & is_session_code(F.col("code")))
    if strict:
        kept = kept.withColumn(
            "ts", F.when(is_epoch_seconds(F.col("ts")), F.col("ts")).otherwise(
                F.raise_error(F.concat(F.lit("invalid epoch seconds at seq "),
                                       F.col("seq").cast("string")))))
    else:
        kept = kept.where(is_epoch_seconds(F.col("ts")))
    ts = ts_long(F.col("ts"))
    return kept.select(
        "seq", "account", code_int(F.col("code")).alias("code"), ts.alias("ts"),
        utc_ntz_from_seconds(ts).alias("event_time"),
        *[c for c in ("log_file",) if c in log.columns])


def fold_input(log: DataFrame) -> DataFrame:
    """Typed rows in the shape the online-time fold takes: account, seq, code, ts."""
    return typed_events(log).select("account", "seq", "code", "ts")


def validate_lines(log: DataFrame) -> DataFrame:
    """Every raw row with its validation ``outcome`` ('ok' or the first failing check)."""
    return log.withColumn("outcome", validation_outcome(F.col("code"), F.col("ts"), F.col("account")))


def event_history(kept: DataFrame) -> DataFrame:
    """One row per account: its kept events as a list of (seq, code, ts) by seq, and the count.

    The list is the result itself, so each account's events meet in one row; the collect
    is partially aggregated before the shuffle.
    """
    return (kept.groupBy("account")
            .agg(F.array_sort(F.collect_list(F.struct("seq", "code", "ts"))).alias("events"))
            .select("account", "events", F.size("events").cast("bigint").alias("n_events")))


# ----------------------------------------------------------------------------------------
# Next code of the same account, without gathering an account in one task.

_NEXT_SCHEMA = pa.schema([("seq", pa.int64()), ("account", pa.string()), ("code", pa.int32()),
                          ("next_code", pa.int32()), ("bucket", pa.int32())])
_OUT_SCHEMA = pa.schema([("seq", pa.int64()), ("account", pa.string()), ("code", pa.int32()),
                         ("next_code", pa.int32())])
_OUT_DDL = "seq BIGINT, account STRING, code INT, next_code INT"


def _next_in_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within a sorted range partition: next code of the same account.

    The partition's first and last rows get ``bucket`` -1: the first may be the
    successor of an earlier partition's last row, and the last row's successor may lie
    in a later partition. Other rows are final and carry the task's partition id.
    """
    from pyspark import TaskContext

    context = TaskContext.get()
    pid = context.partitionId() if context else 0
    held = None  # the last row so far, whose successor may be the next batch's first
    first = True

    def finished(rows: pa.Table, next_code, edge: bool) -> pa.RecordBatch:
        bucket = np.full(rows.num_rows, pid, np.int32)
        if edge:
            bucket[0] = -1
        table = rows.append_column("next_code", next_code).append_column("bucket", pa.array(bucket))
        return table.cast(_NEXT_SCHEMA).combine_chunks().to_batches()[0]

    for batch in batches:
        rows = pa.Table.from_batches([batch.select(["seq", "account", "code"])])
        if not rows.num_rows:
            continue
        rows = rows if held is None else pa.concat_tables([held, rows])
        own, later = rows.slice(0, rows.num_rows - 1), rows.slice(1)
        held = rows.slice(rows.num_rows - 1)
        if own.num_rows:
            # Compared with the same columns one row further on.
            same = pc.equal(own.column("account").combine_chunks(), later.column("account").combine_chunks())
            yield finished(own, pc.if_else(same, later.column("code").combine_chunks(), None), first)
            first = False
    if held is not None:
        yield finished(held, pa.nulls(1, pa.int32()), True)


def _link_edges(table: pa.Table) -> pa.Table:
    """applyInArrow function: pass final rows through; link accounts' edge rows.

    An account's partition-edge rows, sorted by seq, alternate last-of-one-partition and
    first-of-the-next, so a row without a next code takes the code of the row after it
    when that row belongs to the same account.
    """
    if table.num_rows and table.column("bucket")[0].as_py() != -1:
        return table.select(_OUT_SCHEMA.names)
    rows = table.sort_by([("account", "ascending"), ("seq", "ascending")]).to_pylist()
    for i, row in enumerate(rows[:-1]):
        if row["next_code"] is None and rows[i + 1]["account"] == row["account"]:
            row["next_code"] = rows[i + 1]["code"]
    return pa.Table.from_pylist([{k: r[k] for k in _OUT_SCHEMA.names} for r in rows],
                                schema=_OUT_SCHEMA)


def _next_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`_next_in_partition` with its final rows packed in blocks."""
    for number, batch in enumerate(_next_in_partition(batches)):
        yield blocks.pack(batch, pc.equal(batch.column("bucket"), -1), _link_edges, number)


def with_next_code(kept: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each kept row with the code of the same account's next kept row by seq.

    Rows are range-partitioned on (account, seq), so a hot account spans many tasks, and
    the next row is found inside the partition. Only the first and last row of each
    partition can need a row from another partition; they are grouped by a hash bucket
    of the account (at most two rows per partition) and linked, while all other rows pass
    through in blocks, in one group per task. The range pass has this one consumer: two would each see
    their own merging of small partitions under adaptive execution, and so different edges.
    """
    ship_package(kept.sparkSession)
    selected = kept.select("seq", "account", F.col("code").cast("int").alias("code"))
    ranged = (selected.repartitionByRange(partitions, "account", "seq") if partitions
              else selected.repartitionByRange("account", "seq"))
    local = (ranged.sortWithinPartitions("account", "seq")
             .mapInArrow(_next_in_blocks, blocks.DDL))
    buckets = int(kept.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_edge = F.col("kind") == blocks.OPEN
    return local.groupBy(
        is_edge.alias("is_edge"),
        F.when(is_edge, F.pmod(F.hash("account"), F.lit(buckets))).otherwise(F.col("bucket")).alias("group_bucket"),
    ).applyInArrow(blocks.finish_open(_link_edges, _NEXT_SCHEMA, _OUT_SCHEMA), _OUT_DDL)
