"""Rows on their way from a pass over range partitions to the step that joins the partitions' edges.

Nearly all rows are finished inside their partition. They travel as blocks, many rows in one binary
value, so that the joining step hands them on a block at a time and without reading them row by row.
Rows that still depend on other partitions are open: each travels alone, under its account.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

FINISHED, OPEN = 0, 1
SCHEMA = pa.schema([("kind", pa.int8()), ("account", pa.string()), ("bucket", pa.int64()), ("rows", pa.binary())])
DDL = "kind TINYINT, account STRING, bucket BIGINT, rows BINARY"

#: Blocks that one group of the joining step receives at most, all at once; longer tasks make more groups.
GROUP = 8

Step = Callable[[pa.Table], pa.Table]


def pack(batch: pa.RecordBatch, is_open: pa.Array, finish: Step, number: int = 0) -> pa.RecordBatch:
    """``batch`` (with account and bucket) as one row for what ``finish`` makes of its finished rows, and one for each open row.

    ``number`` counts the batches of the task. The bucket of every GROUP blocks is their own.
    """
    done, left = batch.filter(pc.invert(is_open)), batch.filter(is_open)
    blocks = finish(pa.Table.from_batches([done])).combine_chunks().to_batches() if done.num_rows else []
    return pa.RecordBatch.from_pydict({
        "kind": [FINISHED] * len(blocks) + [OPEN] * left.num_rows,
        "account": [None] * len(blocks) + left.column("account").to_pylist(),
        "bucket": [done.column("bucket")[0].as_py() + (number // GROUP << 32) for _ in blocks] + left.column("bucket").to_pylist(),
        "rows": [rows.serialize().to_pybytes() for rows in [*blocks, *(left.slice(i, 1) for i in range(left.num_rows))]],
    }, schema=SCHEMA)


def unpack(batch: pa.RecordBatch, kind: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows of one kind, a batch for each block."""
    for rows in batch.column("rows").filter(pc.equal(batch.column("kind"), kind)):
        yield pa.ipc.read_record_batch(rows.as_buffer(), schema)


def finish_open(finish: Step, open_schema: pa.Schema, schema: pa.Schema):
    """applyInArrow function over groups of finished or open rows: hands on the former, and applies ``finish`` to the latter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left: list[pa.RecordBatch] = []
        for batch in batches:
            yield from unpack(batch, FINISHED, schema)
            left += unpack(batch, OPEN, open_schema)
        if left:
            yield from finish(pa.Table.from_batches(left)).to_batches()

    return run
