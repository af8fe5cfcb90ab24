"""Online time from login/logout events: a per-account stack fold, split across tasks.

Each account's events are folded in order with a stack, one shared ``anchor`` and a
running ``total``. A *close* adds ``ts - anchor`` to the total and pops the stack. Two rule
sets exist:

``lookahead``
    0 push 0 and set the anchor; 1/2 close if the top is 0; 3 push 3; 4 push 4 when the
    account's next event is a 7, otherwise close if the top is 0; 7 pop if the top is 3 or 4.
``bracket``
    0 push 0 and set the anchor; 1/2 close if the top is 0; 4 close if the top is 0,
    otherwise push 4 and set the anchor; 7 close if the top is 4; 3 changes nothing.

Anything that matches no rule changes nothing; an empty stack has no top.

How the work is split
---------------------
The fold is sequential per account, and one account may hold a large share of all rows,
so accounts are not gathered into one task or one array. Events are range-partitioned on
``(account, order)`` and sorted inside each partition; a hot account therefore spreads
over many partitions. Each partition folds its runs of one account in a single pass
(``mapInArrow``). A run can only be affected by earlier partitions through the stack it
starts with, and that stack is only consulted when the run's own pushes are used up. Those
steps are kept as *deferred ops*; everything else is folded on the spot. Only a
partition's first run can continue an earlier partition, so every other run starts from
an empty stack and is folded directly. Runs in the middle of a partition hold a whole
account and are finished in the task. Only the first and last run of each partition become
*segments*, at most two per partition. One grouped step (``applyInArrow``) passes finished
rows through, packed in blocks (:mod:`eventflow.operators.blocks`), and merges segments in hash
buckets of accounts, replaying deferred ops on the real stack in order.

With many partitions, segments are first joined in blocks of neighbouring partitions, level by
level, like a tree. A joined segment passes on only what the others can still reach: entries that
nothing inside closed, and steps that found nothing inside to act on. Stacks are kept as runs of
equal entries, so an account that logs in again and again without logging out needs no more room.

The partition pass applies the rules inline for speed (:func:`act` states them once more
for the merge); the tests hold both to a plain sequential model.

The same segment form is the persisted state of the incremental and streaming jobs:
a resolved segment (no deferred ops) is exactly "stack, anchor, totals so far".
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.operators import blocks
from eventflow.session import ship_package

LOOKAHEAD = "lookahead"
BRACKET = "bracket"
RULES = (LOOKAHEAD, BRACKET)

#: Segments of this many neighbouring partitions are joined at a time.
BLOCK = 64

#: Events of one range partition, about, when the number of events is known.
RANGE_ROWS = 500_000

#: Rows that the fold takes at a time from a partition sorted in its task.
SORTED_BATCH = 50_000

# Row kinds produced by the partition pass.
KIND_RESULT = 0  # a whole account, finished inside the task
KIND_SEGMENT = blocks.OPEN  # the first or last run of a partition, merged per account later
KIND_CLOSE = 2  # one closed session, fully known inside the task

# Actions of one event.
PUSH0_ANCHOR, PUSH3, PUSH4, PUSH4_ANCHOR, CLOSE, POP = range(6)


def act(rules: str, code: int, top: int | None, next_code: int | None):
    """(action or None, unmatched kind or None) of one event, given the stack top."""
    if code == 0:
        return PUSH0_ANCHOR, None
    if code in (1, 2):
        return (CLOSE, None) if top == 0 else (None, "logout")
    if rules == LOOKAHEAD:
        if code == 3:
            return PUSH3, None
        if code == 4:
            if next_code == 7:
                return PUSH4, None
            return (CLOSE, None) if top == 0 else (None, None)
        if code == 7:
            return (POP, None) if top in (3, 4) else (None, "resume")
        return None, None
    if code == 4:
        return (CLOSE, None) if top == 0 else (PUSH4_ANCHOR, None)
    if code == 7:
        return (CLOSE, None) if top == 4 else (None, "resume")
    return None, None


class RunStack:
    """A stack kept as runs of equal entries, with the part of the list interface that the fold uses."""

    __slots__ = ("runs",)

    def __init__(self, text: str | None = ""):
        """Read back what :func:`stack_text` wrote."""
        self.runs = [[int(run[0]), int(run[2:] or 1)] for run in (text or "").split()]

    def __bool__(self) -> bool:
        return bool(self.runs)

    def __len__(self) -> int:
        return sum(n for _, n in self.runs)

    def __getitem__(self, at: int) -> int:
        return self.runs[at][0]  # only the top, -1, is ever asked for

    def append(self, entry: int, times: int = 1) -> None:
        if self.runs and self.runs[-1][0] == entry:
            self.runs[-1][1] += times
        else:
            self.runs.append([entry, times])

    def pop(self) -> None:
        self.runs[-1][1] -= 1
        if not self.runs[-1][1]:
            self.runs.pop()

    def extend(self, other: RunStack) -> None:
        for entry, times in other.runs:
            self.append(entry, times)


def stack_text(stack: RunStack | list[int]) -> str:
    """The runs of a stack from the bottom up, such as ``0*5 3``."""
    runs = stack.runs if isinstance(stack, RunStack) else [(k, sum(1 for _ in g)) for k, g in groupby(stack)]
    return " ".join(str(entry) if times == 1 else f"{entry}*{times}" for entry, times in runs)


_PUSHED = {PUSH0_ANCHOR: 0, PUSH3: 3, PUSH4: 4, PUSH4_ANCHOR: 4}


class State:
    """Fold state of one account or one run: stack, anchor, totals and counters."""

    __slots__ = ("stack", "anchor", "total", "closes", "unmatched_logouts",
                 "unmatched_resumes", "close_rows", "account", "emit")

    def __init__(self, account: str, anchor: int | None, emit: bool, stack: RunStack | None = None):
        self.stack: RunStack | list[int] = [] if stack is None else stack
        self.anchor = anchor
        self.total = 0
        self.closes = 0
        self.unmatched_logouts = 0
        self.unmatched_resumes = 0
        self.close_rows: list[tuple] = []
        self.account = account
        self.emit = emit

    def apply(self, action, unmatched, seq: int, code: int, ts: int) -> None:
        if action in _PUSHED:
            self.stack.append(_PUSHED[action])
            if action in (PUSH0_ANCHOR, PUSH4_ANCHOR):
                self.anchor = ts
        elif action == CLOSE:
            start = self.anchor if self.anchor is not None else 0
            self.total += ts - start
            self.closes += 1
            self.stack.pop()
            if self.emit:
                self.close_rows.append((self.account, seq, code, start, ts))
        elif action == POP:
            self.stack.pop()
        if unmatched == "logout":
            self.unmatched_logouts += 1
        elif unmatched == "resume":
            self.unmatched_resumes += 1


class Segment:
    """Effect of a run of one account's events on a stack it cannot see.

    ``ops`` are the deferred steps (code, ts, seq, next_code, anchor set just before), in
    order; each happened while the run's own pushes were used up. They are None for a run that begins
    with the account's first event: there is nothing below. ``local`` holds what the
    run folded itself: the stack it pushed on top, the anchor it set after its last deferred
    op, totals and counters. ``pending`` is a last code 4 whose next event lies outside
    the run (look-ahead rules only).
    """

    __slots__ = ("account", "ord1", "ord2", "first_code", "ops", "local", "pending")

    def __init__(self, account, ord1, ord2, first_code, ops, local, pending):
        self.account = account
        self.ord1 = ord1
        self.ord2 = ord2
        self.first_code = first_code
        self.ops = ops
        self.local = local
        self.pending = pending


def combine(rules: str, segments: Sequence[Segment], emit: bool, base: State | None = None):
    """Replay segments of one account, in order, on a real stack.

    Returns the resolved state and the pending trailing code 4, if any.
    """
    state = base or State(segments[0].account, 0, emit, RunStack())
    if state.anchor is None:
        state.anchor = 0
    pending = None
    for seg in segments:
        if pending is not None:
            _resolve_pending(rules, state, pending, seg.first_code)
            pending = None
        for code, ts, seq, next_code, anchor in seg.ops or ():
            if anchor is not None:
                state.anchor = anchor
            top = state.stack[-1] if state.stack else None
            action, unmatched = act(rules, code, top, next_code)
            state.apply(action, unmatched, seq, code, ts)
        local = seg.local
        state.stack.extend(local.stack)
        if local.anchor is not None:
            state.anchor = local.anchor
        state.total += local.total
        state.closes += local.closes
        state.unmatched_logouts += local.unmatched_logouts
        state.unmatched_resumes += local.unmatched_resumes
        pending = seg.pending
    return state, pending


def join_segments(rules: str, segments: Sequence[Segment], emit: bool) -> Segment:
    """One segment with the effect of several that follow each other in one account.

    Steps of later segments act on what earlier ones left open. Only those that find nothing there,
    and what stays open, remain in the result.
    """
    head = segments[0]
    known = head.ops is None
    state = State(head.account, 0 if known else None, emit, RunStack())
    ops: list[tuple] = []

    def step(seq: int, code: int, ts: int, next_code: int | None) -> None:
        if state.stack or known or (rules == LOOKAHEAD and code == 4 and next_code == 7):
            action, unmatched = act(rules, code, state.stack[-1] if state.stack else None, next_code)
            state.apply(action, unmatched, seq, code, ts)
        else:
            ops.append((code, ts, seq, next_code, state.anchor))
            state.anchor = None

    pending = None
    for seg in segments:
        if pending is not None:
            step(pending[0], 4, pending[1], seg.first_code)
        for code, ts, seq, next_code, anchor in seg.ops or ():
            if anchor is not None:
                state.anchor = anchor
            step(seq, code, ts, next_code)
        local = seg.local
        state.stack.extend(local.stack)
        if local.anchor is not None:
            state.anchor = local.anchor
        state.total += local.total
        state.closes += local.closes
        state.unmatched_logouts += local.unmatched_logouts
        state.unmatched_resumes += local.unmatched_resumes
        pending = seg.pending
    return Segment(head.account, head.ord1, head.ord2, head.first_code, None if known else ops, state, pending)


def _resolve_pending(rules: str, state: State, pending: tuple, next_code: int | None) -> None:
    seq, ts = pending
    top = state.stack[-1] if state.stack else None
    action, unmatched = act(rules, 4, top, next_code)
    state.apply(action, unmatched, seq, 4, ts)


def finalize(rules: str, state: State, pending) -> State:
    """Close the account's input: a pending code 4 counts as not followed by 7."""
    if pending is not None:
        _resolve_pending(rules, state, pending, None)
    return state


# ----------------------------------------------------------------------------------------
# Arrow layout of the partition pass and of the merge.

OPS_TYPE = pa.list_(pa.struct([("code", pa.int32()), ("ts", pa.int64()), ("seq", pa.int64()),
                               ("next_code", pa.int32()), ("anchor", pa.int64())]))

PASS_SCHEMA = pa.schema([
    ("kind", pa.int8()),
    ("account", pa.string()),
    ("total", pa.int64()),
    ("closes", pa.int64()),
    ("unmatched_logouts", pa.int64()),
    ("unmatched_resumes", pa.int64()),
    ("open_at_end", pa.int64()),
    ("ord1", pa.int64()),
    ("ord2", pa.int64()),
    ("first_code", pa.int32()),
    ("ops", OPS_TYPE),
    ("stack", pa.string()),
    ("anchor", pa.int64()),
    ("pending_seq", pa.int64()),
    ("pending_ts", pa.int64()),
    ("close_seq", pa.int64()),
    ("close_code", pa.int32()),
    ("start_ts", pa.int64()),
    ("end_ts", pa.int64()),
    ("bucket", pa.int32()),
])

PASS_DDL = (
    "kind TINYINT, account STRING, total BIGINT, closes BIGINT, unmatched_logouts BIGINT, "
    "unmatched_resumes BIGINT, open_at_end BIGINT, ord1 BIGINT, ord2 BIGINT, first_code INT, "
    "ops ARRAY<STRUCT<code: INT, ts: BIGINT, seq: BIGINT, next_code: INT, anchor: BIGINT>>, "
    "stack STRING, anchor BIGINT, pending_seq BIGINT, pending_ts BIGINT, close_seq BIGINT, "
    "close_code INT, start_ts BIGINT, end_ts BIGINT, bucket INT"
)

RESULT_DDL = ("account STRING, total BIGINT, closes BIGINT, unmatched_logouts BIGINT, "
              "unmatched_resumes BIGINT, open_at_end BIGINT")
CLOSE_DDL = ("account STRING, close_seq BIGINT, close_code INT, start_ts BIGINT, "
             "end_ts BIGINT, seconds BIGINT")


class _Rows:
    """Column buffers for PASS_SCHEMA output.

    Every row carries ``bucket``, the number of the partition or block of partitions it comes
    from. Rows that need no merge (whole accounts, local closes) are grouped by it downstream.
    """

    def __init__(self, bucket: int = -1):
        self.bucket = bucket
        self.cols = {f.name: [] for f in PASS_SCHEMA}

    def __len__(self):
        return len(self.cols["kind"])

    def add(self, **values):
        values["bucket"] = self.bucket
        for name, col in self.cols.items():
            col.append(values.get(name))

    def result(self, state: State):
        self.add(kind=KIND_RESULT, account=state.account, total=state.total,
                 closes=state.closes, unmatched_logouts=state.unmatched_logouts,
                 unmatched_resumes=state.unmatched_resumes, open_at_end=len(state.stack))

    def segment(self, seg: Segment):
        local = seg.local
        self.add(kind=KIND_SEGMENT, account=seg.account, total=local.total,
                 closes=local.closes, unmatched_logouts=local.unmatched_logouts,
                 unmatched_resumes=local.unmatched_resumes, ord1=seg.ord1, ord2=seg.ord2,
                 first_code=seg.first_code,
                 ops=None if seg.ops is None else [
                     {"code": c, "ts": t, "seq": s, "next_code": n, "anchor": a} for c, t, s, n, a in seg.ops],
                 stack=stack_text(local.stack), anchor=local.anchor,
                 pending_seq=seg.pending[0] if seg.pending else None,
                 pending_ts=seg.pending[1] if seg.pending else None)

    def closes(self, state: State):
        rows = state.close_rows
        if not rows:
            return
        k = len(rows)
        accounts, seqs, codes, starts, ends = zip(*rows)
        filled = {"kind": [KIND_CLOSE] * k, "account": accounts, "close_seq": seqs,
                  "close_code": codes, "start_ts": starts, "end_ts": ends,
                  "bucket": [self.bucket] * k}
        for name, col in self.cols.items():
            col.extend(filled.get(name) or [None] * k)
        rows.clear()

    def batch(self) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict(self.cols, schema=PASS_SCHEMA)
        self.__init__(self.bucket)
        return batch


def partition_pass(rules: str, emit_closes: bool, open_ended: bool = False,
                   fresh: bool = True):
    """mapInArrow function over one range partition sorted by (account, ord1, ord2).

    Input columns: account, seq, code, ts, ord1, ord2. A run that is not the partition's
    first begins at the account's first event, so its stack is fully known and it is
    folded directly; only the first run defers the steps that reach below its own
    pushes. The partition's first and last runs become segments; the others are whole
    accounts and produce final rows. With ``open_ended`` (input that later batches
    continue) every run is a segment and a last code 4 stays pending; unless the input
    is ``fresh`` (nothing was folded before it), no run's starting stack is known.
    """
    unknown_start = open_ended and not fresh
    look = rules == LOOKAHEAD

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        context = TaskContext.get()
        out = _Rows(context.partitionId() if context else 0)
        run_state: State | None = None
        ops: list[tuple] = []
        known = False
        first = None
        first_run = True
        prev = None  # (seq, code, ts) of the event waiting for its successor's code

        def step(seq: int, code: int, ts: int, nxt) -> None:
            """One event on the run's own stack; defers it when the stack below is unknown."""
            st = run_state
            stack = st.stack
            if stack:
                top = stack[-1]
            elif known:
                top = None
            elif (code in (1, 2, 7) or (code == 4 and (not look or nxt != 7))):
                ops.append((code, ts, seq, nxt, st.anchor))
                st.anchor = None
                return
            else:
                top = None
            if code == 0:
                stack.append(0)
                st.anchor = ts
            elif code == 1 or code == 2:
                if top == 0:
                    _close(st, seq, code, ts)
                else:
                    st.unmatched_logouts += 1
            elif code == 7:
                if look:
                    if top == 3 or top == 4:
                        stack.pop()
                    else:
                        st.unmatched_resumes += 1
                elif top == 4:
                    _close(st, seq, code, ts)
                else:
                    st.unmatched_resumes += 1
            elif code == 4:
                if look:
                    if nxt == 7:
                        stack.append(4)
                    elif top == 0:
                        _close(st, seq, code, ts)
                elif top == 0:
                    _close(st, seq, code, ts)
                else:
                    stack.append(4)
                    st.anchor = ts
            elif code == 3 and look:
                stack.append(3)

        def flush(next_known: bool) -> None:
            """End the current run: a result row for a whole account, else a segment."""
            nonlocal prev
            pending = None
            if prev is not None:
                seq, code, ts = prev
                if not next_known and look and code == 4:
                    pending = (seq, ts)
                else:
                    step(seq, code, ts, None)
                prev = None
            st = run_state
            if emit_closes:
                out.closes(st)
            if known and next_known:
                finalize(rules, st, pending)
                if emit_closes:
                    out.closes(st)
                else:
                    out.result(st)
                return
            if known and st.anchor is None:
                st.anchor = 0
            out.segment(Segment(st.account, first[1], first[2], first[0], None if known else list(ops), st, pending))

        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            seqs = batch.column("seq").to_numpy().tolist()
            codes = batch.column("code").to_numpy().tolist()
            tss = batch.column("ts").to_numpy().tolist()
            ord1s = batch.column("ord1").to_numpy()
            ord2s = batch.column("ord2").to_numpy()
            for lo, hi, account in _runs(batch.column("account")):
                if run_state is None or account != run_state.account:
                    if run_state is not None:
                        flush(not open_ended)
                        first_run = False
                    known = not (first_run or unknown_start)
                    run_state = State(account, 0 if known else None, emit_closes)
                    ops = []
                    first = (codes[lo], int(ord1s[lo]), int(ord2s[lo]))
                if known:
                    if prev is not None:
                        step(*prev, codes[lo])
                    _fold_known(run_state, look, seqs, codes, tss, lo, hi - 1)
                    prev = (seqs[hi - 1], codes[hi - 1], tss[hi - 1])
                else:
                    for i in range(lo, hi):
                        code = codes[i]
                        if prev is not None:
                            step(*prev, code)
                        prev = (seqs[i], code, tss[i])
                if emit_closes and len(run_state.close_rows) >= 4096:
                    out.closes(run_state)
            if len(out) >= 8192:
                yield out.batch()
        if run_state is not None:
            flush(False)
        if len(out):
            yield out.batch()

    return run


def _runs(accounts: pa.Array):
    """(start, end, account) of each run of equal accounts in a batch, found with Arrow."""
    n = len(accounts)
    if n > 1:
        keys = accounts.indices if pa.types.is_dictionary(accounts.type) else accounts
        changed = pc.not_equal(keys.slice(1), keys.slice(0, n - 1))
        starts = [0] + (np.flatnonzero(changed.to_numpy(zero_copy_only=False)) + 1).tolist()
    else:
        starts = [0]
    ends = starts[1:] + [n]
    for lo, hi in zip(starts, ends):
        yield lo, hi, accounts[lo].as_py()


def _fold_known(st: State, look: bool, seqs: list, codes: list, tss: list, lo: int, hi: int) -> None:
    """Events ``lo`` to ``hi`` - 1 of one account, whose whole stack is ``st.stack``; the event at ``hi`` is its next.

    Nearly all events pass here, so the rules stand in one loop without calls.
    """
    stack, anchor, closed = st.stack, st.anchor, st.close_rows
    for i in range(lo, hi):
        code = codes[i]
        top = stack[-1] if stack else None
        if code == 0:
            stack.append(0)
            anchor = tss[i]
            continue
        if code == 1 or code == 2:
            if top != 0:
                st.unmatched_logouts += 1
                continue
        elif code == 4:
            if look and codes[i + 1] == 7:
                stack.append(4)
                continue
            if top != 0:
                if not look:
                    stack.append(4)
                    anchor = tss[i]
                continue
        elif code == 7:
            if look and (top == 3 or top == 4):
                stack.pop()
                continue
            if look or top != 4:
                st.unmatched_resumes += 1
                continue
        else:
            if code == 3 and look:
                stack.append(3)
            continue
        stack.pop()
        st.total += tss[i] - anchor
        st.closes += 1
        if st.emit:
            closed.append((st.account, seqs[i], code, anchor, tss[i]))
    st.anchor = anchor


def _close(st: State, seq: int, code: int, ts: int) -> None:
    start = st.anchor if st.anchor is not None else 0
    st.total += ts - start
    st.closes += 1
    st.stack.pop()
    if st.emit:
        st.close_rows.append((st.account, seq, code, start, ts))


def _segment(r: dict, emit: bool) -> Segment:
    local = State(r["account"], r["anchor"], emit, RunStack(r["stack"]))
    local.total = r["total"] or 0
    local.closes = r["closes"] or 0
    local.unmatched_logouts = r["unmatched_logouts"] or 0
    local.unmatched_resumes = r["unmatched_resumes"] or 0
    ops = None if r["ops"] is None else [(o["code"], o["ts"], o["seq"], o["next_code"], o["anchor"]) for o in r["ops"]]
    pending = (r["pending_seq"], r["pending_ts"]) if r["pending_seq"] is not None else None
    return Segment(r["account"], r["ord1"], r["ord2"], r["first_code"], ops, local, pending)


def accounts_segments(table: pa.Table, emit: bool) -> Iterator[list[Segment]]:
    """Segments of each account in a group of segment rows, each list in fold order."""
    rows = table.sort_by([("account", "ascending"), ("ord1", "ascending"),
                          ("ord2", "ascending")]).to_pylist()
    current: list[Segment] = []
    for r in rows:
        if current and r["account"] != current[0].account:
            yield current
            current = []
        current.append(_segment(r, emit))
    if current:
        yield current


_RESULT_SCHEMA = pa.schema([("account", pa.string()), ("total", pa.int64()),
                            ("closes", pa.int64()), ("unmatched_logouts", pa.int64()),
                            ("unmatched_resumes", pa.int64()), ("open_at_end", pa.int64())])
_CLOSE_SCHEMA = pa.schema([("account", pa.string()), ("close_seq", pa.int64()),
                           ("close_code", pa.int32()), ("start_ts", pa.int64()),
                           ("end_ts", pa.int64()), ("seconds", pa.int64())])


def _is_segment_group(table: pa.Table) -> bool:
    return table.num_rows > 0 and table.column("kind")[0].as_py() == KIND_SEGMENT


def join_blocks(rules: str, emit: bool, block: int):
    """applyInArrow function over one group of pass rows -> pass rows.

    A group is either one task's finished rows (passed through) or the segments of ``block``
    neighbouring partitions, of which each account keeps one.
    """

    def run(table: pa.Table) -> pa.Table:
        if not _is_segment_group(table):
            return table.select(PASS_SCHEMA.names).cast(PASS_SCHEMA)
        out = _Rows(table.column("bucket")[0].as_py() // block)
        for segs in accounts_segments(table, emit):
            joined = join_segments(rules, segs, emit)
            out.closes(joined.local)
            out.segment(joined)
        return pa.Table.from_batches([out.batch()])

    return run


def merge_results(rules: str):
    """applyInArrow function over one group of pass rows -> final result rows.

    A group is either one task's finished accounts (passed through) or the segments of
    a bucket of accounts (merged account by account).
    """

    def run(table: pa.Table) -> pa.Table:
        if not _is_segment_group(table):
            table = table.filter(pc.equal(table.column("kind"), KIND_RESULT))
            return table.select(_RESULT_SCHEMA.names).cast(_RESULT_SCHEMA)
        out = {name: [] for name in _RESULT_SCHEMA.names}
        for segs in accounts_segments(table, False):
            state, pending = combine(rules, segs, False)
            finalize(rules, state, pending)
            for name, value in (("account", state.account), ("total", state.total),
                                ("closes", state.closes),
                                ("unmatched_logouts", state.unmatched_logouts),
                                ("unmatched_resumes", state.unmatched_resumes),
                                ("open_at_end", len(state.stack))):
                out[name].append(value)
        return pa.table(out, schema=_RESULT_SCHEMA)

    return run


def merge_closes(rules: str):
    """applyInArrow function over one group of pass rows -> close rows.

    A group is either one task's local closes (passed through, with seconds added) or
    the segments of a bucket of accounts, whose deferred closes only the merge can see.
    """

    def run(table: pa.Table) -> pa.Table:
        if not _is_segment_group(table):
            table = table.filter(pc.equal(table.column("kind"), KIND_CLOSE))
            seconds = pc.subtract(table.column("end_ts"), table.column("start_ts"))
            return pa.table({
                "account": table.column("account"), "close_seq": table.column("close_seq"),
                "close_code": table.column("close_code"), "start_ts": table.column("start_ts"),
                "end_ts": table.column("end_ts"), "seconds": seconds}, schema=_CLOSE_SCHEMA)
        rows: list[tuple] = []
        for segs in accounts_segments(table, True):
            state, pending = combine(rules, segs, True)
            finalize(rules, state, pending)
            rows.extend(state.close_rows)
        return pa.table({
            "account": [r[0] for r in rows], "close_seq": [r[1] for r in rows],
            "close_code": [r[2] for r in rows], "start_ts": [r[3] for r in rows],
            "end_ts": [r[4] for r in rows], "seconds": [r[4] - r[3] for r in rows],
        }, schema=_CLOSE_SCHEMA)

    return run


# ----------------------------------------------------------------------------------------
# Spark wiring.

def ranges_for(rows: int, cores: int = 1) -> int:
    """Number of range partitions, at least 2, for ``rows`` events: a task can hold its own, and a short log still uses all ``cores``.

    Spark compares each row with up to 128 range bounds one by one, but searches longer lists by
    halves. So beyond a few ranges there are at least 130.
    """
    ranges = max(2, -(-rows // RANGE_ROWS), min(cores, rows * 10 // RANGE_ROWS))
    return ranges if ranges <= 32 else max(ranges, 130)


def sorted_first(fold_partition, order_by: Sequence[str]):
    """``fold_partition`` over a range partition whose rows come in any order; the task sorts them at once.

    Accounts are compared once each and then stand as numbers, which sorts several times faster than rows do.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coded = [batch.set_column(batch.schema.get_field_index("account"), "account", batch.column("account").dictionary_encode())
                 for batch in batches if batch.num_rows]
        if not coded:
            return
        rows = pa.Table.from_batches(coded).unify_dictionaries().combine_chunks()
        del coded
        accounts = rows.column("account").chunk(0)
        rank = np.empty(len(accounts.dictionary), np.int32)
        rank[pc.sort_indices(accounts.dictionary).to_numpy()] = np.arange(len(rank), dtype=np.int32)
        order = np.lexsort([*(rows.column(name).to_numpy() for name in reversed(order_by)), rank[accounts.indices.to_numpy()]])
        rows = rows.append_column("ord1", rows.column(order_by[0])).append_column(
            "ord2", rows.column(order_by[1]) if len(order_by) == 2 else pa.array(np.zeros(len(order), np.int64)))
        yield from fold_partition(rows.take(pa.array(order[at:at + SORTED_BATCH])).combine_chunks().to_batches()[0]
                                  for at in range(0, len(order), SORTED_BATCH))

    return run


def _ordered(events: DataFrame, order_by: Sequence[str], partitions: int | None) -> DataFrame:
    """Range-partition on (account, order); without an explicit count also sort inside partitions.

    Without an explicit count the range shuffle starts from the session's shuffle
    partitions and adaptive execution may merge neighbouring ranges, which keeps every
    partition a contiguous key range, as the fold requires. Such partitions may be of any size, so
    Spark sorts them; others are left to :func:`sorted_first`. Ranges come from a sample
    of the keys, so a hot account is split over many partitions.
    """
    if not order_by or len(order_by) > 2:
        raise ValueError("order_by takes one or two BIGINT columns")
    types = {"seq": "bigint", "code": "int", "ts": "bigint"} | {name: "bigint" for name in order_by}
    rows = events.select("account", *(F.col(name).cast(kind).alias(name) for name, kind in types.items()))
    keys = ("account", *order_by)
    if partitions:
        return rows.repartitionByRange(partitions, *keys)
    ord2 = F.col(order_by[1]) if len(order_by) == 2 else F.lit(0).cast("bigint")
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "account", "seq", "code", "ts", F.col(order_by[0]).alias("ord1"), ord2.alias("ord2"))


def packed_pass(rules: str, emit_closes: bool):
    """:func:`partition_pass` with its finished rows in their final form, packed in blocks."""
    finish = merge_closes(rules) if emit_closes else merge_results(rules)
    fold_partition = partition_pass(rules, emit_closes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(fold_partition(batches)):
            yield blocks.pack(batch, pc.equal(batch.column("kind"), KIND_SEGMENT), finish, number)

    return run


def join_packed_blocks(rules: str, emit: bool, block: int):
    """:func:`join_blocks` over packed rows."""
    finish = merge_closes(rules) if emit else merge_results(rules)
    join = join_blocks(rules, emit, block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments: list[pa.RecordBatch] = []
        for batch in batches:
            yield batch.select(blocks.SCHEMA.names).filter(pc.equal(batch.column("kind"), blocks.FINISHED))
            segments += blocks.unpack(batch, blocks.OPEN, PASS_SCHEMA)
        if segments:
            for batch in join(pa.Table.from_batches(segments)).to_batches():
                yield blocks.pack(batch, pc.equal(batch.column("kind"), KIND_SEGMENT), finish)

    return run


def _pass(events: DataFrame, rules: str, order_by, emit_closes: bool, partitions,
          open_ended: bool = False, fresh: bool = True) -> DataFrame:
    """The partition pass, with segments joined until few are left of each account.

    Rows are packed unless the pass is ``open_ended``, which has no finished rows.
    """
    if rules not in RULES:
        raise ValueError(f"rules must be one of {RULES}")
    ship_package(events.sparkSession)
    if open_ended:
        fold_partition, join, ddl = partition_pass(rules, emit_closes, True, fresh), join_blocks, PASS_DDL
    else:
        fold_partition, join, ddl = packed_pass(rules, emit_closes), join_packed_blocks, blocks.DDL
    if partitions:
        fold_partition = sorted_first(fold_partition, order_by)
    passed = _ordered(events, order_by, partitions).mapInArrow(fold_partition, ddl)
    left = partitions or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_segment = F.col("kind") == KIND_SEGMENT
    while left > BLOCK:
        block = F.when(is_segment, F.floor(F.col("bucket") / BLOCK).cast("int")).otherwise(F.col("bucket"))
        passed = passed.groupBy(is_segment.alias("is_segment"), block.alias("block")).applyInArrow(
            join(rules, emit_closes, BLOCK), ddl)
        left = -(-left // BLOCK)
    return passed


def _grouped(passed: DataFrame):
    """Group pass rows in one step: segments by a hash bucket of the account, the rest by task.

    Keeping a single consumer of the pass means the range shuffle and the Python fold
    run once. All segments of an account land in the same bucket; buckets, like the
    per-task groups, number about the shuffle partitions, so the count of Python groups
    does not grow with the number of accounts.
    """
    buckets = int(passed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_segment = F.col("kind") == KIND_SEGMENT
    return passed.groupBy(
        is_segment.alias("is_segment"),
        F.when(is_segment, F.pmod(F.hash("account"), F.lit(buckets))).otherwise(F.col("bucket"))
        .alias("group_bucket"))


def fold_stats(events: DataFrame, rules: str = LOOKAHEAD, order_by=("seq",),
               partitions: int | None = None) -> DataFrame:
    """Per-account fold result: total, closes, unmatched logouts/resumes, open entries.

    ``events`` holds kept, typed rows: account STRING, seq BIGINT, code INT, ts BIGINT,
    plus the order columns. One row per account with an event.
    """
    passed = _pass(events, rules, order_by, False, partitions)
    return _grouped(passed).applyInArrow(
        blocks.finish_open(merge_results(rules), PASS_SCHEMA, _RESULT_SCHEMA), RESULT_DDL)


def fold_closes(events: DataFrame, rules: str = LOOKAHEAD, order_by=("seq",),
                partitions: int | None = None) -> DataFrame:
    """Every close of the fold: account, close_seq, close_code, start_ts, end_ts, seconds.

    Closes known inside a task pass through a group of their own; segments go through the
    bucketed merge, which adds the closes that depend on earlier partitions. The range pass
    has this one consumer: two would each see their own merging of small partitions under
    adaptive execution, and so different segments.
    """
    passed = _pass(events, rules, order_by, True, partitions)
    return _grouped(passed).applyInArrow(
        blocks.finish_open(merge_closes(rules), PASS_SCHEMA, _CLOSE_SCHEMA), CLOSE_DDL)


def online_time(events: DataFrame, rules: str = LOOKAHEAD, order_by=("seq",),
                partitions: int | None = None) -> DataFrame:
    """account, online_time: the fold's final total per account."""
    return fold_stats(events, rules, order_by, partitions).select(
        "account", F.col("total").alias("online_time"))



# ----------------------------------------------------------------------------------------
# Persistent per-account state for jobs that see the events in pieces (file by file or
# micro-batch by micro-batch). A state row has the segment layout with no deferred ops:
# the real stack, anchor, totals and a pending code 4, ordered before any new segment.

STATE_COLUMNS = ("account", "total", "closes", "unmatched_logouts", "unmatched_resumes",
                 "ord1", "ord2", "first_code", "ops", "stack", "anchor", "pending_seq",
                 "pending_ts")
STATE_ORDER = -(1 << 62)


def merge_state(rules: str):
    """applyInArrow function: old state rows and new segments of a bucket of accounts ->
    one new state row per account."""

    def run(table: pa.Table) -> pa.Table:
        rows = []
        totals = []
        for segs in accounts_segments(table, False):
            state, pending = combine(rules, segs, False)
            done = State(state.account, state.anchor, False, RunStack(stack_text(state.stack)))
            done.total = state.total
            finalize(rules, done, pending)
            rows.append({
                "kind": KIND_SEGMENT, "account": state.account, "total": state.total,
                "closes": state.closes, "unmatched_logouts": state.unmatched_logouts,
                "unmatched_resumes": state.unmatched_resumes, "ord1": STATE_ORDER, "ord2": 0,
                "first_code": segs[0].first_code, "ops": None,
                "stack": stack_text(state.stack),
                "anchor": state.anchor,
                "pending_seq": pending[0] if pending else None,
                "pending_ts": pending[1] if pending else None, "bucket": -1,
            })
            totals.append(done.total)
        out = pa.Table.from_pylist(rows, schema=PASS_SCHEMA)
        return out.append_column("online_time", pa.array(totals, pa.int64()))

    return run


STATE_DDL = PASS_DDL + ", online_time BIGINT"


def advance_state(state: DataFrame | None, events: DataFrame, rules: str = LOOKAHEAD,
                  order_by=("seq",), partitions: int | None = None, buckets: int | None = None) -> DataFrame:
    """Fold new events onto per-account state; returns the new state table.

    Accounts are merged in ``buckets`` hash buckets (default: the shuffle partitions).

    ``events`` must all come after the events already folded into ``state`` in the
    fold order. Accounts without new events keep their values. The column
    ``online_time`` is the total as if the input ended here (a pending 4 counted as not
    followed by 7), while the state itself keeps the 4 pending.
    """
    segments = _pass(events, rules, order_by, False, partitions, open_ended=True,
                     fresh=state is None)
    segments = segments.where(F.col("kind") == KIND_SEGMENT)
    rows = segments if state is None else segments.unionByName(state.drop("online_time"))
    buckets = buckets or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # One grouped step over old state rows and new segments: accounts without new events
    # pass through the merge unchanged, so the state needs no separate joins.
    return (rows.groupBy(F.pmod(F.hash("account"), F.lit(buckets)).alias("state_bucket"))
            .applyInArrow(merge_state(rules), STATE_DDL))
