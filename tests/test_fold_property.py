"""Property: folding any split of the sorted events and merging equals one sequential fold."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from eventflow.operators import session_fold as fold
from session_model import fold_account

EVENT = st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from([0, 1, 2, 3, 4, 7]),
                  st.integers(min_value=0, max_value=20))


def _chunks(rows, cuts):
    points = sorted({c % (len(rows) + 1) for c in cuts} | {0, len(rows)})
    return [rows[lo:hi] for lo, hi in zip(points, points[1:]) if hi > lo]


def _batch(rows):
    return pa.RecordBatch.from_pydict({
        "account": [r[0] for r in rows], "seq": [r[1] for r in rows],
        "code": pa.array([r[2] for r in rows], pa.int32()), "ts": [r[3] for r in rows],
        "ord1": [r[1] for r in rows], "ord2": [0] * len(rows)})


def _run(rules, rows, cuts, emit, block=1):
    """The pass over each chunk, with the segments of ``block`` chunks at a time joined."""
    parts = [pa.Table.from_batches(fold.partition_pass(rules, emit)(iter([_batch(chunk)])), schema=fold.PASS_SCHEMA)
             for chunk in _chunks(rows, cuts)]
    joined = []
    for at in range(0, len(parts), block):
        table = pa.concat_tables(parts[at:at + block])
        is_segment = pc.equal(table.column("kind"), fold.KIND_SEGMENT)
        joined.append(table.filter(pc.invert(is_segment)))
        if block > 1 and pc.any(is_segment).as_py():
            table = fold.join_blocks(rules, emit, block)(table.filter(is_segment))
        elif block == 1:
            table = table.filter(is_segment)
        joined.append(table)
    return pa.concat_tables(joined)


@settings(max_examples=150, deadline=None)
@given(st.lists(EVENT, min_size=1, max_size=60), st.lists(st.integers(0, 60), max_size=9),
       st.sampled_from(fold.RULES), st.integers(1, 4))
def test_split_fold_equals_sequential(events, cuts, rules, block):
    rows, ts = [], 0
    for seq, (account, code, step) in enumerate(events, start=1):
        ts += step
        rows.append((account, seq, code, ts))
    rows.sort()
    per_account = {}
    for account, seq, code, t in rows:
        per_account.setdefault(account, []).append((seq, code, t))
    expected = {a: fold_account(rules, ev) for a, ev in per_account.items()}

    passed = _run(rules, rows, cuts, False, block)
    kinds = passed.column("kind")
    finished = passed.filter(pc.equal(kinds, fold.KIND_RESULT))
    merged = fold.merge_results(rules)(passed.filter(pc.equal(kinds, fold.KIND_SEGMENT)))
    got = {}
    for t in (finished, merged):
        for r in t.to_pylist():
            got[r["account"]] = (r["total"], r["closes"], r["unmatched_logouts"],
                                 r["unmatched_resumes"], r["open_at_end"])
    assert got == {a: (e[0],) + e[2] for a, e in expected.items()}

    passed = _run(rules, rows, cuts, True, block)
    kinds = passed.column("kind")
    local = passed.filter(pc.equal(kinds, fold.KIND_CLOSE))
    closes = {(r["account"], r["close_seq"], r["close_code"], r["start_ts"], r["end_ts"])
              for r in local.to_pylist()}
    merged = fold.merge_closes(rules)(passed.filter(pc.equal(kinds, fold.KIND_SEGMENT)))
    closes |= {(r["account"], r["close_seq"], r["close_code"], r["start_ts"], r["end_ts"])
               for r in merged.to_pylist()}
    assert closes == {(a, s, c, st_, en) for a, e in expected.items() for s, c, st_, en in e[1]}


@settings(max_examples=100, deadline=None)
@given(st.lists(EVENT, min_size=1, max_size=50), st.lists(st.integers(0, 50), max_size=5),
       st.integers(1, 4))
def test_state_in_pieces_equals_whole(events, cuts, pieces):
    """Folding the input piece by piece onto a state gives the same totals as at once."""
    rows, ts = [], 0
    for seq, (account, code, step) in enumerate(events, start=1):
        ts += step
        rows.append((account, seq, code, ts))
    per_account = {}
    for account, seq, code, t in sorted(rows):
        per_account.setdefault(account, []).append((seq, code, t))
    expected = {a: fold_account(fold.LOOKAHEAD, ev)[0] for a, ev in per_account.items()}
    size = -(-len(rows) // pieces)
    state = None
    for k in range(0, len(rows), size):
        piece = sorted(rows[k:k + size])
        segments = []
        for chunk in _chunks(piece, cuts):
            segments += list(fold.partition_pass(fold.LOOKAHEAD, False, True, state is None)(
                iter([_batch(chunk)])))
        table = pa.Table.from_batches(segments, schema=fold.PASS_SCHEMA)
        if state is not None:
            table = pa.concat_tables([table, state.drop_columns(["online_time"])])
        state = fold.merge_state(fold.LOOKAHEAD)(table)
    got = {r["account"]: r["online_time"] for r in state.to_pylist()}
    assert got == expected


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from([0, 1, 2, 3, 4, 7])),
                min_size=1, max_size=60),
       st.lists(st.integers(0, 60), max_size=6))
def test_next_code_over_any_split(events, cuts):
    from eventflow.operators.sessions import _link_edges, _next_in_partition

    rows = sorted((account, seq, code) for seq, (account, code) in enumerate(events, start=1))
    expected = {}
    for i, (account, seq, code) in enumerate(rows):
        nxt = rows[i + 1] if i + 1 < len(rows) else None
        expected[seq] = nxt[2] if nxt is not None and nxt[0] == account else None
    inner, edges = [], []
    for chunk in _chunks(rows, cuts):
        batch = pa.RecordBatch.from_pydict({
            "seq": [r[1] for r in chunk], "account": [r[0] for r in chunk],
            "code": pa.array([r[2] for r in chunk], pa.int32())})
        for out in _next_in_partition(iter([batch])):
            for r in out.to_pylist():
                (edges if r["bucket"] == -1 else inner).append(r)
    got = {r["seq"]: r["next_code"] for r in inner}
    if edges:
        linked = _link_edges(pa.Table.from_pylist(edges))
        got.update({r["seq"]: r["next_code"] for r in linked.to_pylist()})
    assert got == expected


def test_merge_input_does_not_grow_with_open_logins():
    """A hot account that logs in over and over, in eight partitions, then logs out a few times."""
    def merged_bytes(logins: int) -> int:
        rows = [("kiosk", seq, 0, seq) for seq in range(8 * logins)]
        rows += [("kiosk", 8 * logins + i, 1, 8 * logins + i) for i in range(3)]
        joined = _run(fold.LOOKAHEAD, rows, [logins * i for i in range(1, 9)], False, 3)
        result = fold.merge_results(fold.LOOKAHEAD)(joined).to_pylist()
        assert [r["open_at_end"] for r in result] == [8 * logins - 3]
        return sum(len(str(r["stack"])) + 40 * len(r["ops"] or ()) for r in joined.to_pylist())

    assert merged_bytes(10_000) <= merged_bytes(10) + 30


def test_joined_segments_keep_only_what_others_reach():
    """Sessions that open in one partition and close in the next leave nothing behind."""
    rows = [("kiosk", seq, (0, 1)[seq % 2], seq) for seq in range(1, 4001)]  # begins with a logout
    cuts = list(range(99, 4000, 100))  # between a login and its logout
    joined = _run(fold.LOOKAHEAD, rows, cuts, False, 20)
    assert all(len(r["ops"] or ()) <= 1 and len(r["stack"]) <= 1 for r in joined.to_pylist())
