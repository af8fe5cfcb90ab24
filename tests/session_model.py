"""Brute-force sequential model of the online-time rules, for checking the Spark jobs.

It folds each account's whole event list in one loop with a Python list as the stack and
looks ahead by index, with no splitting, deferral or merging.
"""

from __future__ import annotations


def fold_account(rules: str, events: list[tuple[int, int, int]]):
    """events: (seq, code, ts) in fold order. Returns (total, closes, stats)."""
    stack: list[int] = []
    anchor = 0
    total = 0
    closes = []
    unmatched_logouts = unmatched_resumes = 0
    for i, (seq, code, ts) in enumerate(events):
        top = stack[-1] if stack else None
        nxt = events[i + 1][1] if i + 1 < len(events) else None

        def close():
            nonlocal total
            total += ts - anchor
            closes.append((seq, code, anchor, ts))
            stack.pop()

        if code == 0:
            stack.append(0)
            anchor = ts
        elif code in (1, 2):
            if top == 0:
                close()
            else:
                unmatched_logouts += 1
        elif rules == "lookahead":
            if code == 3:
                stack.append(3)
            elif code == 4:
                if nxt == 7:
                    stack.append(4)
                elif top == 0:
                    close()
            elif code == 7:
                if top in (3, 4):
                    stack.pop()
                else:
                    unmatched_resumes += 1
        else:
            if code == 4:
                if top == 0:
                    close()
                else:
                    stack.append(4)
                    anchor = ts
            elif code == 7:
                if top == 4:
                    close()
                else:
                    unmatched_resumes += 1
    return total, closes, (len(closes), unmatched_logouts, unmatched_resumes, len(stack))
