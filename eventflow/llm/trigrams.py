"""Boolean trigram queries from regular expressions.

An expression is read from left to right. On the way, each way to match it is known by its last
two characters, as far as they are certain, and by the trigrams that it surely holds so far.
What remains is an OR of ANDs that every text with a match satisfies.
"""

from __future__ import annotations

import re
import warnings
from re import _constants as kind
from re import _parser as parser

#: Character classes with more members count as any character.
MOST_MEMBERS = 4
#: With more ways to match than this, their last characters are forgotten, then what not all of them hold.
MOST_WAYS = 64
#: Repetitions that are followed one by one.
MOST_TURNS = 3

#: The last certain characters, and the trigrams held so far, in lower case.
Way = tuple[str, frozenset[str]]


def _characters(way: Way, members: set[str]) -> set[Way]:
    """``way`` followed by one of ``members``; by any character if there are none."""
    tail, held = way
    if not members:
        return {("", held)}
    return {((tail + c)[-2:], held | {tail + c} if len(tail) == 2 else held) for c in members}


def _members(items: list) -> set[str]:
    """The few ASCII characters that a class stands for, in lower case; none if they are many."""
    found = set()
    for what, value in items:
        if what is kind.LITERAL:
            value = (value, value)
        elif what is not kind.RANGE:
            return set()
        if value[1] > 127:
            return set()
        found |= {chr(c).lower() for c in range(value[0], value[1] + 1)}
    return found if len(found) <= MOST_MEMBERS else set()


def _forget(ways: set[Way]) -> set[Way]:
    return {("", held) for held in _weakest(ways)}


def _weakest(ways: set[Way]) -> set[frozenset[str]]:
    """What the ways hold, without those that hold all that another one does."""
    found = {held for _, held in ways}
    return {held for held in found if not any(other < held for other in found)}


def _repeat(ways: set[Way], least: int, most: int, body) -> set[Way]:
    for _ in range(min(least, MOST_TURNS)):
        ways = _follow(ways, body)
    if most > MOST_TURNS:  # after any number of turns there is one more
        longer = _follow(_forget(ways), body)
        return longer if least > MOST_TURNS else ways | longer
    reached = set(ways)
    for _ in range(most - least):
        ways = _follow(ways, body)
        reached |= ways
    return reached


def _follow(ways: set[Way], expression) -> set[Way]:
    """All ``ways`` continued by ``expression``."""
    for what, value in expression:
        if what in (kind.LITERAL, kind.IN):
            members = _members([(what, value)] if what is kind.LITERAL else value)
            ways = set().union(*(_characters(way, members) for way in ways))
        elif what is kind.BRANCH:
            ways = set().union(*(_follow(ways, part) for part in value[1]))
        elif what in (kind.SUBPATTERN, kind.ATOMIC_GROUP):
            ways = _follow(ways, value[-1] if what is kind.SUBPATTERN else value)
        elif what in (kind.MAX_REPEAT, kind.MIN_REPEAT, kind.POSSESSIVE_REPEAT):
            ways = _repeat(ways, *value)
        elif what not in (kind.AT, kind.ASSERT, kind.ASSERT_NOT):  # those take no characters
            ways = _forget(ways)
        if len(ways) > MOST_WAYS:
            ways = _forget(ways)
        if len(ways) > MOST_WAYS:
            ways = {("", frozenset.intersection(*(held for _, held in ways)))}
    return ways


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives, each a list of lower-case trigrams that must all be in a text that ``pattern`` matches.

    Empty if some match needs no trigram, or if the pattern uses syntax that Java's and Python's
    expressions do not share: such a pattern is to be searched in every text. Letters match in
    either case, so that the query also holds for expressions that ignore the case of ASCII letters.
    """
    with warnings.catch_warnings():
        warnings.simplefilter("error")  # nested classes mean something else in Java
        try:
            expression = parser.parse(pattern)
        except (re.error, Warning):
            return []
    if re.search(r"\\[v0-9]", pattern):  # these escapes differ, too
        return []
    alternatives = _weakest(_follow({("", frozenset())}, expression))
    return sorted(map(sorted, alternatives)) if all(alternatives) else []
