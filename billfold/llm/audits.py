"""The cheapest way to turn a list of messages into a proper conversation.

A proper one may start with a system message; then user and assistant take
turns, and the assistant has the last word.  Messages are edited one by one:

* K keeps one, R gives it the role whose turn it is, D deletes it,
* I inserts an empty message of the role whose turn it is.

An audit is the string of these letters.  Of several audits at the lowest cost, the first
in alphabetical order is taken.  Audits under way share their beginnings: each is
a node that links to the one before.  Ties are decided at the end of the longest common
beginning, which is searched with links to ancestors 1, 2, 4, ... letters back and hashes of
whole beginnings.

Nothing here needs Spark.  A part of a conversation can be summed up as costs between
states, so that parts of a long one are handled apart from each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cmp_to_key
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
#: Keeping a message that was cut off.
CUT_OFF = 5
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
#: What the conversation has so far: nothing, a system message, or a last word of either side.
STATES = EMPTY, SYSTEM, USER, ASSISTANT = range(4)
_TURN = (USER, USER, ASSISTANT, USER)  # whose turn it is in each state
_ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Letters to append after the last message, by state.
CLOSING = ("", "II", "I", "")
_PRIME, _BASE = (1 << 61) - 1, 0x1F3D5B79A2C4E681


class Beginning(NamedTuple):
    """An audit so far: what it costs, and its node."""

    cost: int
    node: int


class Audits:
    """Audits as linked nodes; node 0 is the empty one."""

    def __init__(self) -> None:
        self.letters, self.hashes, self.depths, self.ancestors = [""], [0], [0], [()]

    def append(self, node: int, letter: str) -> int:
        ancestors = [node]
        while len(self.ancestors[ancestors[-1]]) >= len(ancestors):
            ancestors.append(self.ancestors[ancestors[-1]][len(ancestors) - 1])
        self.letters.append(letter)
        self.hashes.append((self.hashes[node] * _BASE + ord(letter)) % _PRIME)
        self.depths.append(self.depths[node] + 1)
        self.ancestors.append(tuple(ancestors))
        return len(self.letters) - 1

    def _shortened(self, node: int, depth: int) -> int:
        while (excess := self.depths[node] - depth) > 0:
            node = self.ancestors[node][excess.bit_length() - 1]
        return node

    def compare(self, a: int, b: int) -> int:
        """Below 0 if audit ``a`` comes first, above if ``b`` does, 0 for the same."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self._shortened(a, depth), self._shortened(b, depth)
        if self.hashes[x] == self.hashes[y]:
            differ = self._difference(x, y)
            return differ or self.depths[a] - self.depths[b]
        for level in reversed(range(len(self.ancestors[x]))):
            if level < len(self.ancestors[x]):
                up, vp = self.ancestors[x][level], self.ancestors[y][level]
                if self.hashes[up] != self.hashes[vp]:
                    x, y = up, vp
        return self._difference(self.ancestors[x][0], self.ancestors[y][0]) or _order(self.letters[x], self.letters[y])

    def _difference(self, x: int, y: int) -> int:
        """Compare beginnings with equal hashes letter by letter, back to where they are shared."""
        found = 0
        while x != y:
            found = _order(self.letters[x], self.letters[y]) or found
            x, y = self.ancestors[x][0], self.ancestors[y][0]
        return found

    def text(self, node: int) -> str:
        found = []
        while node:
            found.append(self.letters[node])
            node = self.ancestors[node][0]
        return "".join(reversed(found))

    def better(self, a: Beginning | None, b: Beginning | None) -> Beginning | None:
        if a is None or b is None:
            return a or b
        if a.cost != b.cost:
            return a if a.cost < b.cost else b
        return a if self.compare(a.node, b.node) <= 0 else b

    def longer(self, a: Beginning | None, letter: str, cost: int) -> Beginning | None:
        return a and Beginning(a.cost + cost, self.append(a.node, letter))

    def inserted(self, reached: list[Beginning | None]) -> list[Beginning | None]:
        """The same place in the messages, also reached by inserting one or two."""
        reached = list(reached)
        for state in (EMPTY, SYSTEM, ASSISTANT, USER):
            turn = _TURN[state]
            known = reached[turn]
            if reached[state] and (known is None or reached[state].cost + INSERT <= known.cost):
                reached[turn] = self.better(known, self.longer(reached[state], "I", INSERT))
        return reached

    def follow(self, messages: Iterable[tuple[str, int]], start: int) -> list[Beginning | None]:
        """The best audit from one state to each; messages are (initial of the role, fault)."""
        reached: list[Beginning | None] = [None] * len(STATES)
        reached[start] = Beginning(0, 0)
        for initial, fault in messages:
            before = self.inserted(reached)
            reached = [self.longer(x, "D", DELETE) for x in before]
            if fault in (BLANK, DUPLICATE):
                continue
            extra = CUT_OFF if fault == TRUNCATED else 0
            for state in STATES:
                turn = _TURN[state]
                if _ROLES[turn][0] == initial:
                    edited = self.longer(before[state], "K", KEEP + extra)
                else:
                    edited = self.longer(before[state], "R", REROLE + extra)
                reached[turn] = self.better(reached[turn], edited)
            if initial == "s":
                reached[SYSTEM] = self.better(reached[SYSTEM], self.longer(before[EMPTY], "K", KEEP + extra))
        return reached


def _order(a: object, b: object) -> int:
    return (a > b) - (a < b)


def cheapest(messages: Iterable[tuple[str, int]]) -> tuple[int, str]:
    """Cost and audit of a whole conversation."""
    audits = Audits()
    reached = audits.inserted(audits.follow(messages, EMPTY))
    best = audits.better(reached[EMPTY], reached[ASSISTANT])
    return best.cost, audits.text(best.node)


def between(messages: Iterable[tuple[str, int]], start: int, end: int) -> tuple[int, str]:
    """Cost and audit of a part that leads from one state to another."""
    audits = Audits()
    best = audits.follow(messages, start)[end]
    return best.cost, audits.text(best.node)


def summary(messages: list[tuple[str, int]]) -> list[int]:
    """For each state before and after a part: the cost, -1 if impossible, and the audit's place in alphabetical order.

    Places compare audits that start in the same state.
    """
    found = []
    for start in STATES:
        audits = Audits()
        reached = audits.follow(messages, start)
        ranked = sorted((x for x in reached if x), key=cmp_to_key(lambda a, b: audits.compare(a.node, b.node)))
        found += [v for x in reached for v in ((x.cost, ranked.index(x)) if x else (-1, 0))]
    return found


def chain(parts: list[list[int]]) -> list[tuple[int, int]]:
    """States before and after each part of one conversation, given the parts' summaries.

    Two audits that end with a part never are each other's beginning, so the first
    part in which they differ decides a tie.
    """
    costs, places, choices = [0, None, None, None], [0] * 4, []
    for part in parts:
        steps = []
        for end in STATES:
            ways = []
            for start in STATES:
                cost, place = part[2 * (4 * start + end) :][:2]
                if costs[start] is not None and cost >= 0:
                    ways.append((costs[start] + cost, places[start], place, start))
            steps.append(min(ways, default=(None, 0, 0, None)))
        order = sorted({x[1:3] for x in steps if x[0] is not None})
        costs = [x[0] for x in steps]
        places = [order.index(x[1:3]) if x[0] is not None else 0 for x in steps]
        choices.append([x[3] for x in steps])
    ends = [(costs[s] + INSERT * len(CLOSING[s]), places[s], s) for s in STATES if costs[s] is not None]
    state, path = min(ends)[2], []
    for choice in reversed(choices):
        path.append((choice[state], state))
        state = choice[state]
    return path[::-1]


def apply(audit: str, messages: Iterable[tuple[str, str]], start: int = EMPTY) -> Iterator[tuple[str, str]]:
    """The (role, text) messages that an audit leaves, coming from a given state."""
    state, given = start, iter(messages)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(given)
        if letter == "D":
            continue
        if letter == "K" and role[:1] == "s":
            state = SYSTEM
        else:
            state = _TURN[state]
            role = role if letter == "K" else _ROLES[state]
        yield role, text
