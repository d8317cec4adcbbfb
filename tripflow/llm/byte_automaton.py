"""One minimal deterministic automaton for many byte patterns.

``compile_rules`` turns patterns into transition arrays: the patterns become one
nondeterministic automaton, subset construction makes it deterministic, and states that no
text can tell apart are merged. A state knows which patterns end there.

Patterns are ASCII: literals, ``\\`` before a special character, classes such as ``[^A-Z_]``,
groups, ``|``, ``?``, ``*``, ``+``, ``{m}``, ``{m,}`` and ``{m,n}``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_REPEATS = {"?": (0, 1), "*": (0, None), "+": (1, None)}


class _Reader:
    """Reads a pattern into nested tuples: ``("byte", set)``, ``("join", parts)``, ``("any", options)``
    and ``("repeat", part, least, most)``."""

    def __init__(self, pattern: str) -> None:
        self.text, self.at = pattern, 0

    def _next(self) -> str:
        if self.at >= len(self.text):
            raise ValueError(f"unfinished pattern: {self.text}")
        self.at += 1
        return self.text[self.at - 1]

    def _sees(self, c: str) -> bool:
        if self.text.startswith(c, self.at):
            self.at += 1
            return True
        return False

    def read(self) -> tuple:
        options = [self._joined()]
        while self._sees("|"):
            options.append(self._joined())
        return options[0] if len(options) == 1 else ("any", options)

    def whole(self) -> tuple:
        tree = self.read()
        if self.at < len(self.text):
            raise ValueError(f"unexpected {self.text[self.at]!r} in pattern: {self.text}")
        return tree

    def _joined(self) -> tuple:
        parts = []
        while self.at < len(self.text) and self.text[self.at] not in "|)":
            parts.append(self._repeated(self._one()))
        return ("join", parts)

    def _one(self) -> tuple:
        c = self._next()
        if c == "(":
            inner = self.read()
            if self._next() != ")":
                raise ValueError(f"group is not closed in pattern: {self.text}")
            return inner
        if c == "[":
            return ("byte", self._class())
        if c in "?*+{":
            raise ValueError(f"nothing to repeat in pattern: {self.text}")
        return ("byte", frozenset([ord(self._next() if c == "\\" else c)]))

    def _class(self) -> frozenset[int]:
        outside, found, first = self._sees("^"), set(), True
        while first or not self._sees("]"):
            first = False
            c = self._next()
            low = ord(self._next() if c == "\\" else c)
            high = low
            if self.text[self.at : self.at + 1] == "-" and self.text[self.at + 1 : self.at + 2] != "]":
                self._next()
                high = ord(self._next())
            found.update(range(low, high + 1))
        return frozenset(set(range(256)) - found if outside else found)

    def _repeated(self, part: tuple) -> tuple:
        while self.at < len(self.text) and self.text[self.at] in "?*+{":
            c = self._next()
            if c == "{":
                end = self.text.index("}", self.at)
                least, comma, most = self.text[self.at : end].partition(",")
                self.at = end + 1
                bounds = (int(least), int(most) if most else None if comma else int(least))
            else:
                bounds = _REPEATS[c]
            part = ("repeat", part, *bounds)
        return part


def _turned(tree: tuple) -> tuple:
    """The pattern that matches the same texts read from their end."""
    kind, *rest = tree
    if kind == "join":
        return ("join", [_turned(part) for part in reversed(rest[0])])
    if kind == "any":
        return ("any", [_turned(part) for part in rest[0]])
    if kind == "repeat":
        return ("repeat", _turned(rest[0]), *rest[1:])
    return tree


def _both_cases(tree: tuple) -> tuple:
    """The pattern with every ASCII letter standing for both of its cases."""
    kind, *rest = tree
    if kind == "byte":
        letters = {byte for byte in rest[0] if byte < 128 and chr(byte).isalpha()}
        return ("byte", rest[0] | {byte ^ 32 for byte in letters})
    if kind == "repeat":
        return ("repeat", _both_cases(rest[0]), *rest[1:])
    return (kind, [_both_cases(part) for part in rest[0]])


class _Threads:
    """A nondeterministic automaton: per state its byte steps and its free steps."""

    def __init__(self) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, tree: tuple, start: int) -> int:
        """Add ``tree`` from state ``start``; return the state behind it."""
        kind, *rest = tree
        if kind == "byte":
            end = self.state()
            self.steps[start].append((rest[0], end))
            return end
        if kind == "join":
            for part in rest[0]:
                start = self.add(part, start)
            return start
        if kind == "any":
            end = self.state()
            for part in rest[0]:
                first = self.state()
                self.free[start].append(first)
                self.free[self.add(part, first)].append(end)
            return end
        part, least, most = rest
        for _ in range(least):
            start = self.add(part, start)
        if most is None:
            loop, end = self.state(), self.state()
            self.free[start] += [loop, end]
            self.free[self.add(part, loop)] += [loop, end]
            return end
        end = self.state()
        self.free[start].append(end)
        for _ in range(most - least):
            first = self.state()
            self.free[start].append(first)
            start = self.add(part, first)
            self.free[start].append(end)
        return end

    def closed(self, states: Iterable[int]) -> frozenset[int]:
        found, todo = set(), list(states)
        while todo:
            state = todo.pop()
            if state not in found:
                found.add(state)
                todo += self.free[state]
        return frozenset(found)


@dataclass
class Automaton:
    """``step[state, byte]`` is the next state, ``ends[state]`` a bit per pattern that ends there.

    State 0 is the first one. ``dead`` is the state that no text leaves again, or -1.
    """

    step: np.ndarray
    ends: np.ndarray
    dead: int


def _merged(step: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states with equal ends whose next states are merged too, until nothing changes."""
    group, many = np.unique(ends, return_inverse=True)[1], 0
    while True:
        group = np.unique(np.column_stack([group, group[step]]), axis=0, return_inverse=True)[1].ravel()
        if group.max() + 1 == many:
            break
        many = group.max() + 1
    # The first state of the automaton stays number 0.
    order = np.concatenate([[group[0]], np.delete(np.arange(many), group[0])])
    place = np.empty(many, np.int64)
    place[order] = np.arange(many)
    group = place[group]
    member = np.zeros(many, np.int64)
    member[group] = np.arange(len(group))
    return group[step[member]], ends[member]


def compile_rules(patterns: list[str], any_case: list[bool], anywhere: bool = False, backwards: bool = False) -> Automaton:
    """One minimal automaton for all ``patterns`` (at most 63).

    With ``anywhere`` a match may begin at any byte, otherwise only at the first. With
    ``backwards`` the automaton reads texts from their last byte to their first.
    """
    threads = _Threads()
    first = threads.state()
    final = {}
    for number, (pattern, fold) in enumerate(zip(patterns, any_case, strict=True)):
        tree = _Reader(pattern).whole()
        tree = _both_cases(tree) if fold else tree
        start = threads.state()
        threads.free[first].append(start)
        final[threads.add(_turned(tree) if backwards else tree, start)] = 1 << number
    # Bytes that every step treats alike share one column until the end.
    uses = sorted({steps for state in threads.steps for steps, _ in state}, key=sorted)
    kinds = np.array([[byte in use for use in uses] for byte in range(256)])
    _, samples, columns = np.unique(kinds, axis=0, return_index=True, return_inverse=True)
    again = threads.closed([first]) if anywhere else frozenset()
    numbers = {threads.closed([first]): 0}
    rows, todo = [], list(numbers)
    for states in todo:
        row = []
        for byte in samples.tolist():
            after = threads.closed(end for state in states for use, end in threads.steps[state] if byte in use) | again
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            row.append(numbers[after])
        rows.append(row)
    ends = np.array([sum({final.get(state, 0) for state in states}) for states in todo], np.int64)
    step, ends = _merged(np.array(rows, np.int64), ends)
    still = np.flatnonzero((step == np.arange(len(step))[:, None]).all(axis=1) & (ends == 0))
    return Automaton(step[:, columns.ravel()], ends, int(still[0]) if len(still) else -1)
