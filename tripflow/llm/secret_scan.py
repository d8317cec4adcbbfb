"""Find credentials in texts: one automaton for all rules reads every byte once.

The automaton reads a text from its end, so a state that ends rule r says that a match of r
starts at this byte. Matches are rare. From each start that no earlier match of the rule covers,
a second automaton reads forward to the longest end. Both come from ``byte_automaton``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.byte_automaton import compile_rules

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Rule(NamedTuple):
    """A kind of secret.

    Matches of ``find`` are taken from left to right, as long as possible and without overlap.
    Those that do not match ``keep`` as a whole are dropped afterwards (empty: all stay).
    """

    kind: str
    find: str
    keep: str = ""
    any_case: bool = False


_ASSIGNED = "(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?[A-Za-z0-9+/_.=-]"
_PART = "[A-Za-z0-9_-]+"
_NAME = "[^\t\n\v\f\r :@/\"'<>]+"

RULES = (
    # Values set in code or configuration, AWS access keys and long hexadecimal strings.
    Rule("assign", _ASSIGNED + "+", _ASSIGNED + "{8,}", any_case=True),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
    # Public formats of other keys and tokens.
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]+", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", f"AIza{_PART}", "AIza[A-Za-z0-9_-]{35,}"),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]+", "[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", rf"eyJ{_PART}\.eyJ{_PART}\.{_PART}"),
    Rule("url_password", f"[a-z]+://{_NAME}:{_NAME}@"),
)
BASE_KINDS = ("assign", "access", "hex")
SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class Scanner:
    """The two automata of some rules as flat lists: ``steps[state + byte]``, states in steps of 256."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.kinds = [rule.kind for rule in rules]
        cases = [rule.any_case for rule in rules]
        find = [rule.find for rule in rules]
        back = compile_rules(find, cases, anywhere=True, backwards=True)
        # States where a match starts come last, so that one comparison tells them.
        order = np.argsort(back.ends != 0, kind="stable")
        place = np.argsort(order)
        self.back = (place[back.step[order]] * 256).ravel().tolist()
        self.first = int(place[0]) * 256
        self.hot = int((back.ends == 0).sum()) * 256
        self.starting = back.ends[order].tolist()
        ahead = compile_rules(find + [rule.keep or rule.find for rule in rules], cases * 2)
        self.ahead = (ahead.step * 256).ravel().tolist()
        self.ending, self.dead = ahead.ends.tolist(), ahead.dead * 256

    def _match(self, data: bytes, at: int, rule: int) -> tuple[int, bool]:
        """End of the longest match of a rule that starts at ``at``, and whether it is kept."""
        state, end, kept = 0, at, False
        for place in range(at, len(data)):
            state = self.ahead[state + data[place]]
            if state == self.dead:
                break
            ends = self.ending[state >> 8]
            if ends >> rule & 1:
                end, kept = place + 1, bool(ends >> (rule + len(self.kinds)) & 1)
        return end, kept

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """``(start, rule, end)`` in bytes of every secret, ordered."""
        steps, hot, state, starts = self.back, self.hot, self.first, []
        for at, byte in enumerate(reversed(data), 1):
            state = steps[state + byte]
            if state >= hot:
                starts.append((at, state))
        free, found = [0] * len(self.kinds), []
        for back, state in reversed(starts):
            at, rules = len(data) - back, self.starting[state >> 8]
            for rule, after in enumerate(free):
                if rules >> rule & 1 and at >= after:
                    free[rule], kept = self._match(data, at, rule)
                    if kept:
                        found.append((at, rule, free[rule]))
        return found


def _in_characters(data: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    if not spans or data.isascii():
        return spans
    before = np.concatenate([[0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)])
    return [(int(before[start]), rule, int(before[end])) for start, rule, end in spans]


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: ``kind, start, end`` of every secret, by start, then in the order of ``rules``.

    Positions count characters from 0; the end is exclusive. Spans of one kind never overlap,
    those of different kinds may. Null and empty texts hold none. Rows and other columns stay as
    they are; a column called ``secrets`` is replaced. Texts are read whole. At most 31 rules.
    """
    scanner = Scanner(tuple(rules))
    places = [i for i, c in enumerate(docs.columns) if c != "secrets"]
    schema = T.StructType([*(docs.schema.fields[i] for i in places), T.StructField("secrets", SPANS)])
    at = docs.columns.index(text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(at).cast(pa.binary()):
                data = value.as_py() or b""
                spans = _in_characters(data, scanner.spans(data))
                rows.append([{"kind": scanner.kinds[rule], "start": start, "end": end} for start, rule, end in spans])
            columns = [batch.column(i) for i in places] + [pa.array(rows, _ARROW_SPANS)]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema.fields])

    return docs.mapInArrow(scan, schema)


def digest_secrets(found: DataFrame) -> DataFrame:
    """Per document of ``find_secrets``: how many secrets of each base kind, and all spans as text.

    A span reads ``kind:start:end``; spans are joined by commas. ``base_sha256`` is the checksum
    of those of the base kinds alone, ``spans`` lists all.
    """

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [count(kind) for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
