"""Find stretches of text that repeat a few words over and over, and cut them down.

A run is a maximal stretch of words with a smallest period q: words q apart are equal. It is
found with the suffix automaton of the words. Its suffix-link tree is kept as a link-cut tree
whose preferred paths are the strings that last ended at one place. Appending a word recolours
the path from its prefix to the root. A path segment of strings up to ``m`` words that last
ended ``d`` words earlier, with ``d <= m``, is a square: the last ``d`` words also stand right
before themselves. Each square is extended to its run.

The automaton sees only stretches that can hold a run. A run of four periods holds each of its
words four times within three periods, which few stretches of ordinary text do.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUNS = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))
_ARROW_RUNS = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
_ROWS = 256
"""Documents per batch that a task returns, so that long texts do not pile up."""

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class WordAutomaton:
    """The suffix automaton of a word sequence; ``ends[i]`` is the state of the prefix up to word i."""

    def __init__(self, words: list[int]) -> None:
        self.length, self.link, self.ends = [0], [-1], []
        follow: list[dict[int, int]] = [{}]
        length, link, last = self.length, self.link, 0
        for word in words:
            new = len(length)
            length.append(length[last] + 1)
            link.append(0)
            follow.append({})
            at = last
            while at >= 0 and word not in follow[at]:
                follow[at][word] = new
                at = link[at]
            if at >= 0:
                old = follow[at][word]
                if length[old] == length[at] + 1:
                    link[new] = old
                else:
                    copy = len(length)
                    length.append(length[at] + 1)
                    link.append(link[old])
                    follow.append(dict(follow[old]))
                    link[old] = link[new] = copy
                    while at >= 0 and follow[at].get(word) == old:
                        follow[at][word] = copy
                        at = link[at]
            self.ends.append(new)
            last = new


class LastEnds:
    """A link-cut tree over suffix links; every preferred path holds strings with one last end.

    Each path is a splay tree ordered by string length. ``end`` is kept at its root.
    """

    def __init__(self, automaton: WordAutomaton) -> None:
        many = len(automaton.link)
        self.size = automaton.length
        self.up = list(automaton.link)
        self.shorter, self.longer, self.end = [-1] * many, [-1] * many, [-1] * many

    def _splay(self, x: int) -> None:
        up, shorter, longer = self.up, self.shorter, self.longer
        while True:
            p = up[x]
            if p < 0 or (shorter[p] != x and longer[p] != x):
                return
            g = up[p]
            inner = g >= 0 and (shorter[g] == p or longer[g] == p)
            if not inner:
                self.end[x] = self.end[p]
                self._rotate(x, p, g)
            elif (shorter[g] == p) == (shorter[p] == x):
                if up[g] < 0 or (shorter[up[g]] != g and longer[up[g]] != g):
                    self.end[x] = self.end[g]
                self._rotate(p, g, up[g])
                self._rotate(x, p, up[p])
            else:
                if up[g] < 0 or (shorter[up[g]] != g and longer[up[g]] != g):
                    self.end[x] = self.end[g]
                self._rotate(x, p, g)
                self._rotate(x, g, up[g])

    def _rotate(self, x: int, p: int, g: int) -> None:
        up, shorter, longer = self.up, self.shorter, self.longer
        if shorter[p] == x:
            child = longer[x]
            shorter[p], longer[x] = child, p
        else:
            child = shorter[x]
            longer[p], shorter[x] = child, p
        if child >= 0:
            up[child] = p
        if g >= 0:
            if shorter[g] == p:
                shorter[g] = x
            elif longer[g] == p:
                longer[g] = x
        up[p], up[x] = x, g

    def append(self, state: int, at: int) -> list[tuple[int, int]]:
        """Let all suffixes of ``state`` end at ``at``; return ``(former end, longest string)`` per segment."""
        found, below, x = [], -1, state
        while x >= 0:
            self._splay(x)
            end = self.end[x]
            if end >= 0:
                found.append((end, self.size[x]))
            cut = self.longer[x]
            if cut >= 0:
                self.end[cut] = end
            self.longer[x] = below
            below, x = x, self.up[x]
        self.end[below] = at
        self._splay(state)
        return found


def runs_of(words: list[int], least_words: int, repeats: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run with ``least_words`` and ``repeats`` periods, by start."""
    automaton = WordAutomaton(words)
    tree = LastEnds(automaton)
    known: dict[int, int] = {}
    found = []
    for at, state in enumerate(automaton.ends):
        for end, longest in tree.append(state, at):
            period = at - end
            if period > longest or known.get(period, -1) > at:
                continue
            stop = at + 1
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            start = at - period
            while start > 0 and words[start - 1] == words[start - 1 + period]:
                start -= 1
            known[period] = stop
            if stop - start >= max(least_words, repeats * period):
                found.append((start, stop - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def stretches(words: np.ndarray, least_words: int, repeats: int) -> Iterator[tuple[int, int]]:
    """Ranges of ``words`` outside which no run of ``repeats`` periods has a word.

    A word inside such a run occurs ``repeats`` times within ``repeats - 1`` periods. So where
    the narrowest group of ``repeats`` occurrences around a word spans ``r`` words, its run has
    ``r * repeats / (repeats - 1)`` words or more, none of them ruled out itself.
    """
    order = np.argsort(words, kind="stable")
    needed = np.full(len(words), len(words) + 1, np.int64)
    if len(words) >= repeats:
        first, last = order[: len(order) - repeats + 1], order[repeats - 1 :]
        same = words[first] == words[last]
        span = np.where(same, np.maximum(least_words, -(-(last - first) * repeats // max(1, repeats - 1))), len(words) + 1)
        for k in range(repeats):
            inside = order[k : len(order) - repeats + 1 + k]
            needed[inside] = np.minimum(needed[inside], span)
    alive = needed <= len(words)
    # More rounds only rule out more words; the automaton settles what they leave.
    for _ in range(50):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], alive, [False]])))
        starts, ends = edges[::2], edges[1::2]
        room = np.zeros(len(words), np.int64)
        room[alive] = np.repeat(ends - starts, ends - starts)
        still = alive & (needed <= room)
        if still.sum() == alive.sum():
            break
        alive = still
    else:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], alive, [False]])))
        starts, ends = edges[::2], edges[1::2]
    return zip(starts.tolist(), ends.tolist(), strict=True)


def collapse(text: bytes, least_words: int, repeats: int) -> tuple[list[dict[str, int]], bytes]:
    """The runs of a text, and its words joined by spaces without the repeats in these runs."""
    words = text.split()
    names = {word: number for number, word in enumerate(dict.fromkeys(words))}
    if len(words) < least_words or len(words) - len(names) < least_words - least_words // repeats:
        return [], b" ".join(words)
    codes = np.fromiter(map(names.__getitem__, words), np.int64, len(words))
    found = []
    for start, end in stretches(codes, least_words, repeats):
        found += [(start + at, length, period) for at, length, period in runs_of(codes[start:end].tolist(), least_words, repeats)]
    gone = np.zeros(len(words), bool)
    for start, length, period in found:
        gone[start + period : start + length] = True
    kept = [word for word, cut in zip(words, gone.tolist(), strict=True) if not cut] if found else words
    return [{"start": a, "length": n, "period": p} for a, n, p in found], b" ".join(kept)


def collapse_runs(docs: DataFrame, text: str = "text", least_words: int = 6, repeats: int = 4) -> DataFrame:
    """``docs`` with ``runs`` of repeated words and ``collapsed``, the text without the repeats.

    Words are separated by ASCII white space. A run has ``least_words`` words and ``repeats``
    (2 or more) periods at least. ``runs`` holds ``start`` (word number from 0), ``length`` and
    ``period`` of each, ordered by start, then period. In ``collapsed``, each run keeps only its
    first period, unless another run drops it, and words are joined by one space. Null, empty
    and blank texts have no runs and an empty ``collapsed``. Rows and other columns stay as they
    are; columns that are called ``runs`` or ``collapsed`` already are replaced. Every text is
    handled whole within one task.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("runs", "collapsed")]
    schema = T.StructType([*kept, T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])
    at = docs.columns.index(text)
    places = [i for i, c in enumerate(docs.columns) if c not in ("runs", "collapsed")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for row in range(0, len(whole), _ROWS):
                batch = whole.slice(row, _ROWS)
                texts = batch.column(at).cast(pa.binary())
                done = [collapse(value.as_py() or b"", least_words, repeats) for value in texts]
                new = [pa.array([r for r, _ in done], _ARROW_RUNS), pa.array([t for _, t in done], pa.binary()).cast(pa.string())]
                columns = [batch.column(i) for i in places] + new
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema.fields])

    return docs.mapInArrow(find, schema)


def digest_runs(collapsed: DataFrame) -> DataFrame:
    """One row per document of ``collapse_runs``: its number of runs, its strongest run and checksums.

    The strongest run has the greatest ``length / period``; of equals the first by start, then
    period. ``exponent_milli`` is a thousand times that ratio, rounded down. A document without
    runs has nulls there. ``runs_sha256`` covers a line ``start,length,period`` for every run,
    ``collapsed_sha256`` the collapsed text.
    """
    # Ratios of whole numbers below 2**26 are equal as doubles only if they are equal.
    ranked = F.transform(
        "runs", lambda r: F.struct((r["length"] / r["period"]).alias("ratio"), -r["start"], -r["period"], r.alias("run"))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = collapsed.withColumn("_best", F.array_max(ranked)["run"])
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"_best.{c}").alias(c) for c in ("start", "length", "period")),
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
