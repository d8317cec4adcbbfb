"""Group the spellings of a word: find all pairs of words one edit apart, and each word's main form.

One inserted, deleted or replaced letter changes the vector of letter counts by a squared
distance of at most two. The distances of a block of words to another come from one matrix
product, ``|a|^2 + |b|^2 - 2ab``. Only pairs within two are compared letter by letter.

Comparing every block with every other would grow with the square of the vocabulary. One edit
touches at most two letters. With the letters dealt into four sets, the counts of two sets
stay the same. So a word goes to one cell for each two sets, named by its counts there, and
blocks are formed within a cell, between words of equal or adjacent length. A cell of many
words is dealt over several tasks, each of which compares two of its parts.
"""

from __future__ import annotations

import itertools
import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import stage_table

COLUMNS, SETS = 96, 4
"""Each letter has a column of its own for its count, and each column belongs to one of four sets."""
PART_WORDS = 4096
"""A task compares at most about this many words of a cell with as many others."""
BLOCK = 256
"""Words that one matrix product compares with those that follow them."""
_UNCHANGED = list(itertools.combinations(range(SETS), SETS - 2))
_WEIGHTS = np.random.RandomState(7).randint(1, 1 << 62, (2, COLUMNS)).astype(np.uint64)
_FIRST_CELL = np.array([min([i for i, kept in enumerate(_UNCHANGED) if all(same >> s & 1 for s in kept)], default=-1) for same in range(1 << SETS)])
"""By which of the sets two words agree in (a bit each), the first cell in which they meet."""
_LETTERS = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
_DISTINCT = 200_000
"""Distinct words that a task counts before it hands them on."""

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` over all texts: runs of the letters A-Z, a-z and U+00C0 to U+00FF, A-Z as a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                for value in batch.column(0).cast(pa.binary()):
                    found.update(_LETTERS.findall((value.as_py() or b"").lower()))
            if found and (batch is None or len(found) > _DISTINCT):
                words = pa.array(found.keys(), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], names=["word", "n"])
                found = Counter()

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class _Letters:
    """The code points of some words in a row, and the letter counts of each word."""

    def __init__(self, words: pa.Array | pa.ChunkedArray) -> None:
        texts = words.to_pylist()
        self.codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        self.size = np.fromiter(map(len, texts), np.int64, len(texts))
        self.first = np.cumsum(self.size) - self.size
        column = np.where(self.codes < 128, self.codes, self.codes - 69) % COLUMNS
        places = np.repeat(np.arange(len(texts)) * COLUMNS, self.size) + column
        self.counts = np.bincount(places, minlength=len(texts) * COLUMNS).reshape(len(texts), COLUMNS)
        # Equal counts in a set of letters have equal sums; others hardly ever have.
        weights = np.where(np.arange(SETS)[:, None] == np.arange(COLUMNS) % SETS, _WEIGHTS[0], np.uint64(0))
        self.sums = np.stack([np.add.reduceat(np.append(w[column], np.uint64(0)), self.first) for w in weights], axis=1) if len(texts) else np.zeros((0, SETS), np.uint64)

    def _spread(self, rows: np.ndarray, width: int) -> np.ndarray:
        return self.codes[self.first[rows, None] + np.arange(width)]

    def one_edit(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether words ``x`` and ``y`` are one edit apart; ``y`` has as many letters or one more."""
        near = np.zeros(len(x), bool)
        for width in np.unique(self.size[x]).tolist():
            pairs = np.flatnonzero(self.size[x] == width)
            step = max(1, (1 << 21) // (width + 1))
            for chunk in (pairs[at : at + step] for at in range(0, len(pairs), step)):
                a, b, longer = self._spread(x[chunk], width), self._spread(y[chunk], width), self.size[y[chunk]] > width
                near[chunk] = ~longer & ((a != b).sum(axis=1) == 1)
                chunk, a, b = chunk[longer], a[longer], b[longer]
                ahead = np.logical_and.accumulate(a == b, axis=1).sum(axis=1)
                end = self.codes[self.first[y[chunk], None] + np.arange(1, width + 1)]
                behind = np.logical_and.accumulate((a == end)[:, ::-1], axis=1).sum(axis=1)
                near[chunk] = ahead + behind >= width
        return near


def _cells(sums: np.ndarray) -> np.ndarray:
    """Per word the name of its cell for each two unchanged sets."""
    keys = [sum(sums[:, s] * _WEIGHTS[1, s] for s in sets) + np.uint64(i) for i, sets in enumerate(_UNCHANGED)]
    return np.stack(keys, axis=1).view(np.int64)


def _compare(rows: pa.Table, group: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pairs one edit apart within each ``group``; rows are ordered by group, then length.

    So the words that a word has yet to meet, of its length or one letter more, follow it
    directly. One matrix product compares a block of words with all that these may meet.
    """
    letters = _Letters(rows["word"])
    # Squares of single-precision counts are exact below 2**24.
    counts = letters.counts.astype(np.float32 if letters.size.max() < 2048 else np.float64)
    norms = (counts**2).sum(axis=1)
    n, part, sets, mixed = (rows[c].to_numpy() for c in ("n", "part", "sets", "mixed"))
    order = (group << 32) + letters.size
    stop = np.searchsorted(order, order + 1, "right")
    for at in range(0, len(order), BLOCK):
        block = slice(at, at + BLOCK)
        end = int(stop[block].max())
        far = norms[block, None] + norms[at:end] - 2 * (counts[block] @ counts[at:end].T)
        # Words with equal counts are no edit apart, as every letter has its own column.
        x, y = np.divmod(np.flatnonzero((far <= 2) & (far > 0)), end - at)
        x, y = x + at, y + at
        meet = (y > x) & (y < stop[x]) & (~mixed[x] | (part[x] != part[y]))
        x, y = x[meet], y[meet]
        # A pair meets in several cells if one set holds both changed letters; the first one counts.
        once = _FIRST_CELL[(letters.sums[x] == letters.sums[y]) @ (1 << np.arange(SETS))] == sets[x]
        x, y = x[once], y[once]
        near = letters.one_edit(x, y)
        x, y = x[near], y[near]
        if len(x):
            x, y = pa.array(np.concatenate([x, y])), pa.array(np.concatenate([y, x]))
            found = [rows["word"].take(x), rows["word"].take(y), rows["n"].take(y)]
            yield pa.RecordBatch.from_arrays([c.combine_chunks() for c in found], names=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two distinct ``words`` (``word, n``) one edit apart, both ways round."""

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PART_WORDS):
                rows = batch.slice(at, PART_WORDS)
                letters = _Letters(rows["word"])
                cells = pa.array(_cells(letters.sums).ravel())
                repeated = rows.take(pa.array(np.repeat(np.arange(len(rows)), len(_UNCHANGED))))
                sizes = np.repeat(letters.size, len(_UNCHANGED))
                sets = np.tile(np.arange(len(_UNCHANGED)), len(rows))
                columns = [cells, pa.array(sets, pa.int32()), pa.array(sizes, pa.int32()), repeated["word"], repeated["n"]]
                yield pa.RecordBatch.from_arrays(columns, names=["cell", "sets", "size", "word", "n"])

    dealt = words.select("word", "n").mapInArrow(to_cells, "cell long, sets int, size int, word string, n long")
    dealt = stage_table(dealt, "word-cells")
    many = F.ceil(F.col("words") / PART_WORDS).cast("int")
    large = stage_table(dealt.groupBy("cell").agg(F.count(F.lit(1)).alias("words")).where(F.col("words") > PART_WORDS).select("cell", many.alias("parts")), "large-word-cells")
    parts = F.coalesce("parts", F.lit(1))
    placed = dealt.join(large, "cell", "left").withColumn("parts", parts)
    placed = placed.withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    # Two parts meet in one task; a part also meets itself.
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.select(
        "cell", "sets", "size", "word", "n", "part",
        F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), (F.col("part") != F.col("other")).alias("mixed"),
    )
    group = ["cell", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in itertools.chain(batches, [None]):
            held += [batch] if batch is not None else []
            if not held or (batch is not None and sum(map(len, held)) < PART_WORDS):
                continue
            rows = pa.Table.from_batches(held)
            keys = np.stack([rows[c].to_numpy() for c in group], axis=1)
            numbers = np.cumsum(np.concatenate([[False], (keys[1:] != keys[:-1]).any(axis=1)]))
            # More words of the last group may follow.
            whole = len(rows) if batch is None else int(np.searchsorted(numbers, numbers[-1]))
            if whole:
                yield from _compare(rows.slice(0, whole), numbers[:whole])
            held = rows.slice(whole).to_batches()

    ordered = placed.repartition(*group).sortWithinPartitions(*group, "size")
    return ordered.mapInArrow(compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every word of ``forms`` (``word, form``): the end of its chain of forms.

    A form is many times as frequent as its word, so chains are short and never close. Each
    round doubles the part of the chain that a word knows.
    """
    ahead = stage_table(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        step = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = ahead.join(step, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        ahead = stage_table(moved, "word-roots")
        if ahead.where("moved").isEmpty():
            return ahead.select("word", "root")
        ahead = ahead.drop("moved")


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of the texts with its main form: ``word, form, root, n, n_near, form_n``.

    Words have ``least_letters`` letters and ``n``, their number of occurrences, is
    ``least_count`` or more. ``n_near`` counts the words that differ by one inserted, deleted or
    replaced letter. The most frequent of them (ties: the first in code-point order) is the
    word's ``form`` if it is ``ratio`` (2 or more) times as frequent; otherwise ``form`` and
    ``form_n`` are null. ``root`` follows the forms to the last one and is the word itself if it
    has none. Null and empty texts hold no words; an empty table gives no rows.
    """
    counted = count_words(docs, text).where((F.char_length("word") >= least_letters) & (F.col("n") >= least_count))
    words = stage_table(counted, "words")
    ranked = F.struct((-F.col("near_n")).alias("rank"), "near")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(ranked).alias("best"))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    known = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n"),
    )
    known = stage_table(known, "word-forms")
    rooted = known.join(_roots(known.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
