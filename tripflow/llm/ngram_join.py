"""Find all pairs of documents whose word-shingle sets are similar, and their groups.

Shingles are ordered from rare to common. Similar sets share some of their rarest
shingles, so documents meet only at those. Among the documents that meet, each is a point:
those of its rare shingles that others have too are hashed into ``GROUPS`` groups and counted.
Two sets share at most the sum of the smaller count of each group, and an R-tree over the points
bounds that sum for whole boxes of documents at once. Pairs that stay within reach are checked on
the texts.

Documents already known to belong together are not compared again, so a large group of
copies costs one check per copy and not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.links import components, similar
from tripflow.llm.lookup import maybe_in
from tripflow.llm.text_arrays import mix, runs, shingle_sets
from tripflow.session import stage_table

GROUPS = 128
TALLY_SIZE = 1 << 18
SHARED = 3
"""Similar sets that differ share this many of their leading shingles at least."""
REMEMBERED = 200_000
BOX = 16
CELL_ROWS = 20_000
"""Documents at one shingle beyond this number are compared in several tasks."""


def unread(n: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles of a set of ``n`` are not among its leading ones."""
    return np.maximum(0, -(-percent * n // 100) - SHARED)


def needed(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """How many leading shingles similar sets of ``n`` and ``m`` share at least.

    Leading shingles are the first of one order over all shingles. So whatever two sets share
    besides lies behind the leading shingles of the set whose leading part ends first.
    """
    overlap = -(-percent * (n + m) // (100 + percent))
    return overlap - np.maximum(unread(n, percent), unread(m, percent))


def set_code(shingles: np.ndarray) -> int:
    """A hash of a whole shingle set."""
    return int(mix(np.array([shingles.sum() + np.uint64(len(shingles))]))[0].view(np.int64))


def shingle_profiles(docs: DataFrame) -> DataFrame:
    """Per row ``n`` (shingles) and ``code`` (a hash of the set); and per task a tally.

    The tally counts shingles by hash modulo ``TALLY_SIZE``. It comes in a row of its own, the
    only kind with a ``tally``.
    """

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = np.zeros(TALLY_SIZE, np.int64)
        for batch in batches:
            for run in runs(batch, "text"):
                sets = shingle_sets(run["text"])
                every = np.concatenate(sets)
                tally += np.bincount((every % np.uint64(TALLY_SIZE)).astype(np.int64), minlength=TALLY_SIZE)
                columns = [
                    run["doc_id"], run["text_code"], pa.array([len(s) for s in sets]), pa.array(map(set_code, sets)),
                    pa.nulls(len(run), pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)
        if tally.any():
            columns = [*(pa.nulls(1, f.type) for f in list(schema)[:-1]), pa.array([tally.tobytes()])]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    schema = pa.schema([
        ("doc_id", pa.int64()), ("text_code", pa.int64()), ("n", pa.int64()), ("code", pa.int64()), ("tally", pa.binary()),
    ])
    return docs.mapInArrow(profiled, "doc_id long, text_code long, n long, code long, tally binary")


def summed_tally(profiles: DataFrame) -> np.ndarray:
    """Add up the tallies of all tasks in two steps, so no task holds more than one sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TALLY_SIZE, np.int64)
        for batch in batches:
            for value in batch["tally"]:
                total += np.frombuffer(value.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["tally"])

    partial = profiles.where("tally IS NOT NULL").select("tally").repartition(16).mapInArrow(add, "tally binary")
    return np.frombuffer(partial.coalesce(1).mapInArrow(add, "tally binary").first().tally, np.int64)


def leading_shingles(docs: DataFrame, tally: np.ndarray, percent: int) -> DataFrame:
    """``shingle, code, n``: the rarest shingles of each set, as many as similar sets must share some of.

    A set that a task meets again is passed over.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, seen = common.value, set()
        for batch in batches:
            for run in runs(batch, "text"):
                keys, codes, sizes = [np.zeros(0, np.uint64)], [], []
                for s in shingle_sets(run["text"]):
                    code = set_code(s)
                    if len(s) and code not in seen:
                        many = len(s) - int(unread(np.int64(len(s)), percent))
                        keys.append(s[np.lexsort((s, order[s % np.uint64(TALLY_SIZE)]))[:many]])
                        codes.append(np.full(many, code))
                        sizes.append(np.full(many, len(s)))
                        seen.add(code)
                if len(seen) > REMEMBERED:
                    seen.clear()
                none = np.zeros(0, np.int64)
                columns = [np.concatenate(keys).view(np.int64), np.concatenate([none, *codes]), np.concatenate([none, *sizes])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shingle", "code", "n"])

    common = docs.sparkSession.sparkContext.broadcast(tally)
    return docs.mapInArrow(found, "shingle long, code long, n long")


def group_of(shingle: Column) -> Column:
    """The coordinate of a point that counts this shingle."""
    return F.pmod(F.shiftrightunsigned(shingle, 40), F.lit(GROUPS)).cast("int")


def group_counts(groups: str) -> Column:
    """How often each of the ``GROUPS`` groups occurs in the lists of a column."""

    @F.pandas_udf("array<int>")
    def count(lists: pd.Series) -> pd.Series:
        return lists.map(lambda found: np.bincount(found, minlength=GROUPS))

    return count(groups)


def shared_points(shared: DataFrame, percent: int) -> DataFrame:
    """``code, n, typical, counts`` for every set that shares enough leading shingles to be similar to any other.

    ``counts`` is the point of the set, made of its leading shingles that others lead with too;
    ``typical`` is the part of its shingles that these make up.
    """
    found = shared.groupBy("code").agg(F.min("n").alias("n"), F.collect_list(group_of(F.col("shingle"))).alias("groups"))
    found = found.where(F.size("groups") >= F.least(F.lit(SHARED), F.ceil(F.col("n") * percent / 100)))
    return found.select("code", "n", (F.size("groups") / F.col("n")).alias("typical"), group_counts("groups").alias("counts"))


class CountTree:
    """An R-tree over points (cell, counts), packed in the order of cell and size."""

    def __init__(self, cell: np.ndarray, n: np.ndarray, counts: np.ndarray, label: np.ndarray) -> None:
        self.levels = [(cell, cell, n, n, counts, label, label)]
        while len(self.levels[-1][0]) > 1:
            low, high, least, most, top, first, last = self.levels[-1]
            at = np.arange(0, len(low), BOX)
            self.levels.append((
                low[at], np.maximum.reduceat(high, at), np.minimum.reduceat(least, at), np.maximum.reduceat(most, at),
                np.maximum.reduceat(top, at), np.minimum.reduceat(first, at), np.maximum.reduceat(last, at),
            ))

    def pairs(self, percent: int, at_once: int = 50_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs in one cell with different labels that may be similar, by their sizes and the count bound."""
        todo = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while todo:
            level, i, j = todo.pop()
            if len(i) > at_once:
                half = len(i) // 2
                todo += [(level, i[:half], j[:half]), (level, i[half:], j[half:])]
                continue
            low, high, least, most, top, first, last = self.levels[level]
            keep = (low[i] <= high[j]) & (low[j] <= high[i])
            keep &= ~((first[i] == last[i]) & (first[j] == last[j]) & (first[i] == first[j]))
            keep &= 100 * np.minimum(most[i], most[j]) >= percent * np.maximum(least[i], least[j])
            i, j = i[keep], j[keep]
            overlap = -(-percent * (least[i] + least[j]) // (100 + percent))
            reach = np.minimum(top[i], top[j]).sum(axis=1)
            keep = reach >= overlap - np.maximum(unread(most[i], percent), unread(most[j], percent))
            i, j = i[keep], j[keep]
            if level == 0:
                yield i[i < j], j[i < j]
            elif len(i):
                below = len(self.levels[level - 1][0])
                step = np.arange(BOX)
                a = np.repeat(i[:, None] * BOX + step, BOX, axis=1).ravel()
                b = np.tile(j[:, None] * BOX + step, BOX).ravel()
                keep = (a < below) & (b < below) & (a <= b)
                todo.append((level - 1, a[keep], b[keep]))


def reachable_pairs(points: DataFrame, percent: int) -> DataFrame:
    """``a, b``: codes of sets that meet at a shingle and pass the count bound.

    Similar sets meet at many shingles. They are written only where the groups before that of the
    shingle can be without a common one: whatever these seem to share is then no more than the
    bound exceeds the shingles that similar sets must share. That holds at the first common one.

    ``points`` is sorted by ``shingle, cell``. In a cell of two blocks (``mixed``) only the
    pairs between the blocks count, as each block has a cell of its own.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            held += [batch] if batch is not None else []
            if not held or (batch is not None and sum(map(len, held)) < CELL_ROWS):
                continue
            rows = pa.concat_batches(held)
            shingle, cell = rows["shingle"].to_numpy(), rows["cell"].to_numpy()
            new = np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (cell[1:] != cell[:-1])])
            end = len(rows) if batch is None else int(np.flatnonzero(new)[-1])
            held = [rows.slice(end)] if end < len(rows) else []
            if end:
                yield from search(rows.slice(0, end), np.cumsum(new)[:end])

    def search(rows: pa.RecordBatch, cell: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((rows["n"].to_numpy(), cell))
        rows = rows.take(pa.array(order))
        code, block, group = (rows[c].to_numpy() for c in ("code", "block", "group"))
        mixed = rows["mixed"].to_numpy(zero_copy_only=False)
        counts = rows["counts"].flatten().to_numpy().reshape(-1, GROUPS)
        n = rows["n"].to_numpy()
        tree = CountTree(cell[order], n, counts, rows["label"].to_numpy())
        for i, j in tree.pairs(percent):
            own = ~mixed[i] | (block[i] != block[j])
            i, j = i[own], j[own]
            reach = np.cumsum(np.minimum(counts[i], counts[j]), axis=1)
            before = np.where(group[i] > 0, reach[np.arange(len(i)), group[i] - 1], 0)
            first = before <= reach[:, -1] - needed(n[i], n[j], percent)
            i, j = i[first], j[first]
            columns = [np.minimum(code[i], code[j]), np.maximum(code[i], code[j])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b"])

    return points.mapInArrow(found, "a long, b long")


def meeting_points(shared: DataFrame, points: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``shared`` at shingles where different groups meet, dealt into cells of bounded size."""
    at_shingle = Window.partitionBy("shingle")
    labelled = shared.join(labels.withColumnRenamed("node", "code"), "code", "left").select(
        "shingle", "code", F.coalesce("component", "code").alias("label")
    )
    mixed = labelled.select(
        "*", F.min("label").over(at_shingle).alias("low"), F.max("label").over(at_shingle).alias("high"),
        F.ceil(F.count("*").over(at_shingle) / CELL_ROWS).alias("blocks"),
    ).where("low < high")
    block = F.pmod(F.xxhash64("code"), F.col("blocks")).alias("block")
    cells = mixed.select("shingle", "code", "label", "blocks", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    )
    cells = cells.select(
        "shingle", "code", "label", "block", (F.col("block") != F.col("other")).alias("mixed"),
        (F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")).alias("cell"),
    )
    cells = cells.withColumn("group", group_of(F.col("shingle"))).join(points.select("code", "n", "counts"), "code")
    return cells.repartition("shingle", "cell").sortWithinPartitions("shingle", "cell")


def set_sketch(shingles: np.ndarray) -> np.ndarray:
    """A bit per shingle, by its hash, in a power of two of bytes that is at least their number."""
    size = 1 << max(4, (len(shingles) - 1).bit_length())
    bits = np.zeros(8 * size, bool)
    bits[(shingles % np.uint64(8 * size)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little")


def most_shared(a: np.ndarray, b: np.ndarray, n: int, m: int) -> int:
    """An upper bound of what sets of ``n`` and ``m`` shingles share, by their sketches.

    Every bit that only one of them has stands for a shingle at least that the other lacks.
    """
    size = min(len(a), len(b))
    a, b = (np.bitwise_or.reduce(x.reshape(-1, size), axis=0) for x in (a, b))
    return min(n - int(np.bitwise_count(a & ~b).sum()), m - int(np.bitwise_count(b & ~a).sum()))


def sketched(text: str) -> Column:
    """The set sketch of a text column."""

    @F.pandas_udf("binary")
    def sketch(texts: pd.Series) -> pd.Series:
        found = []
        for at in range(0, len(texts), 64):
            found += [set_sketch(s).tobytes() for s in shingle_sets(pa.array(texts[at : at + 64], pa.string()))]
        return pd.Series(found, dtype=object)

    return sketch(text)


def within_reach(percent: int) -> Column:
    """Whether the sketches of ``a`` and ``b`` leave room for a similarity of ``percent``."""

    @F.pandas_udf("boolean")
    def check(sketch_a: pd.Series, sketch_b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        rows = zip(sketch_a, sketch_b, n_a, n_b, strict=True)
        found = [
            (100 + percent) * most_shared(np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8), n, m) >= percent * (n + m)
            for a, b, n, m in rows
        ]
        return pd.Series(found, dtype=bool)

    return check("sketch_a", "sketch_b", "n_a", "n_b")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("code")).union(pairs.select("b")).distinct()


def _with_ends(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with the other columns of ``sets`` for both of their codes."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("code").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in sets.columns if c != "code")), side)
    return pairs


def confirmed(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of set codes whose texts are similar indeed.

    Sketches, a fraction of the texts' size, rule out most others before any text is moved.
    """
    pairs = stage_table(pairs.select("a", "b"), "candidate-pairs")
    wanted = stage_table(_ends(pairs).join(sets, "code").select("code", "text_code", "n"), "wanted-texts")
    chosen = texts.where(maybe_in(wanted, "text_code")).join(wanted, "text_code")
    chosen = chosen.select("code", "n", "text").dropDuplicates(["code"]).withColumn("sketch", sketched("text"))
    chosen = stage_table(chosen, "candidate-texts")
    near = _with_ends(pairs, chosen.select("code", "n", "sketch")).where(within_reach(percent)).select("a", "b")
    near = stage_table(near, "near-pairs")
    left = chosen.select("code", "text").join(_ends(near), "code", "left_semi")
    return stage_table(_with_ends(near, left).where(similar("text_a", "text_b", percent)).select("a", "b"), "confirmed-pairs")


def similar_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents that are linked by similar word shingles, directly or through others.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Two documents are linked
    when their sets of 5-word shingles have a Jaccard similarity of ``percent`` or more; no
    such link is missed. A text of fewer words counts as one shingle. A null text, or one
    without words, has none and is linked with nothing. Repeated rows are copies.

    Returns a row per document: ``doc_id, n_shingles`` and ``component_id``, the smallest
    ``doc_id`` of its group.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("text_code", F.xxhash64("text"))
    profiles = stage_table(shingle_profiles(texts), "shingle-profiles")
    rows = profiles.where("tally IS NULL").drop("tally")
    sets = stage_table(rows.where("n > 0").dropDuplicates(["code"]), "shingle-sets")

    leading = leading_shingles(texts.select("text"), summed_tally(profiles), percent)
    at_shingle = Window.partitionBy("shingle")
    by_size = at_shingle.orderBy("n", "code")
    every = by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = leading.select(
        "*", F.min("code").over(every).alias("low"), F.max("code").over(every).alias("high"),
        F.lag("n").over(by_size).alias("smaller"), F.lead("n").over(by_size).alias("larger"),
    )
    # Sets can only be similar to those of about their size; if there are any, the next in size is one.
    sized = (100 * F.col("smaller") >= percent * F.col("n")) | (100 * F.col("n") >= percent * F.col("larger"))
    shared = shared.where(F.col("low") < F.col("high")).where(sized).select("shingle", "code", "n")
    shared = stage_table(shared.dropDuplicates(["shingle", "code"]), "shared-shingles")

    # The most typical set at a shingle, the one most of whose shingles are shared, leads the rest.
    points = stage_table(shared_points(shared, percent), "shared-points")
    shared = stage_table(shared.join(points.select("code", "typical"), "code"), "comparable-shingles")
    leader = F.max(F.struct("typical", "code")).over(at_shingle)
    led = shared.select("code", "n", leader.getField("code").alias("leader")).where("code != leader")
    copies = led.groupBy(F.col("code").alias("a"), F.col("leader").alias("b"))
    copies = copies.agg(F.count("*").alias("met"), F.min("n").alias("n")).where("8 * met >= n")
    links = confirmed(copies, sets, texts, percent)

    pairs = reachable_pairs(meeting_points(shared, points, components(links)), percent).distinct()
    links = links.unionByName(confirmed(pairs, sets, texts, percent))

    groups = components(links).withColumnRenamed("node", "code")
    grouped = rows.join(groups, "code", "left").withColumn("component", F.coalesce("component", "code"))
    first = grouped.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    single = grouped.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    joined = grouped.where("n > 0").join(first, "component")
    return joined.select("doc_id", F.col("n").alias("n_shingles"), "component_id").unionByName(single)
