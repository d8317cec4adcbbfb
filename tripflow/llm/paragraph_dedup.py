"""Find passages that documents share, and which documents they tie together.

A passage is any run of ``words`` words, so a paragraph is found even where it was pasted
into the middle of another. Each passage has a MinHash per band; as the window moves along
a text the minimum changes only now and then, so few rows stand for all passages. Passages
that collide there are compared: equal ones by a hash of their words. The others collide again
in bands of several MinHashes each, which sets passages apart that share no more than a phrase;
what is left is settled by the exact Jaccard similarity of the 5-word shingles. Documents that
share a passage form groups, and every document but the first of its group lists what it repeats.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.links import components
from tripflow.llm.lookup import maybe_in
from tripflow.llm.text_arrays import mix, runs, shingles, utf8, window_minima, words
from tripflow.session import stage_table

SHINGLE = 5
PLACES = 5
"""Passages tried around a shared minimum, evenly from the one it begins to the one it ends."""
CELL_ROWS = 10_000
"""Distinct passages at one minimum beyond this number are compared in several tasks."""
ROWS = 4
"""MinHashes per band in which passages at one minimum must agree to be compared."""
CUT_AT_ONCE = 2_000
SEARCHED_AT_ONCE = 2_000
PAIRS_AT_ONCE = 2_000
TRIED_AT_ONCE = 100_000


def bands_for(recall: float, similarity: float, rows: int = 1) -> int:
    """How many bands of ``rows`` MinHashes find a pair of this similarity with the wanted probability."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)))


def _starts(length: int) -> list[int]:
    """First shingles of the tried passages, as steps back from the minimum."""
    return [round(i * (length - SHINGLE) / (PLACES - 1)) for i in range(PLACES)]


def passage_minima(texts: DataFrame, length: int, bands: int) -> DataFrame:
    """``band_key, doc_id, at, p0 ... p4``: the MinHash shingles and hashes of passages around each."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "text"):
                w = words(*utf8(run["text"]))
                codes, first = shingles(w, SHINGLE)
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * np.uint64(3))])
                width = length - SHINGLE + 1
                for band in range(bands):
                    order = mix(codes ^ np.uint64((band + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
                    at, _, _ = window_minima(order, first, width)
                    text = np.searchsorted(first, at, "right") - 1
                    columns = [pa.array(order[at].view(np.int64)), run["doc_id"].take(pa.array(text)), pa.array((at - first[text]).astype(np.int32))]
                    for back in _starts(length):
                        start = at - back
                        inside = (start >= first[text]) & (start + width <= first[text + 1])
                        start = np.where(inside, start, 0)
                        code = mix(total[np.minimum(start + width, len(codes))] - total[start])
                        columns.append(pa.array((code >> np.uint64(32)).astype(np.uint32).view(np.int32), mask=~inside))
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["band_key", "doc_id", "at", *(f"p{i}" for i in range(PLACES))]
    return texts.mapInArrow(found, "band_key long, doc_id long, at int, " + ", ".join(f"p{i} int" for i in range(PLACES)))


def surroundings(texts: DataFrame, cells: DataFrame, length: int) -> DataFrame:
    """``cells`` (``band_key, cell, doc_id, at``) with the ``words`` of all passages around shingle ``at``.

    ``local`` is the place of the shingle within ``words``. The words go straight to the task
    that compares them and are never stored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "text"):
                data, offsets = utf8(run["text"])
                w, found = words(data, offsets), run["places"].flatten()
                doc = np.repeat(np.arange(len(run)), run["places"].value_lengths().to_numpy())
                at, many = found.field("at").to_numpy(), w.counts()[doc]
                low, high = np.maximum(0, at - length + SHINGLE), np.minimum(many, at + length)
                inside = np.flatnonzero(at + SHINGLE <= many)
                for begin in range(0, len(inside), CUT_AT_ONCE):
                    part = inside[begin : begin + CUT_AT_ONCE]
                    first, rows = w.first[doc[part]], found.take(pa.array(part))
                    start, end = w.start[first + low[part]], w.end[first + high[part] - 1]
                    texts = [data[a:b].tobytes() for a, b in zip(start, end, strict=True)]
                    columns = [
                        run["doc_id"].take(pa.array(doc[part])), *(rows.field(name) for name in ("band_key", "cell", "at")),
                        pa.array(texts, pa.string()), pa.array((at - low)[part].astype(np.int32)),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "band_key", "cell", "at", "words", "local"])

    places = cells.groupBy("doc_id").agg(F.collect_list(F.struct("band_key", "cell", "at")).alias("places"))
    places = stage_table(places, "passage-places")
    chosen = texts.where(maybe_in(places, "doc_id")).dropDuplicates(["doc_id"]).join(places, "doc_id")
    return chosen.select("doc_id", "text", "places").mapInArrow(cut, "doc_id long, band_key long, cell long, at int, words string, local int")


class Surroundings:
    """Shingles around some shared minima, to compare the passages there.

    A passage is named by its row and its place, one of ``PLACES`` around the minimum.
    """

    def __init__(self, texts: pa.Array, local: np.ndarray, length: int, percent: int) -> None:
        self.percent, self.width = percent, length - SHINGLE + 1
        self.offsets = [self.width - 1 - back for back in _starts(length)]
        self.codes = np.zeros((len(texts), 2 * self.width - 1), np.uint64)
        n = np.zeros(len(texts), np.int64)
        row = 0
        for run in runs(pa.RecordBatch.from_arrays([texts], names=["words"]), "words"):
            codes, first = shingles(words(*utf8(run["words"])), SHINGLE)
            rows = np.arange(row, row + len(run))
            n[rows] = np.diff(first)
            column = np.arange(len(codes)) - np.repeat(first[:-1] + local[rows], n[rows]) + self.width - 1
            self.codes[np.repeat(rows, n[rows]), column] = codes
            row += len(run)
        self.inside = np.stack([(local >= back) & (local - back + self.width <= n) for back in _starts(length)], 1)

    def bands(self, many: int) -> np.ndarray:
        """For each of ``many`` bands, place and row a key, equal where ``ROWS`` MinHashes of the passages are."""
        short = (self.codes >> np.uint64(32)).astype(np.uint32)
        keys = np.zeros((many, PLACES, len(short)), np.uint64)
        for number in range(many * ROWS):
            hashed = short * np.uint32((2 * number + 1) * 0x9E3779B1 & 0xFFFFFFFF)
            for place, offset in enumerate(self.offsets):
                key = keys[number // ROWS, place]
                key[:] = mix(key ^ hashed[:, offset : offset + self.width].min(axis=1).astype(np.uint64))
        return keys

    def compare(self, place: int, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether the passages of rows ``x`` and ``y`` at a place are similar, and their Jaccard distance."""
        window = self.codes[:, self.offsets[place] : self.offsets[place] + self.width]
        alike, distance = np.zeros(len(x), bool), np.zeros(len(x))
        for at in range(0, len(x), PAIRS_AT_ONCE):
            part = slice(at, at + PAIRS_AT_ONCE)
            sets = [np.sort(window[rows[part]], axis=1) for rows in (x, y)]
            sizes = [1 + (s[:, 1:] != s[:, :-1]).sum(axis=1) for s in sets]
            both = np.sort(np.concatenate(sets, axis=1), axis=1)
            union = 1 + (both[:, 1:] != both[:, :-1]).sum(axis=1)
            shared = sizes[0] + sizes[1] - union
            alike[part] = 100 * shared >= self.percent * union
            distance[part] = 1 - shared / union
        return alike, distance


def near_pairs(around: Surroundings, place: int, group: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows with a similar passage at a place, the later row of each link first.

    ``keys`` holds a row of keys per band. Rows of one ``group`` that agree in a band collide.
    Of all similar rows that collide, enough are linked to tie the same rows together as all
    links would, and to link each row with an earlier one if there is any that it is like.

    All that collide are compared with the first. Those unlike it are compared with those like
    it, and then go on among themselves.
    """
    inside, size = np.flatnonzero(around.inside[:, place]), len(around.codes)
    rows, buckets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for band, key in enumerate(keys):
        order = inside[np.lexsort((inside, key[inside], group[inside]))]
        new = (key[order[1:]] != key[order[:-1]]) | (group[order[1:]] != group[order[:-1]])
        rows.append(order)
        buckets.append(band * size + np.concatenate([[0], np.cumsum(new)])[: len(order)])
    row, bucket = np.concatenate(rows), np.concatenate(buckets)
    found = [np.zeros(0, np.int64)]
    while len(row):
        first = np.concatenate([[True], bucket[1:] != bucket[:-1]])
        leader = row[np.maximum.accumulate(np.where(first, np.arange(len(row)), 0))]
        row, bucket, leader = row[~first], bucket[~first], leader[~first]
        pairs, back = np.unique(row * size + leader, return_inverse=True)
        alike, distance = around.compare(place, *np.divmod(pairs, size))
        found.append(pairs[alike])
        like, distance = alike[back], distance[back]
        found += links_between(around, place, (row[~like], bucket[~like], distance[~like]), (row[like], bucket[like], distance[like]))
        row, bucket = row[~like], bucket[~like]
    return np.divmod(np.unique(np.concatenate(found)), size)


def links_between(around: Surroundings, place: int, unlike: tuple[np.ndarray, ...], like: tuple[np.ndarray, ...]) -> list[np.ndarray]:
    """Links of rows that are unlike the first of their bucket with rows that are like it.

    Both are given as row, bucket and distance from the first, sorted by bucket and row. Each of
    the unlike rows tries the others in order until one is like it. The Jaccard distance obeys
    the triangle inequality, so two rows cannot be alike if their distances from the first
    differ by more than those of similar rows may.
    """
    size, most = len(around.codes), 1 - around.percent / 100 + 1e-9
    row, bucket, distance = unlike
    other, _, reach = like
    at, end = (np.searchsorted(like[1], bucket, side) for side in ("left", "right"))
    found, width = [], 4
    stay = (at < end) & (distance <= 2 * most)
    while stay.any():
        row, distance, at, end = row[stay], distance[stay], at[stay], end[stay]
        many = np.minimum(end - at, max(1, min(width, TRIED_AT_ONCE // len(row))))
        who = np.repeat(np.arange(len(row)), many)
        tried = at[who] + np.arange(len(who)) - np.repeat(np.cumsum(many) - many, many)
        possible = distance[who] - reach[tried] <= most
        who, tried = who[possible], tried[possible]
        x, y = row[who], other[tried]
        pairs, back = np.unique(np.maximum(x, y) * size + np.minimum(x, y), return_inverse=True)
        alike, _ = around.compare(place, *np.divmod(pairs, size))
        found.append(pairs[alike])
        at, width = at + many, 2 * width
        stay = at < end
        stay[who[alike[back]]] = False
    return found


def near_passages(places: DataFrame, length: int, percent: int, recall: float) -> DataFrame:
    """``doc_id, other, start, end``: passages that are similar to one of a document with a smaller id.

    ``places`` is sorted by ``band_key, cell, doc_id``.
    """
    many = bands_for(recall, percent / 100, ROWS)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            held += [batch] if batch is not None else []
            if not held or (batch is not None and sum(map(len, held)) < CELL_ROWS):
                continue
            rows = pa.concat_batches(held)
            key, cell = rows["band_key"].to_numpy(), rows["cell"].to_numpy()
            new = np.concatenate([[True], (key[1:] != key[:-1]) | (cell[1:] != cell[:-1])])
            end = len(rows) if batch is None else int(np.flatnonzero(new)[-1])
            held = [rows.slice(end)] if end < len(rows) else []
            edges, at = np.append(np.flatnonzero(new[:end]), end), 0
            while at < end:
                upto = int(edges[np.searchsorted(edges, min(at + SEARCHED_AT_ONCE, end))])
                yield from search(rows.slice(at, upto - at), np.cumsum(new[at:upto]))
                at = upto

    def search(rows: pa.RecordBatch, group: np.ndarray) -> Iterator[pa.RecordBatch]:
        doc, at = rows["doc_id"].to_numpy(), rows["at"].to_numpy()
        around = Surroundings(rows["words"], rows["local"].to_numpy(), length, percent)
        keys = around.bands(many)
        for place, back in enumerate(_starts(length)):
            i, other = near_pairs(around, place, group, keys[:, place])
            i, other = i[doc[i] != doc[other]], other[doc[i] != doc[other]]
            start = (at[i] - back).astype(np.int32)
            columns = [doc[i], doc[other], start, start + np.int32(length)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "other", "start", "end"])

    return places.mapInArrow(found, "doc_id long, other long, start int, end int")


def distinct_passages(met: DataFrame) -> DataFrame:
    """The first of all places with the same passages, where others meet it, in cells of bounded size."""
    first = met.groupBy("band_key", *(f"p{i}" for i in range(PLACES))).agg(F.min(F.struct("doc_id", "at")).alias("first"))
    first = stage_table(first.select("band_key", "first.*"), "distinct-passages")
    keys = first.groupBy("band_key").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    keys = keys.where("low < high").select("band_key", F.ceil(F.col("n") / CELL_ROWS).alias("blocks"))
    cells = first.join(keys, "band_key").withColumn("block", F.pmod(F.xxhash64("doc_id", "at"), F.col("blocks")))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    # Two blocks meet in one cell.
    cell = F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")
    return cells.select("band_key", "doc_id", "at", cell.alias("cell"))


def merged_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ``spans`` of each row that overlap or touch, and put them in order."""
    for batch in batches:
        spans = batch["spans"].flatten()
        # With the row in the upper half, one sort and one running maximum serve all rows.
        row = np.repeat(np.arange(len(batch)), batch["spans"].value_lengths().to_numpy()) << 32
        start, end = (row + spans.field(x).to_numpy() for x in ("start", "end"))
        order = np.argsort(start)
        start, reach = start[order], np.maximum.accumulate(end[order])
        new = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]])[: len(start)])
        last = np.append(new[1:], len(start))[: len(new)] - 1
        first = np.searchsorted(start[new] >> 32, np.arange(len(batch) + 1))
        ranges = [pa.array((x & 0xFFFFFFFF).astype(np.int32)) for x in (start[new], reach[last])]
        lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.StructArray.from_arrays(ranges, names=["start", "end"]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["component_id"], lists], names=["doc_id", "component_id", "repeated"])


def shared_passages(docs: DataFrame, length: int = 50, percent: int = 75, recall: float = 0.98) -> DataFrame:
    """Documents that share a passage of ``length`` words with another one.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Passages count as shared
    when they are equal or their 5-word shingles are ``percent`` alike. Equal ones are always
    found if a quarter more words around them are equal too; others, if as much around them
    is alike too, with a chance of about ``recall``. Rows with one ``doc_id`` are one
    document, rows without an id take no part, and null, empty or shorter texts share nothing.

    Returns a row per document that shares something: ``doc_id``, ``component_id`` (the
    smallest id of its group) and ``repeated``: the word ranges (``start, end``) that it
    repeats from a document with a smaller id, merged and in order.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.dropna()
    minima = passage_minima(texts, length, bands_for(recall, percent / 100))
    at_key = Window.partitionBy("band_key")
    places = [f"p{i}" for i in range(PLACES)]
    one, steps = F.min(F.struct("doc_id", "at", *places)).over(at_key), _starts(length)
    met = minima.select("*", one.alias("one"), F.max("doc_id").over(at_key).alias("last"))
    equal = reduce(lambda a, b: a | b, [F.coalesce(F.col(p) == F.col(f"one.{p}"), F.lit(False)) for p in places])
    met = met.where("one.doc_id < last").withColumn("equal", equal)
    met = stage_table(met.withColumn("mixed", ~F.min("equal").over(at_key)).drop("last"), "shared-minima")

    def span(back: int) -> Column:
        return F.struct((F.col("at") - back).alias("start"), (F.col("at") - back + length).alias("end"))

    # Where all passages at a minimum equal the first one, that is their partner. Elsewhere
    # each looks for its own among those with the same words.
    spans = [F.when(F.col(p) == F.col(f"one.{p}"), span(back)) for p, back in zip(places, steps, strict=True)]
    uniform = met.where("NOT mixed").select("doc_id", F.col("one.doc_id").alias("other"), F.explode(F.array_compact(F.array(*spans))).alias("span"))
    tried = F.array(*(F.struct(F.lit(i).alias("place"), F.col(p).alias("code"), span(back).alias("span")) for i, (p, back) in enumerate(zip(places, steps, strict=True))))
    single = met.where("mixed").select("band_key", "doc_id", F.inline(tried)).where("code IS NOT NULL")
    alike = Window.partitionBy("band_key", "place", "code")
    single = single.select("doc_id", F.min("doc_id").over(alike).alias("other"), "span")
    exact = uniform.unionByName(single).where("doc_id != other")
    exact = exact.groupBy("doc_id", "other").agg(F.collect_set("span").alias("spans"))
    exact = stage_table(exact, "equal-passages")

    cells = surroundings(texts, distinct_passages(met), length)
    cells = cells.repartition("band_key", "cell").sortWithinPartitions("band_key", "cell", "doc_id", "at")
    near = near_passages(cells, length, percent, recall).groupBy("doc_id", "other")
    near = near.agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    pairs = exact.unionByName(near)
    pairs = stage_table(pairs, "shared-passages")

    groups = components(pairs.select(F.xxhash64("doc_id").alias("a"), F.xxhash64("other").alias("b")))
    members = pairs.select("doc_id").union(pairs.select("other")).distinct()
    members = members.withColumn("node", F.xxhash64("doc_id")).join(groups, "node")
    first = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))

    spans = pairs.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    none = F.array().cast("array<struct<start: int, end: int>>")
    result = members.join(first, "component").join(spans, "doc_id", "left")
    result = result.select("doc_id", "component_id", F.coalesce("spans", none).alias("spans"))
    return result.mapInArrow(merged_spans, "doc_id long, component_id long, repeated array<struct<start: int, end: int>>")
