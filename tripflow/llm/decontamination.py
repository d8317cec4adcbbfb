"""Find test items that leaked into training documents.

The items form a BM25 inverted index, scaled so that an item scores 1 against itself.
Every passage of every document is a query against it. Terms that occur in many items
cannot reach the threshold by themselves, so a passage is looked at only where it holds
others (the pivot of WAND), and only those blocks of items are scored whose summed term
maxima reach the threshold. Whatever scores above it is then checked for the words of the
item's question and answer.

Words are runs of letters and digits in lower case. Marks around or between them do not
count, so an item is also found where it was pasted right next to some.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text_arrays import runs, utf8, words

ITEMS_AT_ONCE = 20_000
"""A larger benchmark is searched in several indexes of this many items, one after the other."""
BLOCK = 2
"""Items per block: small blocks bound tightly, as few items share more than common words."""
LEAST_WORDS = 5


def plain(texts: pa.Array) -> pa.Array:
    """Texts in lower case, with one space for whatever stands between runs of letters and digits."""
    try:
        texts = pc.utf8_lower(texts)
    except pa.ArrowInvalid:
        repaired = [x if x is None else x.decode(errors="replace") for x in texts.cast(pa.binary()).to_pylist()]
        texts = pc.utf8_lower(pa.array(repaired, pa.string()))
    return pc.replace_substring_regex(texts, r"[^\pL\pM\pN]+", " ")


def _plain(text: str) -> list[str]:
    return plain(pa.array([text], pa.string()))[0].as_py().split()


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Split an item at its last inner sentence or line end; a single sentence is all question."""
    text = text.strip()
    cut = max((m.end() for m in re.finditer(r"[.?!]\s|\n", text)), default=0)
    head, tail = _plain(text[:cut]), _plain(text[cut:])
    return (head, tail) if head else (tail, [])


def covered(part: list[str], passage: list[str], size: int = 5) -> float:
    """The share of the part's word runs of ``size`` (or of its own length) in the passage."""
    size = min(size, len(part))
    if not size:
        return 1.0
    there = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)}
    runs_ = [tuple(part[i : i + size]) for i in range(len(part) - size + 1)]
    return sum(r in there for r in runs_) / len(runs_)


class ItemIndex:
    """Inverted index of benchmark items with the largest impact per block of items."""

    def __init__(self, items: list[tuple[int, str]], threshold: float, k1: float = 1.2, b: float = 0.75) -> None:
        self.threshold = threshold
        items = [(i, text) for i, text in items if len(_plain(text)) >= LEAST_WORDS]
        self.ids = [i for i, _ in items]
        self.parts = [question_and_answer(text) for _, text in items]
        found = words(*utf8(plain(pa.array([text for _, text in items], pa.string()))))
        n = found.counts()
        self.longest = int(n.max(initial=0))
        self.terms, term = np.unique(found.code, return_inverse=True)
        pair, tf = np.unique(np.repeat(np.arange(len(items)), n) * max(1, len(self.terms)) + term, return_counts=True)
        item, term = np.divmod(pair, max(1, len(self.terms)))
        df = np.bincount(term, minlength=len(self.terms))
        idf = np.log1p((len(items) - df + 0.5) / (df + 0.5))
        impact = idf[term] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * n[item] / max(1.0, n.mean() if len(n) else 1.0)))
        impact /= np.bincount(item, impact, len(items))[item]

        order = np.lexsort((item, term))
        self.item, self.impact = item[order], impact[order]
        self.first = np.concatenate([[0], np.cumsum(df)])
        # Common terms are optional as long as no item gets near the threshold by them alone.
        self.optional, reach = np.zeros(len(self.terms), bool), np.zeros(len(items))
        for t in np.argsort(-df, kind="stable"):
            own = slice(self.first[t], self.first[t + 1])
            if df[t] < 2 or (reach[self.item[own]] + self.impact[own] >= threshold / 2).any():
                break
            reach[self.item[own]] += self.impact[own]
            self.optional[t] = True
        blocks = -(-len(items) // BLOCK)
        self.rest = np.array([reach[i * BLOCK : (i + 1) * BLOCK].max() for i in range(blocks)])
        key, at = np.unique(np.repeat(np.arange(len(self.terms)), df) * max(1, blocks) + self.item // BLOCK, return_index=True)
        self.block_max = np.maximum.reduceat(self.impact, at) if len(at) else np.zeros(0)
        self.block_term, self.block = np.divmod(key, max(1, blocks))
        self.block_first = np.searchsorted(self.block_term, np.arange(len(self.terms) + 1))
        self.known = np.zeros(1 << 16, bool)
        self.known[self.terms[~self.optional] & np.uint64(0xFFFF)] = True

    def lookup(self, codes: np.ndarray) -> np.ndarray:
        """The term number of each word, -1 for words that no item has."""
        at = np.minimum(np.searchsorted(self.terms, codes), len(self.terms) - 1)
        return np.where(self.terms[at] == codes, at, -1)

    def candidates(self, codes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """``text, from word, to word, item, score`` of all passages that reach the threshold.

        Passages are twice as long as the longest item and overlap by half, so each copy of
        an item lies in one whole.
        """
        position = np.flatnonzero(self.known[codes & np.uint64(0xFFFF)])
        term = self.lookup(codes[position])
        keep = term >= 0
        keep[keep] = ~self.optional[term[keep]]
        position, term = position[keep], term[keep]
        text = np.searchsorted(first, position, "right") - 1
        half = (position - first[text]) // self.longest
        stride = int(np.diff(first).max(initial=0)) // self.longest + 2
        passage = np.concatenate([text * stride + half + 1, text * stride + half])
        pair = np.unique(passage * len(self.terms) + np.tile(term, 2))
        passage, term = np.divmod(pair, len(self.terms))

        many = self.block_first[term + 1] - self.block_first[term]
        at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - self.block_first[term], many)
        key, place = np.unique(np.repeat(passage, many) * len(self.rest) + self.block[at], return_inverse=True)
        bound = np.bincount(place, self.block_max[at], len(key)) + self.rest[key % len(self.rest)]
        for passage, block in zip(*np.divmod(key[bound >= self.threshold], len(self.rest)), strict=True):
            text, half = divmod(int(passage), stride)
            start = first[text] + max(0, half - 1) * self.longest
            end = min(first[text + 1], first[text] + (half + 1) * self.longest)
            terms = np.unique(self.lookup(codes[start:end]))
            score = np.zeros(BLOCK)
            for t in terms[terms >= 0]:
                own = slice(self.first[t], self.first[t + 1])
                lo, hi = np.searchsorted(self.item[own], [block * BLOCK, (block + 1) * BLOCK])
                score[self.item[own][lo:hi] - block * BLOCK] += self.impact[own][lo:hi]
            for i in np.flatnonzero(score >= self.threshold):
                yield text, int(start), int(end), int(block * BLOCK + i), float(score[i])


def mark_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.75) -> DataFrame:
    """Add to each document the benchmark items that it contains.

    ``docs`` has ``text`` and any other columns, which stay; ``items`` has ``item_id`` and
    ``text``. The new column ``leaks`` (replacing one of that name) is an array of
    ``item_id, score``, by item. An item counts as leaked when a passage reaches
    ``threshold`` of the item's own BM25 score and holds ``overlap`` of the 5-word runs of
    both its question and its answer. Items of under ``LEAST_WORDS`` words or without an id
    are left out, as they cannot be told from chance. Null and empty texts have no leaks.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).dropna()
    docs = docs.drop("leaks").withColumn("text", F.col("text").cast("string"))
    docs = docs.withColumn("leaks", F.array().cast("array<struct<item_id: bigint, score: double>>"))
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).orderBy("item_id", "text")
        docs = _with_leaks(docs, ItemIndex([tuple(r) for r in rows.collect()], threshold), overlap)
    return docs


def _with_leaks(docs: DataFrame, index: ItemIndex, overlap: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for run in runs(batch, "text"):
                leaks = [{x["item_id"]: x["score"] for x in row} for row in run["leaks"].to_pylist()]
                data, offsets = utf8(plain(run["text"]))
                w = words(data, offsets)
                if len(index.ids) and len(w.code):
                    for text, start, end, item, score in index.candidates(w.code, w.first):
                        passage = data[w.start[start] : w.end[end - 1]].tobytes().decode().split()
                        if all(covered(part, passage) >= overlap for part in index.parts[item]):
                            leaks[text][index.ids[item]] = max(score, leaks[text].get(index.ids[item], 0.0))
                at = run.schema.get_field_index("leaks")
                rows = [[{"item_id": i, "score": s} for i, s in sorted(row.items())] for row in leaks]
                yield run.set_column(at, run.schema.field(at), pa.array(rows, run.schema.field(at).type))

    return docs.mapInArrow(found, docs.schema)
