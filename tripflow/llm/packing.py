"""Pack tokenized documents into as few fixed-size sequences as possible.

Documents of one length are interchangeable, so a packing is a table of bin patterns
(which lengths share a sequence) and how often each is used. That table is bounded by
the sequence size, whatever the corpus. A grouping genetic algorithm improves it on
several islands, each a Spark task: crossover injects whole well-filled bins of one
parent into the other, bins that then hold too many documents of a length are removed,
and the displaced documents are placed by best fit. The best packings migrate to the
next island between rounds. At the end every document takes a place of its length.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.text_arrays import runs
from tripflow.session import stage_table

Bins = dict[tuple[int, ...], int]
"""A packing: how many sequences hold exactly these document lengths, longest first."""

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_ENCODINGS: dict[int, Callable[[str], list[int]]] = {}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_bpe(definition: str) -> Callable[[str], list[int]]:
    """A fast encoder with the ids that the JSON file of a byte-level BPE tokenizer defines."""
    import tiktoken
    from tokenizers import Tokenizer

    key = zlib.crc32(definition.encode())
    if key not in _ENCODINGS:
        spec = json.loads(definition)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(shown)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {
            bytes(byte_of[c] for c in token): i
            for token, i in spec["model"]["vocab"].items()
            if token not in special
        }
        fast = tiktoken.Encoding(f"byte-bpe-{key}", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)

        def encode(text: str) -> list[int]:
            try:
                return fast.encode(text, allowed_special="all")
            except ValueError:
                # Its pattern search gives up on very long runs of white space.
                return Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids

        _ENCODINGS[key] = encode
    return _ENCODINGS[key]


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, keep_ids: bool = False
) -> DataFrame:
    """Tokenize every document and cut those longer than ``capacity``.

    ``task`` and ``place`` number the pieces of one length within a task, which gives
    each its own place later without a sort.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = byte_bpe(definition.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for run in runs(batch, "text"):
                rows = []
                for doc_id, text in zip(run["doc_id"].to_pylist(), run["text"].to_pylist(), strict=True):
                    ids = np.array([*encode(text or ""), end_id], "<u4")
                    first = len(ids) % capacity or capacity
                    cuts = [0, *range(first, len(ids) + 1, capacity)]
                    for piece, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        part = ids[start:end]
                        row = (doc_id, piece, start, end - start, zlib.crc32(part.tobytes()), task, seen[end - start])
                        rows.append((*row, part.astype(np.int32)) if keep_ids else row)
                        seen[end - start] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)],
                    schema=schema,
                )

    schema = pa.schema([
        ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
        ("ids_crc32", pa.int64()), ("task", pa.int32()), ("place", pa.int64()),
        *([("ids", pa.list_(pa.int32()))] if keep_ids else []),
    ])
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(pieces, columns + ", ids array<int>" * keep_ids)


def best_fit(bins: Bins, lengths: dict[int, int], capacity: int) -> Bins:
    """Place documents, longest first, each where the least room stays; open bins as needed."""
    by_room: dict[int, Bins] = {}
    for pattern, n in bins.items():
        by_room.setdefault(capacity - sum(pattern), {})[pattern] = n
    rooms = sorted(by_room)

    def put(pattern: tuple[int, ...], n: int) -> None:
        room = capacity - sum(pattern)
        if room not in by_room:
            by_room[room] = {}
            rooms.insert(bisect_left(rooms, room), room)
        by_room[room][pattern] = by_room[room].get(pattern, 0) + n

    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                pattern, n = by_room[room].popitem()
            else:
                room, pattern, n = capacity, (), left
            each = min(room // length, left)
            used = min(n, left // each)
            if n > used and pattern:
                by_room[room][pattern] = n - used
            if room in by_room and not by_room[room]:
                del by_room[room]
                rooms.remove(room)
            put(tuple(sorted(pattern + (length,) * each, reverse=True)), used)
            left -= used * each
    return {p: n for group in by_room.values() for p, n in group.items()}


def cost(bins: Bins) -> tuple[int, int]:
    """Fewer sequences are better; among equals, fuller ones that leave the room in one place."""
    return sum(bins.values()), -sum(n * sum(p) ** 2 for p, n in bins.items())


def cross(into: Bins, donor: Bins, lengths: dict[int, int], capacity: int, rng: np.random.Generator) -> Bins:
    """Inject well-filled bins of ``donor`` and keep what still fits of ``into``."""
    left, child = dict(lengths), {}

    def keep(pattern: tuple[int, ...], most: int) -> None:
        need = Counter(pattern)
        n = min(most, *(left.get(length, 0) // k for length, k in need.items()))
        if n > 0:
            child[pattern] = child.get(pattern, 0) + n
            for length, k in need.items():
                left[length] -= n * k

    full = [p for p in donor if sum(p) >= capacity - rng.integers(0, 1 + capacity // 64)]
    for pattern in full:
        if rng.random() < 0.5:
            keep(pattern, int(rng.integers(1, donor[pattern] + 1)))
    for pattern in sorted(into, key=sum, reverse=True):
        if sum(pattern) >= capacity - capacity // 64 or rng.random() < 0.7:
            keep(pattern, into[pattern])
    return best_fit(child, {length: n for length, n in left.items() if n}, capacity)


def evolve(
    elites: list[Bins], lengths: dict[int, int], capacity: int, generations: int, population: int, seed: int
) -> Bins:
    """One island's round: breed from ``elites`` and return the best packing found."""
    rng = np.random.default_rng(seed)
    group = [*elites, best_fit({}, lengths, capacity)]
    fewest = -(-sum(length * n for length, n in lengths.items()) // capacity)
    for _ in range(generations):
        group = sorted(group, key=cost)[:population]
        if cost(group[0])[0] <= fewest:
            break
        a, b = rng.integers(0, len(group), 2)
        group.append(cross(group[a], group[b], lengths, capacity, rng))
    return min(group, key=cost)


def plan_bins(
    docs: DataFrame, lengths: dict[int, int], capacity: int, islands: int = 4, rounds: int = 2,
    generations: int = 12, population: int = 6,
) -> Bins:
    """Run the islands as Spark tasks; after each round an island passes its best to the next."""
    spark = docs.sparkSession
    state = spark.range(islands).select(F.col("id").alias("island"), F.lit("[]").alias("bins"))

    def live(group: pd.DataFrame) -> pd.DataFrame:
        island = int(group["island"].iloc[0])
        elites = [{tuple(p): n for p, n in json.loads(x)} for x in sorted(group["bins"]) if x != "[]"]
        best = evolve(elites, lengths, capacity, generations, population, seed=island + islands * len(elites))
        return pd.DataFrame({"island": [island], "bins": [json.dumps(list(best.items()))]})

    for number in range(rounds):
        state = state.groupBy("island").applyInPandas(live, "island long, bins string")
        if number + 1 < rounds:
            state = state.withColumn(
                "island", F.explode(F.array("island", (F.col("island") + 1) % islands))
            )
    found = [{tuple(p): n for p, n in json.loads(row.bins)} for row in state.collect()]
    return min(found, key=cost)


def places(bins: Bins) -> np.ndarray:
    """Rows (length, first place, first sequence, documents per sequence, offset), sorted.

    Documents of one length are numbered from 0; a row serves those from its first
    place on, until the next row of that length begins.
    """
    taken: Counter[int] = Counter()
    rows, sequence = [], 0
    for pattern, n in sorted(bins.items()):
        offset = 0
        for length, k in sorted(Counter(pattern).items(), reverse=True):
            rows.append((length, taken[length], sequence, k, offset))
            taken[length] += n * k
            offset += length * k
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
    keep_ids: bool = False,
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document is its
    token ids followed by ``end_id``; a null or empty text is ``end_id`` alone. Only a
    document longer than ``capacity`` is cut, into full pieces with the shorter one
    first. Repeated rows are packed each on its own.

    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``, and ``ids`` if ``keep_ids``. Pieces of a sequence fill it without gaps
    from offset 0.
    """
    pieces = stage_table(
        token_pieces(docs, tokenizer_file or default_tokenizer(), capacity, end_id, keep_ids), "token-pieces"
    )
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    per_task = stage_table(per_task.withColumn("before", before), "length-counts")
    lengths = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = places(plan_bins(docs, lengths, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = table[:, 0] << 44 | table[:, 1]
        row = table[np.searchsorted(key, length.to_numpy() << 44 | number.to_numpy(), "right") - 1]
        within = number.to_numpy() - row[:, 1]
        return pd.DataFrame({
            "sequence_id": row[:, 2] + within // row[:, 3],
            "offset": row[:, 4] + within % row[:, 3] * length.to_numpy(),
        })

    placed = pieces.join(per_task.select("length", "task", "before"), ["length", "task"])
    placed = placed.withColumn("at", place("length", F.col("place") + F.col("before")))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"]
    return placed.select(*columns, *["ids"] * keep_ids)
