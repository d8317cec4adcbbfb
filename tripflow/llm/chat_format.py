r"""Format conversations as training text with a loss mask over the assistant's turns.

A turn becomes ``<turn>ROLE<text>TEXT</turn>`` and a line feed. Inside roles and texts
a backslash is written ``\\`` and ``<`` is written ``\l``, so the control strings occur
only where the template puts them and every text can be read back exactly.

Text is assembled by column: segment lengths and their running sum give each segment's
place, and headers and contents are copied into one preallocated Arrow buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text_arrays import runs, utf8

OPEN, MIDDLE, CLOSE = b"<turn>", b"<text>", b"</turn>\n"
PART_BYTES = 8 << 20
"""A conversation beyond this size continues in further rows, so no row grows without limit."""

_FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()),
    ("loss_start", pa.list_(pa.int64())), ("loss_end", pa.list_(pa.int64())),
])


def _escaped(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, their text, their place in the escaped text, and the escaped lengths."""
    data, offsets = utf8(column)
    control = (data == ord("\\")) | (data == ord("<"))
    extra = np.concatenate([[0], np.cumsum(control)])
    owner = np.repeat(np.arange(len(column)), np.diff(offsets))
    place = np.arange(len(data)) - offsets[owner] + extra[1:] - extra[offsets[owner]]
    return data, owner, place, np.diff(offsets) + np.diff(extra[offsets])


def _conversation_starts(ids: pa.Array) -> np.ndarray:
    value, null = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (null[1:] != null[:-1])]))


def assemble(turns: pa.RecordBatch) -> tuple[pa.Array, pa.Array, pa.Array, np.ndarray]:
    """Formatted text and loss spans (byte offsets) of each conversation in ordered ``turns``."""
    roles, texts = _escaped(turns["role"]), _escaped(turns["text"])
    n = len(turns)
    lengths = np.stack(
        [np.full(n, len(OPEN)), roles[3], np.full(n, len(MIDDLE)), texts[3], np.full(n, len(CLOSE))], axis=1
    )
    ends = np.cumsum(lengths).reshape(n, 5)
    begins = ends - lengths
    out = np.empty(int(ends[-1, -1]), np.uint8)
    for segment, header in ((0, OPEN), (2, MIDDLE), (4, CLOSE)):
        out[begins[:, segment, None] + np.arange(len(header))] = np.frombuffer(header, np.uint8)
    for segment, (data, owner, place, _) in ((1, roles), (3, texts)):
        at = begins[owner, segment] + place
        out[at] = np.where(data == ord("<"), ord("l"), data)
        out[at[(data == ord("\\")) | (data == ord("<"))] - 1] = ord("\\")
    first = _conversation_starts(turns["conv_id"])
    offsets = np.concatenate([begins[first, 0], [len(out)]]).astype(np.int32)
    text = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(out))
    scored = np.flatnonzero(pc.equal(turns["role"], "assistant").fill_null(False).to_numpy(zero_copy_only=False))
    base = offsets[np.searchsorted(first, scored, "right") - 1]
    rows = pa.array(np.searchsorted(scored, [*first, n]).astype(np.int32))
    spans = (pa.ListArray.from_arrays(rows, pa.array(at[scored, 3] - base)) for at in (begins, ends))
    return text, *spans, first


def format_chats(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation, with its loss mask.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns are
    ordered by ``turn`` (null first), equal ones by role and text; repeated rows stay.
    Null roles and texts count as empty, and a null ``conv_id`` is one conversation.

    Returns ``conv_id, part, text, loss_start, loss_end``. Conversations of over
    ``PART_BYTES`` continue in rows with part 1, 2, ..., next to each other and in order.
    The spans are byte ranges of ``text`` that hold the assistant's escaped texts.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        current, part = (None, False), 0

        def write(rows: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal current, part
            text, start, end, first = assemble(rows)
            ids = rows["conv_id"].take(pa.array(first))
            parts = np.zeros(len(first), np.int32)
            same = current == (ids[0].as_py(), True)
            parts[0] = part + 1 if same else 0
            current, part = (ids[-1].as_py(), True), int(parts[-1])
            return pa.RecordBatch.from_arrays([ids, pa.array(parts), text, start, end], schema=_FORMATTED)

        for batch in batches:
            for run in runs(batch, "text", PART_BYTES // 4):
                rows = pa.concat_batches([*held, run])
                last = int(_conversation_starts(rows["conv_id"])[-1])
                if last == 0 and rows.nbytes >= PART_BYTES:
                    last = len(rows)
                if last:
                    yield write(rows.slice(0, last))
                held = [rows.slice(last)] if last < len(rows) else []
        if held:
            yield write(held[0])

    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        formatted, "conv_id long, part int, text string, loss_start array<long>, loss_end array<long>"
    )


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "<" if m[1] == "l" else m[1], text) if "\\" in text else text


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse the output of ``format_chats`` again and digest what it holds.

    Returns per conversation ``conv_id, n_turns, turns_sha256`` (role, line feed, text,
    line feed of every turn), ``loss_chars, loss_sha256`` (the unescaped text under the
    loss mask) and ``formatted_chars``. Takes the rows in the order they were formatted.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        turns = loss = None
        n = loss_chars = chars = 0
        conv = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] == 0:
                    if turns:
                        done.append((conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    conv, turns, loss, n, loss_chars, chars = row["conv_id"], hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                chars += len(row["text"])
                for turn in row["text"].split(CLOSE.decode())[:-1]:
                    role, _, text = turn.removeprefix(OPEN.decode()).partition(MIDDLE.decode())
                    turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                    n += 1
                data = row["text"].encode()
                for start, end in zip(row["loss_start"], row["loss_end"], strict=True):
                    text = unescape(data[start:end].decode())
                    loss.update(text.encode())
                    loss_chars += len(text)
            yield from emit(done)
            done = []
        if turns:
            yield from emit([(conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)])

    def emit(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return formatted.mapInArrow(
        digests,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
