"""Remove every byte of a corpus that lies in a long string which occurs more than once.

Suffixes are compared by polynomial prefix hashes: two suffixes share their first
``length`` bytes when the hashes of these bytes agree. Sorting all suffixes of a large
corpus that way would move many times its size, so suffixes are first dealt by an anchor,
the ``GRAM``-byte string with the smallest hash among those inside the suffix's first
``length`` bytes. Equal strings choose equal anchors, so a suffix without a partner at
its anchor is unique. A run of suffixes around an anchor counts as one row while it is
equal as a whole; only where such runs differ are the suffixes hashed one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.lookup import maybe_in
from tripflow.llm.text_arrays import mix, prefix_codes, runs, span_codes, utf8, window_minima
from tripflow.session import stage_table

GRAM_SHARE = 0.64
"""Length of an anchor string as a share of the length of a repeated string."""


def anchored_runs(texts: DataFrame, length: int) -> DataFrame:
    """Runs of neighbouring suffixes with one anchor: ``text_code, anchor, run, start, end``.

    ``start`` and ``end`` are the first and last suffix; ``run`` names all their bytes.
    """
    gram = max(1, int(length * GRAM_SHARE))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch, "text"):
                data, offsets = utf8(part["text"])
                prefix = prefix_codes(data)
                many = np.maximum(np.diff(offsets) - gram + 1, 0)
                first = np.concatenate([[0], np.cumsum(many)])
                place = np.arange(first[-1]) + np.repeat(offsets[:-1] - first[:-1], many)
                codes = span_codes(prefix, place, place + gram)
                at, start, end = (place[x] for x in window_minima(codes, first, length - gram + 1))
                shape = ((at - start) * length + at - end).astype(np.uint64)
                doc = np.searchsorted(offsets, start, "right") - 1
                anchor = span_codes(prefix, at, at + gram)
                columns = [
                    part["text_code"].take(pa.array(doc)), anchor.view(np.int64),
                    mix(span_codes(prefix, start, end + length) ^ mix(shape)).view(np.int64),
                    start - offsets[doc], end - offsets[doc],
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    names = ["text_code", "anchor", "run", "start", "end"]
    return texts.mapInArrow(found, ", ".join(f"{n} long" for n in names))


def single_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """``text_code, start, code`` of every suffix in the ``ranges`` of each text."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch, "text"):
                data, offsets = utf8(part["text"])
                prefix = prefix_codes(data)
                codes = part["text_code"].to_numpy()
                for doc, ranges in enumerate(part["ranges"].to_pylist()):
                    start = np.concatenate([np.arange(r["start"], r["end"] + 1) for r in ranges])
                    alone = np.repeat([r["alone"] for r in ranges], [r["end"] - r["start"] + 1 for r in ranges])
                    at = start + offsets[doc]
                    code = span_codes(prefix, at, at + length).view(np.int64)
                    columns = [np.full(len(at), codes[doc]), start, alone, code]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in columns], names=["text_code", "start", "alone", "code"]
                    )

    return texts.mapInArrow(found, "text_code long, start long, alone boolean, code long")


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``text_code, start, end``: byte ranges that together cover all repeated strings."""
    anchors = stage_table(anchored_runs(texts, length), "suffix-runs")
    same_run = anchors.groupBy("anchor", "run").agg(
        F.count("*").alias("n"), F.min(F.struct("text_code", "start", "end")).alias("one")
    )
    per_anchor = Window.partitionBy("anchor")
    same_run = same_run.withColumn("runs", F.count("*").over(per_anchor))
    same_run = stage_table(same_run.where("n > 1 OR runs > 1"), "shared-runs")

    whole = anchors.join(same_run.where("n > 1").select("anchor", "run"), ["anchor", "run"])
    whole = whole.select("text_code", "start", (F.col("end") + length).alias("end")).distinct()

    mixed = same_run.where("runs > 1").select("one.*", (F.col("n") == 1).alias("alone"))
    ranges = mixed.groupBy("text_code").agg(F.collect_list(F.struct("start", "end", "alone")).alias("ranges"))
    ranges = stage_table(ranges, "suffix-ranges")
    chosen = texts.where(maybe_in(ranges, "text_code")).join(ranges, "text_code").dropDuplicates(["text_code"])
    suffixes = single_suffixes(chosen, length)
    partners = F.count("*").over(Window.partitionBy("code"))
    single = suffixes.withColumn("partners", partners).where("alone AND partners > 1")
    return whole.unionByName(single.select("text_code", "start", (F.col("start") + length).alias("end")))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut out each byte covered by a ``length``-byte string that also starts elsewhere.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts are compared as
    UTF-8 bytes, within and across documents, and a match never crosses documents. All
    occurrences go, overlapping ones included, judged on the texts as they are given.
    Repeated rows repeat each other's strings. A null text counts as empty.

    Returns ``doc_id, kept`` (the remaining bytes), ``n_bytes`` and ``removed``: the cut
    byte ranges, in order and without touching ones.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("text_code", F.xxhash64("text"))
    spans = repeated_spans(texts.select("text_code", "text"), length)
    spans = spans.groupBy("text_code").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = stage_table(spans, "repeated-spans")

    @F.pandas_udf("kept binary, removed array<struct<start: long, end: long>>")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for value, found in zip(text, spans, strict=True):
            merged: list[dict[str, int]] = []
            for span in sorted(found, key=lambda s: s["start"]):
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(dict(span))
            data, at, kept = value.encode(), 0, []
            for span in merged:
                kept.append(data[at : span["start"]])
                at = span["end"]
            rows.append((b"".join([*kept, data[at:]]), merged))
        return pd.DataFrame(rows, columns=["kept", "removed"])

    affected = maybe_in(spans, "text_code")
    size = F.octet_length("text").cast("long").alias("n_bytes")
    marked = texts.withColumn("affected", affected)
    joined = marked.where("affected").join(spans, "text_code", "left")
    empty = F.array().cast("array<struct<start: bigint, end: bigint>>")
    joined = joined.withColumn("cut", cut("text", F.coalesce("spans", empty)))
    untouched = marked.where("NOT affected").select("doc_id", F.col("text").cast("binary").alias("kept"), size, empty.alias("removed"))
    return joined.select("doc_id", "cut.kept", size, "cut.removed").unionByName(untouched)


def digest_kept(cleaned: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of the output of ``remove_repeats``."""
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
