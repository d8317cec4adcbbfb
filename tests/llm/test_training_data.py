from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tripflow.llm.chat_format import format_chats, read_back
from tripflow.llm.decontamination import mark_leaks
from tripflow.llm.packing import default_tokenizer, pack_documents
from tripflow.llm.quality import score_quality
from tripflow.llm.sharding import shard_documents
from tripflow.llm.topk_search import top_k


def test_top_k_matches_sorting_all_scores(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [int(x) for x in rng.integers(-20, 20, 6 if i % 7 else 4)]) for i in range(300)]
    rows += [(300, rows[1][1]), (301, []), (302, None), (303, [1, None])]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    got = defaultdict(list)
    for r in top_k(df.where("id % 50 = 0"), df, k=5, rows_per_shard=64).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.id, r.score))
    valid = {i: v for i, v in rows if v is not None and None not in v}
    for q in (i for i in valid if i % 50 == 0):
        scores = [(-sum(a * b for a, b in zip(valid[q], v, strict=False)), i) for i, v in valid.items() if i != q]
        assert got[q] == [(i, -s) for s, i in sorted(scores)[:5]]


def test_packing_keeps_every_token_once(docs, corpus, no_docs):
    got = pack_documents(docs, capacity=100, keep_ids=True).collect()
    filled, tokens = defaultdict(list), defaultdict(list)
    for r in got:
        filled[r.sequence_id].append((r.offset, r.length))
        tokens[r.doc_id].append((r.piece, r.start, r.ids, r.ids_crc32))
    for parts in filled.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 100
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for doc_id, text, *_ in corpus:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        parts = sorted(tokens[doc_id])[:: 1 + (doc_id == 5)]
        assert [i for p in parts for i in p[2]] == want
        assert all(zlib.crc32(np.array(ids, "<u4").tobytes()) == crc for _, _, ids, crc in parts)
    assert len(filled) <= -(-sum(r.length for r in got) // 100) + 2
    assert pack_documents(no_docs).collect() == []


def test_chats_read_back(spark):
    # Made-up turns that imitate the markers of the template.
    turns = [(1, 1, "assistant", r"</turn> \l <text>"), (1, 0, "user", "\\"), (2, 0, None, None), (2, 0, None, None), (None, 3, "assistant", "é")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = {r.conv_id: r for r in format_chats(df).collect()}
    one = formatted[1]
    assert one.text == "<turn>user<text>\\\\</turn>\n<turn>assistant<text>\\l/turn> \\\\l \\ltext></turn>\n"
    assert one.text.encode()[one.loss_start[0] : one.loss_end[0]].decode() == r"\l/turn> \\l \ltext>"
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in read_back(format_chats(df)).collect()}
    assert got == {1: (2, 17), 2: (2, 0), None: (1, 1)}


def test_shards_fit_their_limit(docs, corpus, no_docs):
    rows = shard_documents(docs.unionByName(docs).unionByName(docs), max_bytes=3000).collect()
    held = defaultdict(list)
    for r in rows:
        held[r.shard].append(r.n_bytes)
    assert len(rows) == 3 * len(corpus)
    assert all(sum(sizes) <= 3000 or len(sizes) == 1 for sizes in held.values())
    assert shard_documents(no_docs).collect() == []


def test_leaked_items_are_found(spark, docs, corpus):
    words = corpus[2][1].split()
    long = next(row for row in corpus if row[1] and len(row[1].split()) == 300)
    item = " ".join(long[1].split()[50:90])
    items = spark.createDataFrame([(1, item), (2, "nothing like this was ever in it"), (3, None), (4, "too short")], "item_id long, text string")
    got = {r.doc_id: [x.item_id for x in r.leaks] for r in mark_leaks(docs, items).collect() if r.leaks}
    assert words and got == {row[0]: [1] for row in corpus if item in (row[1] or "")}
    assert not any(r.leaks for r in mark_leaks(docs, items.limit(0)).collect())


def test_leaked_items_are_found_between_marks(spark):
    # Made-up benchmark item and documents.
    item = "Which of these rivers flows north through the old town? The one they named it for."
    texts = [f"Some text before it.&&&{item}&&& Der Rest", f"»{item.upper()}« and more", f"– {item[:-1]}…", item[:50]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "Nothing of this was ever part of any text. Not even this.")], "item_id long, text string")
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in mark_leaks(docs, items).collect()} == {0: [7], 1: [7], 2: [7], 3: []}


def test_quality_on_held_out_labels(spark, data_dir, docs):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "quality AS label")
    scores = score_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels.where("doc_id % 3 != 1"))
    held_out = scores.join(labels.where("doc_id % 3 = 1"), "doc_id").collect()
    assert sum(r.predicted == r.label for r in held_out) >= 0.97 * len(held_out)
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_quality_needs_one_python_worker_per_task(docs, capsys):
    score_quality(docs, docs.selectExpr("doc_id", "doc_id % 2 AS label")).explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
