from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from tripflow.llm import ngram_join, paragraph_dedup
from tripflow.llm.line_dedup import drop_repeated_lines
from tripflow.llm.ngram_join import similar_groups
from tripflow.llm.paragraph_dedup import shared_passages
from tripflow.llm.repeated_bytes import remove_repeats


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _shingles(text):
    w = _words(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_similar_groups_match_all_pairs(docs, corpus):
    sets = [_shingles(row[1]) for row in corpus]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min(corpus[i][0] for i in range(len(sets)) if group[i] == g) for g in group}
    want = Counter((corpus[i][0], len(sets[i]), first[group[i]]) for i in range(len(sets)))
    assert Counter(tuple(r) for r in similar_groups(docs).collect()) == want


def test_repeated_bytes_match_a_scan_of_all_strings(docs, corpus):
    length = 60
    data = [(row[1] or "").encode() for row in corpus]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    want = Counter()
    for row, d in zip(corpus, data, strict=True):
        gone = {i + k for i in range(len(d) - length + 1) if seen[d[i : i + length]] > 1 for k in range(length)}
        want[row[0], bytes(b for i, b in enumerate(d) if i not in gone)] += 1
    got = remove_repeats(docs, length)
    assert Counter((r.doc_id, bytes(r.kept)) for r in got.collect()) == want


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_lines_match_a_comparison_with_every_earlier_line(spark):
    lines = ["a line of text", "a line of texts", "a lime of test", "another one here", "short", "shore", " \t", "nother one hereé", "a lane if tests"]
    rows = [(i, "\n".join([lines[i % 9], lines[(4 * i + 1) % 9]]), "x") for i in range(12)] + [(12, None, "x"), (13, "", "x")]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, code string"), 2, 8).collect()}
    seen = []
    for doc_id, text, _ in rows:
        kept = []
        for line in (text or "").split("\n"):
            repeats = line in seen if len(line) < 8 else any(_distance(line, x) <= 2 for x in seen if len(x) >= 8)
            seen += [line] if line.strip() else []
            kept += [] if repeats else [line]
        assert got[doc_id] == (None if text is None else "\n".join(kept))


def test_pasted_passages_tie_documents_together(docs, corpus):
    got = {r.doc_id: r for r in shared_passages(docs).collect()}
    pasted = [row[0] for row in corpus if row[1]][-4:-1]
    assert {got[i].component_id for i in pasted} == {pasted[0]}
    assert not got[pasted[0]].repeated and all(got[i].repeated for i in pasted[1:])
    assert set(got) <= {3, 5, 40, 41, 42, 43, *pasted}


def _made_up(rng, many):
    return [f"w{rng.randrange(10**6)}" for _ in range(many)]


def test_near_copies_behind_shared_phrases_repeat_in_full(spark):
    rng, rows = random.Random(3), []
    for i in range(12):
        phrases, copied = [_made_up(rng, 14) for _ in range(5)], _made_up(rng, 240)
        for k in range(2):
            text = [w for phrase in phrases for w in phrase + _made_up(rng, 40)]
            rows.append((2 * i + k, " ".join(text + [f"new{k}" if n % 48 == 20 else w for n, w in enumerate(copied)])))
    got = {r.doc_id: r for r in shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.component_id for i, r in got.items()} == {i: i - i % 2 for i in range(24)}
    for i in range(1, 24, 2):
        assert sum(s.end - s.start for s in got[i].repeated) >= 200 and got[i].repeated[0].start >= 250


def test_near_copies_meet_where_other_texts_came_first(spark):
    rng, rows = random.Random(5), []
    for i in range(12):
        copied = _made_up(rng, 68)
        for k in range(6):
            rows.append((i * 8 + k, " ".join(w if (n + 4 * k) % 24 < 14 else f"x{rng.randrange(10**6)}" for n, w in enumerate(copied))))
        rows += [(i * 8 + k, " ".join([*copied[:34], f"new{k}", *copied[35:]])) for k in (6, 7)]
    got = {r.doc_id: r.component_id for r in shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i * 8 + k: i * 8 + 6 for i in range(12) for k in (6, 7)}


def _similar(a, b):
    return 100 * len(a & b) >= 75 * len(a | b)


def test_passages_unlike_the_first_find_all_that_they_are_like():
    rng = random.Random(8)
    length, texts = 50, []
    for _ in range(6):
        words = _made_up(rng, length)
        for _ in range(25):
            words = list(words)
            words[rng.randrange(length)] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    sets = [{tuple(t.split()[i : i + 5]) for i in range(length - 4)} for t in texts]
    around = paragraph_dedup.Surroundings(pa.array(texts), np.zeros(len(texts), np.int64), length, 75)
    one = np.zeros(len(texts), np.uint64)
    later, earlier = paragraph_dedup.near_pairs(around, 0, one.astype(np.int64), one[None])
    links = set(zip(later.tolist(), earlier.tolist(), strict=True))
    alike = {(i, j) for i in range(len(texts)) for j in range(i) if _similar(sets[i], sets[j])}
    assert links <= alike and {i for i, _ in links} == {i for i, _ in alike}

    def groups(pairs):
        group = list(range(len(texts)))
        for i, j in pairs:
            group = [group[j] if g == group[i] else g for g in group]
        return {frozenset(i for i, g in enumerate(group) if g == h) for h in group}

    assert groups(links) == groups(alike)


def test_passages_are_hashed_in_little_memory():
    texts = pa.array([" ".join(_made_up(random.Random(i), 90)) for i in range(8_000)])
    tracemalloc.start()
    around = paragraph_dedup.Surroundings(texts, np.full(len(texts), 45), 50, 75)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < around.codes.nbytes + 16 * texts.nbytes


def test_spans_are_merged_row_by_row_in_little_memory():
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    many = [{"start": 7 * i % 50_000, "end": 7 * i % 50_000 + 1} for i in range(50_000)]
    spans = [[], [{"start": 8, "end": 9}, {"start": 0, "end": 5}, {"start": 5, "end": 7}, {"start": 1, "end": 2}], many, []]
    ids = pa.array(range(4))
    batch = pa.RecordBatch.from_arrays([ids, ids, pa.array(spans, kind)], names=["doc_id", "component_id", "spans"])
    tracemalloc.start()
    got = [r for found in paragraph_dedup.merged_spans(iter([batch, batch.slice(3)])) for r in found["repeated"].to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got == [[], [{"start": 0, "end": 7}, {"start": 8, "end": 9}], [{"start": 0, "end": 50_000}], [], []]
    assert peak < 100 * len(many)


def test_empty_tables(no_docs):
    for job in (similar_groups, remove_repeats, drop_repeated_lines, shared_passages):
        assert job(no_docs).collect() == []


def test_sketches_never_rule_out_what_sets_share():
    rng = np.random.default_rng(3)
    for n, m in [(1, 1), (3, 4), (40, 50), (900, 1000), (70, 3000)]:
        for shared in (0, min(n, m) // 2, min(n, m)):
            values = rng.integers(0, 1 << 63, n + m - shared).astype(np.uint64)
            a, b = values[:n], values[n - shared :]
            bound = ngram_join.most_shared(ngram_join.set_sketch(a), ngram_join.set_sketch(b), n, m)
            assert shared <= bound <= min(n, m)
    assert ngram_join.most_shared(ngram_join.set_sketch(values[:900]), ngram_join.set_sketch(values[900:1800]), 900, 900) < 200
