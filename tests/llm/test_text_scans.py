from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm.byte_automaton import compile_rules
from tripflow.llm.packing import byte_bpe, default_tokenizer
from tripflow.llm.secret_scan import BASE_KINDS, RULES, Scanner, digest_secrets, find_secrets
from tripflow.llm.spelling import near_words, spelling_variants
from tripflow.llm.word_repeats import collapse_runs, digest_runs, runs_of


def _runs(words, least, repeats):
    found = []
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[at : end + q]
            smaller = any(run[p:] == run[:-p] for p in range(1, q))
            if end > at and len(run) >= max(least, repeats * q) and not smaller:
                found.append((at, len(run), q))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repetitive(rng):
    words = [rng.choice("abc") for _ in range(rng.randrange(30))]
    phrase, at = [rng.choice("abc") for _ in range(rng.randint(1, 5))], rng.randint(0, len(words))
    return [*words[:at], *phrase * rng.randint(1, 7), *words[at:]]


@pytest.mark.parametrize(("least", "repeats"), [(6, 4), (2, 2), (5, 3)])
def test_runs_match_a_search_for_every_period(least, repeats):
    rng = random.Random(least)
    for _ in range(400):
        words = _repetitive(rng)
        assert runs_of([ord(w) for w in words], least, repeats) == _runs(words, least, repeats)


def test_collapsed_texts_keep_one_period(spark):
    rng = random.Random(2)
    texts = [" \n".join(_repetitive(rng)) for _ in range(60)] + [None, "", " \t ", "a b " * 40_000 + "end", "é " * 6]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(0, texts[0], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = collapse_runs(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = (row.text or "").split()
        want = _runs(words, 6, 4) if len(words) < 1000 else [(0, 80_000, 2)]
        assert [tuple(r) for r in row.runs] == want
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    digest = {r.doc_id: r for r in digest_runs(collapse_runs(docs)).collect()}
    assert tuple(digest[63])[1:6] == (1, 0, 80_000, 2, 40_000_000) and tuple(digest[60])[1:6] == (0, None, None, None, None)


def test_automaton_agrees_with_the_patterns():
    patterns = ["ab+c?", "(a|bc){2,3}", "[^a]b{2}", "x?[a-c]{3,}d", r"a\.|[]x-]"]
    rng = random.Random(4)
    for backwards in (False, True):
        automaton = compile_rules(patterns, [False] * len(patterns), backwards=backwards)
        for _ in range(3000):
            text, state = "".join(rng.choice("abcdx.]") for _ in range(rng.randrange(7))), 0
            for byte in (text[::-1] if backwards else text).encode():
                state = automaton.step[state, byte]
            assert automaton.ends[state] == sum(1 << i for i, p in enumerate(patterns) if re.fullmatch(p, text))
    for broken in ("(a", "a)", "*", "[a"):
        with pytest.raises(ValueError):
            compile_rules([broken], [False])


# Credentials here are made up for the test.
ASSIGNED = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
PIECES = ["token", "TOKEN", "api_key", "apikey", "password", "secret", "'", '"', ":", "=", " ", "abc", "1234567", "AKIA", "ABCD1234",
          "0123456789abcdef", "é", "\n", "x.y", "=="]


def _secrets(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(BASE_KINDS[kind], start, end) for start, kind, end in sorted(found)]


def test_secrets_match_one_search_per_rule(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(16))) for _ in range(3000)] + [None, "", "f" * 300_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, secrets int")
    rows = find_secrets(docs).collect()
    assert sum(len(r.secrets) for r in rows) > 100
    for row in rows:
        assert [tuple(s) for s in row.secrets if s.kind in BASE_KINDS] == _secrets(row.text or "")
    last = digest_secrets(find_secrets(docs.where("doc_id = 3002"))).first()
    assert (last.n_assign, last.n_access, last.n_hex, last.spans) == (0, 0, 1, "hex:0:300000")
    assert find_secrets(docs.limit(0)).collect() == []


def test_every_rule_finds_its_kind():
    word = "Ab3" * 14
    samples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----", "github": f"ghp_{word}", "slack": "xoxb-1234567890-abc", "google": f"AIza{word}",
        "stripe": f"sk_live_{word}", "jwt": f"eyJ{word}.eyJ{word}.{word}", "url_password": "https://me:pass@host",
    }
    scanner = Scanner(RULES)
    for kind, text in samples.items():
        assert kind in {scanner.kinds[rule] for _, rule, _ in scanner.spans(f"see {text} there".encode())}
    assert scanner.spans(b"a plain sentence, see http://host/a:b and eyJust") == []


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_match_all_pairs_also_in_split_cells(spark, monkeypatch):
    rng = random.Random(8)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(3, 7))) for _ in range(500)} | {"b" * 3000, "b" * 3001, "b" * 2999 + "a"}
    rows = [(w, len(w)) for w in words]
    want = {(a, b, len(b)) for a in words for b in words if a != b and abs(len(a) - len(b)) < 2 and _one_edit(a, b)}
    for part_words in (4096, 20):
        monkeypatch.setattr("tripflow.llm.spelling.PART_WORDS", part_words)
        got = [tuple(r) for r in near_words(spark.createDataFrame(rows, "word string, n long")).collect()]
        assert len(got) == len(want) and set(got) == want


def test_variants_lead_to_their_most_frequent_form(spark):
    texts = ["Elephant " * 250, "elephan, " * 25 + "elepham " * 2, "ELEPHANT\nelefant elephants elephants", None, "", "short short ÀÉcentré Àécentré"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert got == {
        "elephant": (None, "elephant", 251, 2, None),
        "elephan": ("elephant", "elephant", 25, 2, 251),
        "elepham": ("elephan", "elephant", 2, 1, 25),
        "elephants": ("elephant", "elephant", 2, 1, 251),
    }
    assert spelling_variants(docs.where(F.lit(False))).collect() == []


def test_long_blanks_get_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer

    with open(default_tokenizer(), encoding="utf-8") as f:
        definition = f.read()
    for text in (" " * 1_000_000, "one  two\n\n" * 50):
        assert np.array_equal(byte_bpe(definition)(text), Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids)
