"""Small made-up corpora that hold nulls, empty texts, copies and repeated rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, code long, n long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    """Rows of ``SCHEMA``; ``code`` and ``n`` are there to clash with names the operators use."""
    rng = random.Random(11)
    passage = sentence(rng, 90)
    texts = [sentence(rng, rng.choice([3, 40, 120, 300])) for _ in range(40)]
    near = texts[3].split() + sentence(rng, 200).split()
    changed = [*near[:100], "changed", *near[101:]]
    texts += [" ".join(near), " ".join(changed), texts[5], texts[5], None, "", " \n ", "Å" * 500, "one two"]
    texts += [f"{sentence(rng, 30)} {passage} {sentence(rng, 30)}" for _ in range(3)]
    rows = [(i, text, i % 3, None) for i, text in enumerate(texts)]
    return [*rows, rows[5]]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
