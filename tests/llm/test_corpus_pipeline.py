"""Every stage of the corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(rng, lines):
    return "\n".join(" ".join(f"word{rng.randrange(9000)}" for _ in range(12)) for _ in range(lines))


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    rng = random.Random(1)
    item = " ".join(f"question{rng.randrange(900)}" for _ in range(30)) + "."
    texts = {i: _text(rng, 12) for i in range(20)}
    texts |= {20: texts[3], 21: texts[4] + "\n" + _text(rng, 1), 22: f"{_text(rng, 4)} {item} {_text(rng, 4)}", 23: None, 24: "", 25: " \n "}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def _ids(rows):
    return sorted(r.doc_id for r in rows.collect())


def test_stages_remove_what_they_are_for(spark, base_dir):
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    good, lines, groups, leaks, pack = (stage for _, stage in corpus_pipeline.STAGES)
    assert _ids(good(spark, docs, base_dir)) == list(range(26))          # labels of one class say nothing
    kept = lines(spark, docs, base_dir)
    assert _ids(kept) == [i for i in range(26) if i != 20]               # all lines of 20 stand in 3
    assert kept.columns == docs.columns and kept.where("doc_id = 21").first().text.count("\n") == 0
    assert _ids(groups(spark, docs, base_dir)) == [i for i in range(26) if i not in (20, 21)]
    assert _ids(leaks(spark, docs, base_dir)) == [i for i in range(26) if i != 22]
    assert set(_ids(pack(spark, docs, base_dir))) == set(range(26))


def test_stages_take_an_empty_table(spark, base_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, base_dir).collect() == []
