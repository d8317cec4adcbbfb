"""The operators of this subpackage applied to whole tables below one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import (
    decontamination,
    line_dedup,
    ngram_join,
    packing,
    paragraph_dedup,
    quality,
    repeated_bytes,
    secret_scan,
    sharding,
    topk_search,
)
from tripflow.sources.tables import read_table


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 best inner products for every hundredth vector of ``embeddings``, exactly.

    Components are scaled to integers, floor(1024 * x); vectors that are null or hold a
    null or a non-finite component take no part.
    """
    rows = read_table(spark, base_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("x")
    )
    finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("x").isNotNull() & finite)
    rows = rows.select("id", F.transform("x", lambda x: F.floor(x * 1024)).alias("vector"))
    best = topk_search.top_k(rows.where(F.col("id") % 100 == 0), rows, k=10)
    return best.withColumnRenamed("id", "vec_id")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 1024 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of ``labels``.

    A third of the ids, chosen by checksum, is held out of training, so that the scores
    of its labelled documents measure the classifier.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    labels = read_table(spark, base_dir, "labels").where(~held_out).withColumnRenamed("quality", "label")
    scores = quality.score_quality(read_table(spark, base_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard; the texts of a shard hold at most 64 MB."""
    return sharding.shard_documents(read_table(spark, base_dir, "documents"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document once all strings of 400 bytes that repeat are cut out."""
    docs = read_table(spark, base_dir, "documents")
    return repeated_bytes.digest_kept(repeated_bytes.remove_repeats(docs, length=400))


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose 5-word shingles are 75 % alike, directly or through others."""
    return ngram_join.similar_groups(read_table(spark, base_dir, "documents"), percent=75)


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with each ``benchmark`` item that it contains: ``doc_id, item_id, score``."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    marked = decontamination.mark_leaks(docs, read_table(spark, base_dir, "benchmark"))
    return marked.select("doc_id", F.inline("leaks"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier document or line has up to two edits."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, edits=2)


def documents_sharing_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that share a passage of 50 words with another, and what each repeats."""
    return paragraph_dedup.shared_passages(read_table(spark, base_dir, "documents"), length=50)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many credentials of each kind every document holds, and where."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return secret_scan.digest_secrets(secret_scan.find_secrets(docs))
