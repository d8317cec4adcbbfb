"""Turn a raw corpus into packed training sequences, one stage after the other.

Every stage is a function of ``(spark, docs, base_dir)``. It works on all documents that
the stage before it kept; its result is written and read again in between, so a lost
executor never reaches back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.decontamination import mark_leaks
from tripflow.llm.line_dedup import drop_repeated_lines
from tripflow.llm.lookup import without
from tripflow.llm.ngram_join import similar_groups
from tripflow.llm.packing import pack_documents
from tripflow.llm.quality import score_quality
from tripflow.session import stage_table
from tripflow.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = read_table(spark, base_dir, "labels").withColumnRenamed("quality", "label")
    rejected = score_quality(docs, labels).where("predicted = 0").select("doc_id")
    return without(docs, rejected, "doc_id")


def drop_known_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove lines that occurred before, up to two edits; ``n_chars`` follows the text.

    A document of which no line with any text is left goes as a whole.
    """
    kept = drop_repeated_lines(docs, edits=2)
    kept = kept.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of every group with similar word shingles."""
    copies = similar_groups(docs, percent=75).where("doc_id != component_id").select("doc_id")
    return without(docs, copies, "doc_id")


def drop_leaked_tests(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    marked = mark_leaks(docs, read_table(spark, base_dir, "benchmark"))
    return marked.where(F.size("leaks") == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 1024 tokens."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_known_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_tests),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, base_dir)
        if number + 1 < len(STAGES):
            docs = stage_table(docs, f"corpus-stage-{number}")
    return docs
