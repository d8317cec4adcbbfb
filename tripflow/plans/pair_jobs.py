"""Bulk jobs over the integer pair table ``number_pairs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import pairs
from tripflow.sources.tables import read_table


def distinct_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs.distinct_pairs(read_table(spark, base_dir, "number_pairs"))


def pairwise_gcd(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs.pairwise_gcd(read_table(spark, base_dir, "number_pairs"))


DISTINCT_PAIRS_SQL = """SELECT a, b, CAST(count(*) AS BIGINT) AS n FROM number_pairs GROUP BY a, b"""

PAIRWISE_GCD_SQL = """SELECT a, b,
       CAST(CASE WHEN a IS NULL THEN b WHEN b IS NULL THEN a
                 ELSE gcd(CAST(a AS BIGINT), CAST(b AS BIGINT)) END AS INTEGER) AS gcd
FROM (SELECT DISTINCT a, b FROM number_pairs) d"""
