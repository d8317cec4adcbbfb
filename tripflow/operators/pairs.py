"""Integer pairs: distinct pairs and their greatest common divisor.

The divisor comes from Euclid's remainder step folded a fixed number of times
inside one expression (``aggregate`` over a short ``sequence``), so every pair
costs the same bounded work in the JVM, including worst cases such as
(1, 2147483647) or consecutive Fibonacci numbers, which take at most 45
remainder steps for 31-bit operands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Remainder steps that cover every pair of non-negative 32-bit integers.
INT_EUCLID_STEPS = 48


def gcd(a: Column, b: Column, steps: int = INT_EUCLID_STEPS) -> Column:
    """Greatest common divisor as BIGINT.

    A zero or NULL side gives the other side as it is, so (0, 0) is 0 and
    (NULL, NULL) is NULL. Otherwise signs are ignored.
    """
    p0 = F.abs(a.cast("bigint"))
    q0 = F.abs(b.cast("bigint"))

    def step(acc: Column, _: Column) -> Column:
        return F.when(acc["q"] == 0, acc).otherwise(
            F.struct(acc["q"].alias("p"), (acc["p"] % acc["q"]).alias("q"))
        )

    folded = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)), F.struct(p0.alias("p"), q0.alias("q")), step
    )
    only_b, only_a = a.isNull() | (b.isNotNull() & (a == 0)), b.isNull() | (b == 0)
    return F.when(only_b, b.cast("bigint")).when(only_a, a.cast("bigint")).otherwise(folded["p"])


def distinct_pairs(nums: DataFrame) -> DataFrame:
    """One row per distinct (a, b), NULL equal to NULL, with the number of rows ``n``.

    A partial aggregate per task collapses a repeated pair before the shuffle.
    """
    return nums.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def pairwise_gcd(nums: DataFrame) -> DataFrame:
    """One row per distinct (a, b) with ``gcd`` (INT)."""
    return nums.select("a", "b").distinct().select("a", "b", gcd(F.col("a"), F.col("b")).cast("int").alias("gcd"))
