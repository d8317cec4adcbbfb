"""tripflow: taxi-trip analytics, ledger grouping and trip-event pipelines on Spark.

The package is a set of DataFrame -> DataFrame operators (``tripflow.operators``),
readers and writers (``tripflow.sources``), column expressions
(``tripflow.functions``), whole jobs over a folder of tables (``tripflow.plans``)
and Structured Streaming jobs (``tripflow.streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
