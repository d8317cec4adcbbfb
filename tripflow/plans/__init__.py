"""Whole jobs over a folder of Parquet tables: each takes ``(spark, base_dir)``.

Every job reads the full tables it names from ``base_dir`` and returns its
result as a DataFrame; jobs that store results write them through
``tripflow.sources.store`` first and return what was stored.
"""
