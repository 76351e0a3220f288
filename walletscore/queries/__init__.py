"""Predefined queries. Each takes ``(spark, data_dir)``, reads its input tables from ``data_dir`` and returns a DataFrame.

Queries that persist data write to a new directory under ``spark.checkpoint.dir``. To control the
output paths, call the underlying operators, plans and streams directly.
"""
