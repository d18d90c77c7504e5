"""Predefined queries over a directory of the standard tables.

Each takes ``(spark, data_dir)`` and runs an operator or a job with the standard study's settings.
Queries that write output use a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules compute the same results in DuckDB SQL, as an independent check.
"""
