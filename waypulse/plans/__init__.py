"""Named queries. Each is a function ``(spark, data_dir)`` that returns a DataFrame.

Queries that write data use their own scratch directory and return what they wrote; to persist the
output, call the underlying job with an output location. Equivalent DuckDB SQL for validating the
results is kept next to each subpackage's ``queries.py``.
"""
