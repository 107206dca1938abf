"""Predefined jobs over a directory of the site's Parquet tables. Each is a function of ``(spark, data_dir)``.

A query writes its job's output to scratch storage and returns the result. Where the result can be expressed
in plain SQL, a ``<NAME>_SQL`` constant next to the query provides a DuckDB reference implementation that
is not meant to scale. The tests compare each query with its reference SQL.
"""
