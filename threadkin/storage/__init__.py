"""Parquet storage: a ``Store`` for published tables and scratch space for intermediate results."""
