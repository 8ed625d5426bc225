"""Predefined queries. Each takes ``(spark, data_dir)`` and runs operators or a full job on a data folder.

Jobs run here write to scratch space; run them through :mod:`shortlens.plans` or the CLI to persist their output.
Queries that can be expressed in plain SQL have a reference SQL constant next to them, written in the DuckDB dialect
and not optimized for scale. The tests validate each query against its reference SQL.
"""
