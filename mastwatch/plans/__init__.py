"""Predefined analyses over a directory of landed datasets.

Each plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Plans that wrap a job run it
to completion in a new scratch warehouse and return its output. Deterministic plans have an equivalent DuckDB
query in the adjacent ``<PLAN>_SQL`` constant, and the tests compare the two results.
"""
