"""Batch jobs, grouped by domain.

Each module contains functions that implement the logic on DataFrames and stores, and job entry
points taking ``(spark, data_dir)`` that apply them to the standard tables. A ``.sql`` file named
after a job contains the equivalent DuckDB query.
"""
