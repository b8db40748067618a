"""Batch jobs, one module per subject area.

Every job takes a SparkSession and the raw input directory, and returns a DataFrame. Load jobs write
their tables to a ``warehouse`` directory, creating a new one if none is given. Reports that accept
a ``warehouse`` read from its tables when available and fall back to the raw inputs otherwise.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries used by the tests.
"""
