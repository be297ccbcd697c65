"""Predefined jobs for the personnel dataset, each a function of ``(spark, data_dir)``.

``data_dir`` holds the tables described in :mod:`loadbay.queries.datasets` and is never modified.
Jobs that write output create a new folder under ``spark.checkpoint.dir`` on every call.

Each module has a matching ``_sql`` module with DuckDB reference queries for the tests.
"""
