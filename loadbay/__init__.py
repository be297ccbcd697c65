"""Prepare source files and extracts and load them into a SQL database with PySpark."""

__version__ = "0.1.0"
