"""Readers and writers for text files, CSV files, table folders and SQL databases."""
