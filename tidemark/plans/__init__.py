"""Batch jobs over the tables of a folder: each takes (spark, tables_dir) and returns a DataFrame."""
