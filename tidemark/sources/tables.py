"""Batch readers of the tables, each with its declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, tables_dir: str, name: str = "feed_lines") -> DataFrame:
    """The monitor's input: every received line with its arrival time; null lines dropped.

    A null line is a connection closed with no data; it carries no text to count.
    Empty lines and repeats are kept as rows of their own.
    """
    return read_table(spark, tables_dir, name, schemas.LINES).where(F.col("line").isNotNull())


def read_changes(spark: SparkSession, tables_dir: str, name: str = "mutations") -> DataFrame:
    """The change feed with its declared schema, copies included."""
    return read_table(spark, tables_dir, name, schemas.CHANGES)


def read_raw_cells(spark: SparkSession, tables_dir: str, name: str = "raw_cells") -> DataFrame:
    return read_table(spark, tables_dir, name, schemas.RAW_CELLS)


def read_replica_cells(spark: SparkSession, tables_dir: str, name: str = "replica_cells") -> DataFrame:
    return read_table(spark, tables_dir, name, schemas.REPLICA_CELLS)
