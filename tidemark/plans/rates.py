"""How token rates develop over time: shifts of a token's usual rate, and statistics of any span of hours."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import shifts, summaries
from tidemark.session import run_dir
from tidemark.sources.tables import read_lines


def token_rate_shifts(spark: SparkSession, tables_dir: str, interval_s: int = 60) -> DataFrame:
    """(token, direction, flagged_at, started_at): when a token of the line feed became clearly more or less frequent than usual."""
    return shifts.rate_shifts(read_lines(spark, tables_dir), interval_s)


def store_token_summaries(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the hourly token summaries of the line feed as a table of their own; returns its path."""
    path = os.path.join(out_dir, "hours")
    summaries.hourly_summaries(read_lines(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return path


def token_statistics(spark: SparkSession, tables_dir: str, out_dir: str | None = None, hours: int = 3) -> DataFrame:
    """(span_end, occurrences, distinct_tokens, frequent): for every span of ``hours`` full hours, how many tokens it has and which are frequent.

    The feed is summed up hour by hour into a table under ``out_dir``; spans are answered from that alone (see
    ``tidemark.operators.summaries.span_statistics`` for spans of another length).
    """
    path = store_token_summaries(spark, tables_dir, out_dir or run_dir(spark, "token_statistics"))
    return summaries.span_statistics(spark.read.parquet(path), hours)
