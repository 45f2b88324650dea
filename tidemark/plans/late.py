"""Lines a streaming detector drops as too late, found by a batch pass over the stored feed.

A streaming window count drops a row for every window of it that the
watermark has already closed.  The watermark before a row is the largest ts
stored before it, less the delay.  That is the tightest watermark any batch
split can have (a split into bigger batches only lags it), so the rows
reported here are every row any split could drop; with one row per trigger
the report is exact.

Stored order is (file, row index).  The running maximum is computed without a
global sort: rows are cut into fixed chunks of each file, a running max runs
within each chunk, and a running max over the small per-chunk table carries
earlier chunks forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.windows import DETECTOR_WINDOWS, US, Windows, micros, window_ends_us
from tidemark.sources import schemas
from tidemark.sources.tables import table_path

CHUNK_ROWS = 1_000_000


def late_rows(lines: DataFrame, delay_s: int, w: Windows = DETECTOR_WINDOWS) -> DataFrame:
    """(file, row, ts, line, watermark, late_windows) for non-null lines with at least one closed window.

    ``lines`` holds (file, row, ts, line) with (file, row) the stored order;
    null lines advance the watermark but are not reported.
    """
    t = lines.withColumn("_us", micros("ts")).withColumn("_chunk", F.floor(F.col("row") / CHUNK_ROWS))
    in_chunk = Window.partitionBy("file", "_chunk").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("_prior", F.max("_us").over(in_chunk))
    chunks = t.groupBy("file", "_chunk").agg(F.max("_us").alias("_chunk_max"))
    earlier = Window.orderBy("file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select("file", "_chunk", F.max("_chunk_max").over(earlier).alias("_before"))
    t = t.join(carried, ["file", "_chunk"], "left")
    wm = F.greatest("_prior", "_before") - F.lit(delay_s * US)
    ends = window_ends_us("ts", w)
    closed = F.size(F.filter(ends, lambda e: e <= F.col("_wm")))
    return (
        t.withColumn("_wm", wm)
        .where(F.col("line").isNotNull() & F.col("_wm").isNotNull())
        .withColumn("late_windows", closed.cast("int"))
        .where(F.col("late_windows") > 0)
        .select("file", "row", "ts", "line", F.timestamp_micros("_wm").alias("watermark"), "late_windows")
    )


def stored_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, row, ts, line) of a parquet line table, with each row's position in its file."""
    df = spark.read.schema(schemas.LINES).parquet(path)
    return df.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), "ts", "line")


def late_lines(spark: SparkSession, tables_dir: str, delay_s: int = 60) -> DataFrame:
    """Lines a detector with a ``delay_s`` watermark delay would drop, fully or for one of their windows."""
    return late_rows(stored_lines(spark, table_path(tables_dir, "feed_lines")), delay_s)
