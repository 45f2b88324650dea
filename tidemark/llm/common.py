"""Small helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sources.tables import table_path

#: A word: a run of bytes other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: later steps start from the files, not from its plan."""
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def count_words(text: Column) -> Column:
    """Words in a text as a long; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(df: DataFrame, group: str, key: str, value: str, name: str, bits: int = 10) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows of the same ``group`` that come before a row by ``key``.

    ``key`` is a hash spread over all longs.  Its top ``bits`` bits cut each group into that many
    ordered ranges.  Each range is summed, the range totals are added up in order, and a running sum
    inside each range completes the total, so a group of any size is spread over its ranges.
    Rows with equal keys come in any order; ``group`` must not be null.
    """
    ranged = df.withColumn("_range", F.shiftright(key, 64 - bits))
    totals = ranged.groupBy(group, "_range").agg(F.sum(value).alias("_total"))
    ordered = Window.partitionBy(group).orderBy("_range")
    starts = totals.select(group, "_range", (F.sum("_total").over(ordered) - F.col("_total")).alias("_start"))
    inside = Window.partitionBy(group, "_range").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(starts, [group, "_range"])
        .withColumn(name, F.col("_start") + F.sum(value).over(inside) - F.col(value))
        .drop("_range", "_start")
    )
