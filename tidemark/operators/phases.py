"""Phases of activity: changes to one row that follow each other without a long gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.changes import DELETE_OPS, valid_messages
from tidemark.operators.windows import US, micros

ROW_OPS = ("update", *DELETE_OPS)


def row_changes(messages: DataFrame) -> DataFrame:
    """(row_key, at, deletes): when each update or delete of a row came, with 1 in ``deletes`` for a delete."""
    return messages.where(F.col("op").isin(*ROW_OPS)).select("row_key", F.col("logged_at").alias("at"), (F.col("op") != "update").cast("long").alias("deletes"))


def activity_phases(messages: DataFrame, gap_s: int = 1800) -> DataFrame:
    """(row_key, started_at, ended_at, changes, deletes) of each phase; neighbouring changes less than ``gap_s`` apart belong together.

    Changes in one stretch of that length always do, so each task first merges them to one row per row key and stretch; what is
    left of a busy row is bounded by the time span over the gap.
    """
    gap = F.lit(gap_s * US)
    timed = row_changes(valid_messages(messages, ROW_OPS)).withColumn("_at", micros("at"))
    parts = timed.groupBy("row_key", F.floor(F.col("_at") / gap).alias("_part")).agg(
        F.min("_at").alias("_from"), F.max("_at").alias("_to"), F.count("*").alias("changes"), F.sum("deletes").alias("deletes"))
    in_order = Window.partitionBy("row_key").orderBy("_part")
    starts = F.coalesce((F.col("_from") - F.lag("_to").over(in_order) >= gap).cast("int"), F.lit(1))
    numbered = parts.withColumn("_starts", starts).withColumn("_phase", F.sum("_starts").over(in_order))
    return numbered.groupBy("row_key", "_phase").agg(
        F.timestamp_micros(F.min("_from")).alias("started_at"), F.timestamp_micros(F.max("_to")).alias("ended_at"),
        F.sum("changes").alias("changes"), F.sum("deletes").alias("deletes")).drop("_phase")


def closed_phases(messages: DataFrame, gap_s: int = 1800) -> DataFrame:
    """The same phases over a stream of distinct valid messages with a watermark on logged_at, each once no change can extend it any more."""
    # A session window also takes in a row that comes exactly at its end.
    phase = F.session_window("at", f"{gap_s * US - 1} microseconds").alias("phase")
    return row_changes(messages).groupBy("row_key", phase).agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count("*").alias("changes"), F.sum("deletes").alias("deletes")).drop("phase")
