"""The frequency detector over a folder of plain text logs, each line timed by its arrival.

All lines of a micro-batch arrive at the time of the batch, so no line is ever
late and no watermark is needed.  Each batch appends its token counts to a table
of its own; totals and alerts are read from all batches together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import counts
from tidemark.operators.windows import Windows
from tidemark.session import run_dir
from tidemark.sources.commits import read_batches
from tidemark.sources.growing_logs import SCHEMA, growing_lines
from tidemark.streaming.common import apply_trigger, finish, interval, write_batch

ARRIVALS = T.StructType([T.StructField("token", T.StringType()), T.StructField("_bucket", T.LongType()), T.StructField("c", T.LongType())])


def start_text_logs(spark: SparkSession, logs_dir: str, root: str, w: Windows, trigger: dict | None = None, growing: bool = False):
    """Count the tokens of every log line once, as files arrive or, with ``growing``, as lines are appended; goes on from ``root`` after a stop."""
    lines = growing_lines(spark, logs_dir) if growing else spark.readStream.text(logs_dir).withColumnRenamed("value", "line")
    lines = lines.select(F.current_timestamp().alias("ts"), "line")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(counts.bucket_counts(batch, w), _arrivals(root, w), batch_id)

    writer = lines.writeStream.option("checkpointLocation", os.path.join(root, "checkpoint")).foreachBatch(sink)
    return apply_trigger(writer, trigger).start()


def _arrivals(root: str, w: Windows) -> str:
    return os.path.join(root, f"arrivals_{w.slide_s}s")


def read_text_alerts(spark: SparkSession, root: str, w: Windows, threshold: int) -> DataFrame:
    """(token, first_alert_tick, running) of all lines counted so far, those in windows that are still open included."""
    running = counts.running_totals_from_buckets(read_batches(spark, _arrivals(root, w), ARRIVALS), w)
    return counts.first_alerts(running.select("token", F.timestamp_micros("_tick").alias("tick"), "running"), threshold)


def watch_text_logs(spark: SparkSession, logs_dir: str, root: str | None = None, window_s: int = 10, slide_s: int = 5,
                    threshold: int = 10, every_s: int | None = None, growing: bool = False) -> DataFrame:
    """(token, first_alert_tick, running): frequent tokens of the text logs in a folder.

    Reads what is there and stops; a later run with the same ``root`` and slide reads only new files.  With ``every_s`` it
    looks for new files at that interval until the query is stopped.  With ``growing``, lines appended to files that were read
    before count too (see ``tidemark.sources.growing_logs``); a ``root`` stays with the choice it began with.
    """
    root, w = root or run_dir(spark, "watch_text_logs"), Windows(window_s, slide_s)
    start_text_logs(spark, logs_dir, root, w, interval(every_s), growing).awaitTermination()
    return read_text_alerts(spark, root, w, threshold)


def start_following(spark: SparkSession, logs_dir: str, out_path: str, checkpoint: str, trigger: dict | None = None):
    """Append every finished line of the growing logs in a folder once to the parquet table at ``out_path``."""
    writer = growing_lines(spark, logs_dir).writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


def follow_growing_log(spark: SparkSession, logs_dir: str, root: str | None = None, every_s: int | None = None) -> DataFrame:
    """(log, start, line): every finished line of the logs in a folder, with its position in its log.

    Takes in what was appended since the last run with the same ``root`` and stops; with ``every_s`` it looks for new lines at that
    interval until the query is stopped.
    """
    root = root or run_dir(spark, "follow_growing_log")
    lines = os.path.join(root, "lines")
    finish(start_following(spark, logs_dir, lines, os.path.join(root, "checkpoint"), interval(every_s)))
    return spark.read.schema(SCHEMA).parquet(lines)
