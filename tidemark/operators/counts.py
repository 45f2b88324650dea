"""Token counts per window and running totals per token.

Plan shape, chosen for skewed feeds: tokens are first counted per
(token, slide bucket) with a partial aggregate before the shuffle, so a hot
token collapses to one row per bucket per task.  The bucket counts are then
hash-partitioned by token once and sorted once; window counts and running
totals both follow from that order.  A token's partition holds two rows per
bucket at most, bounded by the time span rather than by the token's frequency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.tokens import tokens
from tidemark.operators.windows import DETECTOR_WINDOWS, Windows, bucket_end_us, window_ends_us


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` into as many tasks as the session's shuffle setting says.

    For steps whose rows grow to many times their shuffled size: Spark would merge partitions that are small when shuffled.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def token_rows(lines: DataFrame, line: str = "line", ts: str = "ts") -> DataFrame:
    """One row per token occurrence: (ts, token).  Null lines give none."""
    return lines.where(F.col(line).isNotNull()).select(ts, F.explode(tokens(line)).alias("token"))


def token_totals(lines: DataFrame, line: str = "line") -> DataFrame:
    """(token, n): occurrences of each token over all lines."""
    return (
        lines.where(F.col(line).isNotNull())
        .select(F.explode(tokens(line)).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def window_counts(lines: DataFrame, w: Windows = DETECTOR_WINDOWS, ts: str = "ts", line: str = "line") -> DataFrame:
    """(tick, token, n): occurrences of each token in each window, n > 0.

    One shuffle: every occurrence is spread over its windows and counted with a
    partial aggregate on (tick, token).
    """
    occ = token_rows(lines, line, ts)
    return (
        occ.select(F.explode(window_ends_us(ts, w)).alias("_tick"), "token")
        .groupBy("_tick", "token")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.timestamp_micros("_tick").alias("tick"), "token", "n")
    )


def bucket_counts(lines: DataFrame, w: Windows = DETECTOR_WINDOWS, ts: str = "ts", line: str = "line") -> DataFrame:
    """(token, _bucket, c): occurrences per token per slide bucket."""
    occ = token_rows(lines, line, ts)
    return (
        occ.select("token", bucket_end_us(ts, w).alias("_bucket"))
        .groupBy("token", "_bucket")
        .agg(F.count(F.lit(1)).alias("c"))
    )


def running_totals_from_buckets(buckets: DataFrame, w: Windows = DETECTOR_WINDOWS) -> DataFrame:
    """(token, _tick, n, running) from per-bucket counts, n > 0; hash-partitioned by token.

    A bucket's count enters the window count at its own tick and leaves it one window length later.  Between such
    steps the window count stays the same and the running total rises by it at every tick.
    """
    buckets = spread(buckets, "token")
    # Ticks are numbered by slides since the epoch.
    first = F.floor(F.col("_bucket") / F.lit(w.slide_us))
    steps = buckets.select("token", F.explode(F.array(F.struct(first.alias("_at"), F.col("c").alias("_by")),
                                                      F.struct((first + F.lit(w.per_row)).alias("_at"), (-F.col("c")).alias("_by")))).alias("s"))
    by_token = Window.partitionBy("token").orderBy("_at")
    levels = steps.select("token", "s.*").select(
        "token", "_at", F.lead("_at").over(by_token).alias("_next"),
        F.sum("_by").over(by_token).alias("n"), F.sum(F.col("_by") * F.col("_at")).over(by_token).alias("_weighted"))
    levels = levels.where((F.col("n") > 0) & (F.col("_next") > F.col("_at")))
    ticks = levels.select("token", F.explode(F.sequence(F.col("_at"), F.col("_next") - 1)).alias("_t"), "n", "_weighted")
    running = F.col("n") * (F.col("_t") + 1) - F.col("_weighted")
    return ticks.select("token", (F.col("_t") * F.lit(w.slide_us)).alias("_tick"), "n", running.alias("running"))


def running_totals(lines: DataFrame, w: Windows = DETECTOR_WINDOWS, ts: str = "ts", line: str = "line") -> DataFrame:
    """(tick, token, n, running): each window count and the token's total over ticks up to it."""
    r = running_totals_from_buckets(bucket_counts(lines, w, ts, line), w)
    return r.select(F.timestamp_micros("_tick").alias("tick"), "token", "n", "running")


def running_from_window_counts(counts: DataFrame) -> DataFrame:
    """Running totals over an existing (tick, token, n) table, e.g. closed windows of a stream."""
    by_token = Window.partitionBy("token").orderBy("tick").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("running", F.sum("n").over(by_token))


def threshold_filter(running: DataFrame, threshold: int = 10) -> DataFrame:
    """Rows whose running total is strictly above the threshold."""
    return running.where(F.col("running") > F.lit(threshold))


def first_alerts(running: DataFrame, threshold: int = 10) -> DataFrame:
    """(token, first_alert_tick, running): first tick above the threshold and the final total.

    Totals never fall, so the final total is the largest; grouping by token
    reuses the running sum's partitioning.
    """
    return (
        threshold_filter(running, threshold)
        .groupBy("token")
        .agg(F.min("tick").alias("first_alert_tick"), F.max("running").alias("running"))
    )


def bursts(lines: DataFrame, w: Windows = DETECTOR_WINDOWS, threshold: int = 10) -> DataFrame:
    """(token, first_tick, last_tick, peak): each longest run of consecutive ticks with window counts above the threshold."""
    high = running_totals_from_buckets(bucket_counts(lines, w), w).where(F.col("n") > F.lit(threshold))
    # Consecutive ticks rise in step with their row number, so the difference names the run.
    place = F.row_number().over(Window.partitionBy("token").orderBy("_tick"))
    runs = high.withColumn("_run", F.col("_tick") - place.cast("bigint") * F.lit(w.slide_us))
    return runs.groupBy("token", "_run").agg(F.min("_tick").alias("_from"), F.max("_tick").alias("_to"), F.max("n").alias("peak")).select(
        "token", F.timestamp_micros("_from").alias("first_tick"), F.timestamp_micros("_to").alias("last_tick"), "peak"
    )
