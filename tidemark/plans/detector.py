"""Token-frequency detector jobs over the line feed.

The detector splits each line into tokens, counts every token in 10 s windows
every 5 s, adds each window's count to the token's permanent running total and
reports totals strictly above 10.  Windows overlap, so every occurrence adds 2
to its token's final total: six occurrences alert, five do not, however far
apart.  Totals never fall, so an alert never clears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.tokens import tokens
from tidemark.operators import counts, preview, sketch, state, templates
from tidemark.operators.windows import DETECTOR_WINDOWS, Windows, floor_to, micros, sliding_windows as assign_windows, tumbling_batches as batch_lines
from tidemark.session import run_dir
from tidemark.sources.commits import committed
from tidemark.sources.tables import read_lines

THRESHOLD = 10  # alert when a running total is strictly above this
ALERT_PREFIX = "anomaly detected on "  # text of an alert, followed by the token


def detect(lines: DataFrame, w: Windows = DETECTOR_WINDOWS, threshold: int = THRESHOLD) -> DataFrame:
    """(token, first_alert_tick, running) for every token whose running total passes the threshold."""
    return counts.first_alerts(counts.running_totals(lines, w), threshold)


def _running_us(lines: DataFrame, w: Windows) -> DataFrame:
    return counts.running_totals_from_buckets(counts.bucket_counts(lines, w), w)


def _alert_history(lines: DataFrame, w: Windows, threshold: int) -> DataFrame:
    alerting = state.alerting_suffix(_running_us(lines, w), threshold)
    return state.expand_to_ticks(alerting, state.last_tick_of(lines, w), w)


# ---- jobs of (spark, tables_dir) ----------------------------------------------------------


def line_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every received line with its arrival time; null lines dropped."""
    return read_lines(spark, tables_dir)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ts, line, tokens) for every non-null line, split exactly as the detector splits."""
    lines = read_lines(spark, tables_dir)
    return lines.select("ts", "line", tokens("line").alias("tokens"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(token, n): occurrences of each token over the whole feed."""
    return counts.token_totals(read_lines(spark, tables_dir))


def tumbling_batches(spark: SparkSession, tables_dir: str, interval_s: int = 60) -> DataFrame:
    """(batch_start, batch_end, lines): lines per epoch-aligned arrival interval."""
    return batch_lines(read_lines(spark, tables_dir), interval_s)


def sliding_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(window_start, window_end, ts, line): each line in both 10 s windows that hold it."""
    return assign_windows(read_lines(spark, tables_dir), DETECTOR_WINDOWS)


def window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tick, token, n): token occurrences per 10 s window every 5 s."""
    return counts.window_counts(read_lines(spark, tables_dir))


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tick, token, n, running): window counts and each token's running total."""
    return counts.running_totals(read_lines(spark, tables_dir))


def threshold_filter(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """(tick, token, running): running totals strictly above the threshold."""
    r = counts.running_totals(read_lines(spark, tables_dir))
    return counts.threshold_filter(r, threshold).select("tick", "token", "running")


def anomaly_detector(spark: SparkSession, tables_dir: str, window_s: int = 10, slide_s: int = 5, threshold: int = THRESHOLD) -> DataFrame:
    """(token, first_alert_tick, running): the detector over the whole line feed."""
    return detect(read_lines(spark, tables_dir), Windows(window_s, slide_s), threshold)


def token_bursts(spark: SparkSession, tables_dir: str, window_s: int = 10, slide_s: int = 5, threshold: int = THRESHOLD) -> DataFrame:
    """(token, first_tick, last_tick, peak): alerts that clear, by the count of each window alone."""
    return counts.bursts(read_lines(spark, tables_dir), Windows(window_s, slide_s), threshold)


def anomaly_detector_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detector with 5 s windows every 5 s, so each occurrence counts once."""
    return detect(read_lines(spark, tables_dir), Windows(5, 5))


def state_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tick, token, running) for every known token at every tick up to the last, idle ticks included."""
    lines = read_lines(spark, tables_dir)
    return state.expand_to_ticks(_running_us(lines, DETECTOR_WINDOWS), state.last_tick_of(lines), DETECTOR_WINDOWS)


def alert_history(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """(tick, token, running) for every alert at every tick."""
    return _alert_history(read_lines(spark, tables_dir), DETECTOR_WINDOWS, threshold)


def alert_rows(history: DataFrame) -> DataFrame:
    return history.select("tick", "token", F.concat(F.lit(ALERT_PREFIX), "token").alias("message"))


def alert_messages(spark: SparkSession, tables_dir: str, alerts_path: str | None = None) -> DataFrame:
    """(tick, token, message): every alert appended to an alert table that does not have it yet, the table read back."""
    path = alerts_path or run_dir(spark, "alert_messages")
    alerts = alert_rows(_alert_history(read_lines(spark, tables_dir), DETECTOR_WINDOWS, THRESHOLD))
    if alerts_path and committed(spark, path):
        alerts = alerts.join(spark.read.parquet(path), ["tick", "token"], "left_anti")
    alerts.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def alert_preview(spark: SparkSession, tables_dir: str, rows: int = 10) -> DataFrame:
    """(tick, rank, token, running): the first alerts of each tick in token order, as a printout shows them."""
    lines = read_lines(spark, tables_dir)
    return state.first_alerts_per_tick(_running_us(lines, DETECTOR_WINDOWS), state.last_tick_of(lines), DETECTOR_WINDOWS, THRESHOLD, rows)


def state_size_per_tick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tick, tokens, counted, alerting): size of the detector's state at every tick."""
    lines = read_lines(spark, tables_dir)
    return state.state_size(_running_us(lines, DETECTOR_WINDOWS), state.last_tick_of(lines), DETECTOR_WINDOWS, THRESHOLD)


def approx_detect(lines: DataFrame, w: Windows = DETECTOR_WINDOWS, threshold: int = THRESHOLD,
                  epsilon: float = 0.001, delta: float = 0.01) -> DataFrame:
    """(token, running): estimated final totals from a count-min sketch; no token above the threshold is missed.

    Each occurrence weighs ``size / slide`` (its number of windows).  Tokens are
    probed against the sketch before any shuffle, so only candidates whose
    estimate passes the threshold are deduplicated.
    """
    width, depth = sketch.dimensions(epsilon, delta)
    occ = counts.token_rows(lines).select("token")
    weighted = occ.select("token", F.lit(w.per_row).cast("bigint").alias("weight"))
    counters = sketch.build(weighted, width, depth)
    est = sketch.estimate(F.col("token"), counters)
    return occ.select("token", est.alias("running")).where(F.col("running") > F.lit(threshold)).distinct()


def approx_anomaly_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(token, running): sketch-estimated final totals of every token that may pass the threshold."""
    return approx_detect(read_lines(spark, tables_dir))


def feed_preview(spark: SparkSession, tables_dir: str, interval_s: int = 60, rows: int = 10) -> DataFrame:
    """(batch_end, rank, ts, line): the first lines of each arrival interval, ordered by ts then line."""
    step = interval_s * 1_000_000
    lines = read_lines(spark, tables_dir).withColumn("_start", floor_to(micros("ts"), step))
    ranked = preview.first_per_group(lines, "_start", [F.col("ts"), F.col("line")], rows)
    return ranked.select(F.timestamp_micros(F.col("_start") + F.lit(step)).alias("batch_end"), "rank", "ts", "line")


def line_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ts, line, template): every line of the feed with its fixed words, and * where lines of its kind vary."""
    return templates.line_templates(read_lines(spark, tables_dir))
