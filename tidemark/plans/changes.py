"""Change-feed jobs: reading, validating, encoding and exporting the feed.

The export turns every distinct valid message into its change-log line,
writes the text log and a parquet feed, and sets invalid messages aside with
a reason.  The other jobs are the export's stages on their own, reports over
the feed, and the detector run over text derived from the feed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.decode import utf8_text
from tidemark.functions.encode import UPDATE_PREFIX
from tidemark.functions.messages import message_pieces, parse_piece
from tidemark.functions.tokens import tokens
from tidemark.operators import changes as ch
from tidemark.operators import phases, preview
from tidemark.operators.counts import spread
from tidemark.operators.windows import floor_to, micros
from tidemark.plans.detector import detect
from tidemark.session import run_dir
from tidemark.sources.change_log import read_feed, write_change_log
from tidemark.sources.commits import batch_path, write_once
from tidemark.sources.schemas import OPS
from tidemark.sources.tables import read_changes, read_lines, read_raw_cells


def change_source(spark: SparkSession, tables_dir: str, ops=OPS) -> DataFrame:
    """The change feed, one row per distinct valid message of the chosen operations, columns unchanged."""
    return ch.valid_messages(read_changes(spark, tables_dir), ops)


def flatten_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(seq, pos, row_key, family, qualifier, value, ts_ms): one row per cell of each update, in list order."""
    return ch.flatten_cells(read_changes(spark, tables_dir))


def decoded_cells(raw: DataFrame) -> DataFrame:
    """Distinct captured cells with their bytes decoded as UTF-8 (bad sequences become U+FFFD)."""
    return raw.distinct().select(
        "update_id", "pos",
        utf8_text("row_key").alias("row_key"), utf8_text("family").alias("family"),
        utf8_text("qualifier").alias("qualifier"), utf8_text("value").alias("value"), "ts_ms",
    )


def decode_cell_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(update_id, pos, row_key, family, qualifier, value, ts_ms) decoded from the raw byte cells."""
    return decoded_cells(read_raw_cells(spark, tables_dir))


def encode_raw(raw: DataFrame) -> DataFrame:
    """(update_id, line): each captured update as one change-log line, cells in position order.

    Copies of a cell are exact, so one ``collect_set`` per update both removes
    them and gathers the cells, in a single shuffle keyed by update.
    """
    cell = F.struct(
        F.col("pos"),
        F.concat(
            F.lit("Key:"), utf8_text("row_key"), F.lit("|Family:"), utf8_text("family"),
            F.lit("|Qualifier:"), utf8_text("qualifier"), F.lit("|Value:"), utf8_text("value"),
            F.lit("|Timestamp:"), F.col("ts_ms").cast("string"), F.lit("|"),
        ).alias("text"),
    )
    grouped = raw.groupBy("update_id").agg(
        F.array_sort(F.collect_set(cell)).alias("cells"),
        F.max(F.col("value").isNull().cast("int")).alias("_null_value"),
    )
    return grouped.where(F.col("_null_value") == 0).select(
        "update_id", F.concat(F.lit(UPDATE_PREFIX), F.array_join(F.transform("cells", lambda c: c["text"]), "")).alias("line")
    )


def encode_raw_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(update_id, line) for every captured update without a null value."""
    return encode_raw(read_raw_cells(spark, tables_dir))


def encode_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(seq, line) for every valid update message."""
    return ch.encoded(read_changes(spark, tables_dir), ["update"]).select("seq", "line")


def encode_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(seq, op, line) for every row, family and column delete that names its scope."""
    return ch.encoded(read_changes(spark, tables_dir), ch.DELETE_OPS).select("seq", "op", "line")


def encode_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(seq, op, line) for every compare, flush and close marker."""
    return ch.encoded(read_changes(spark, tables_dir), ch.MARKER_OPS).select("seq", "op", "line")


def export(changes: DataFrame, out_dir: str, batch_id: int | None = None) -> dict:
    """Encode ``changes`` once: the text log and parquet feed of valid messages, invalid ones quarantined.

    Writes ``log/``, ``feed/`` and ``quarantine/`` under ``out_dir`` as one batch
    and returns their paths.  The classification is persisted so the feed and
    the quarantine come from one pass over the input.
    """
    classified = ch.classify(changes).persist()
    try:
        paths = {k: os.path.join(out_dir, k) for k in ("log", "feed", "quarantine")}
        valid = classified.where(F.col("reason").isNull()).select("seq", "line")
        bid = write_change_log(valid, paths["log"], paths["feed"], batch_id)
        bad = classified.where(F.col("reason").isNotNull()).select("seq", "op", "reason")
        write_once(bad, batch_path(paths["quarantine"], bid))
    finally:
        classified.unpersist()
    return paths


def change_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_id: int | None = None) -> DataFrame:
    """(seq, line): the parquet feed written by exporting the whole change feed, read back.

    Each run adds a batch under ``out_dir``; one with a ``batch_id`` that is already there adds nothing, so a failed run can be repeated.
    """
    paths = export(read_changes(spark, tables_dir), out_dir or run_dir(spark, "change_export"), batch_id)
    return read_feed(spark, paths["feed"])


def quarantine_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(seq, op, reason): invalid messages written to a side table, read back."""
    path = out_dir or run_dir(spark, "quarantine_changes")
    ch.quarantine(read_changes(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def change_log_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_id: int | None = None) -> DataFrame:
    """(seq, line): encoded messages appended to the text log and the parquet feed, the feed read back.

    A run with a ``batch_id`` that is already under ``out_dir`` adds nothing, so a failed run can be repeated.
    """
    root = out_dir or run_dir(spark, "change_log_sink")
    log = ch.encoded(read_changes(spark, tables_dir)).select("seq", "line")
    write_change_log(log, os.path.join(root, "log"), os.path.join(root, "feed"), batch_id)
    return read_feed(spark, os.path.join(root, "feed"))


def change_batches(spark: SparkSession, tables_dir: str, interval_s: int = 60) -> DataFrame:
    """(batch_start, op, messages, cells): distinct messages and their cells per arrival interval and op."""
    step = interval_s * 1_000_000
    msgs = read_changes(spark, tables_dir).select(
        "seq", "op", floor_to(micros("logged_at"), step).alias("_start"),
        F.coalesce(F.size("cells"), F.lit(0)).alias("_cells"),
    ).distinct()
    return msgs.groupBy("_start", "op").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.greatest("_cells", F.lit(0))).cast("bigint").alias("cells")
    ).select(F.timestamp_micros("_start").alias("batch_start"), "op", "messages", "cells")


def tombstone_scopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(op, row_key, family, qualifier, max_seq, deletes) per delete scope."""
    return ch.tombstone_scopes(read_changes(spark, tables_dir))


def latest_cell_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_key, family, qualifier, value, ts_ms, seq, versions): newest write and write count per cell."""
    w = ch.writes(read_changes(spark, tables_dir)).distinct()
    newest = F.max(F.struct("seq", "ts_ms", "pos", "value")).alias("w")
    return w.groupBy("row_key", "family", "qualifier").agg(newest, F.count(F.lit(1)).alias("versions")).select(
        "row_key", "family", "qualifier", F.col("w.value").alias("value"), F.col("w.ts_ms").alias("ts_ms"),
        F.col("w.seq").alias("seq"), "versions",
    )


def split_messages(lines: DataFrame) -> DataFrame:
    """(ts, line, piece, message): each line cut before every message start."""
    return lines.select("ts", "line", F.posexplode(message_pieces("line")).alias("piece", "message")).select(
        "ts", "line", F.col("piece").cast("int").alias("piece"), "message"
    )


def split_fused_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ts, line, piece, message): received lines cut where messages were fused."""
    return split_messages(read_lines(spark, tables_dir))


def parse_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ts, piece, message, op, row_key, family, qualifier, cells, complete): received text parsed back into messages."""
    pieces = split_messages(read_lines(spark, tables_dir))
    return pieces.select("ts", "piece", "message", parse_piece("message").alias("m")).select(
        "ts", "piece", "message", "m.op", "m.row_key", "m.family", "m.qualifier", "m.cells", "m.complete"
    )


def exported_lines(changes: DataFrame) -> DataFrame:
    """(ts, seq, line): the change log of valid messages, timed by delivery."""
    return ch.encoded(changes, timed=True).select(F.col("logged_at").alias("ts"), "seq", "line")


def export_then_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(token, first_alert_tick, running): the detector over the change log encoded from the feed."""
    return detect(exported_lines(read_changes(spark, tables_dir)))


def export_then_preview(spark: SparkSession, tables_dir: str, interval_s: int = 60, rows: int = 10) -> DataFrame:
    """(batch_end, rank, seq, line): the first encoded lines of each arrival interval, by ts then seq."""
    step = interval_s * 1_000_000
    lines = exported_lines(read_changes(spark, tables_dir)).withColumn("_start", floor_to(micros("ts"), step))
    ranked = preview.first_per_group(lines, "_start", [F.col("ts"), F.col("seq")], rows)
    return ranked.select(F.timestamp_micros(F.col("_start") + F.lit(step)).alias("batch_end"), "rank", "seq", "line")


def hot_row_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(token, first_alert_tick, running): row keys changed too often, by the detector's rules."""
    msgs = read_changes(spark, tables_dir).where(F.col("row_key").isNotNull())
    lines = msgs.select("seq", F.col("logged_at").alias("ts"), F.col("row_key").alias("line")).distinct()
    return detect(lines)


FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999  # years 1 to 9999


def cell_value_lines(changes: DataFrame) -> DataFrame:
    """(seq, pos, ts, line): one line per distinct cell value of the updates, timed by the cell's version.

    ``ts`` is null for a version that is no time of the years 1 to 9999, such as the largest long that stands for "latest".
    """
    cells = changes.where((F.col("op") == "update") & F.col("cells").isNotNull()).select(
        "seq", F.posexplode("cells").alias("pos", "cell")
    )
    lines = cells.where(F.col("cell.value").isNotNull()).select(
        "seq", "pos", F.timestamp_millis(F.when(F.col("cell.ts_ms").between(FIRST_MS, LAST_MS), F.col("cell.ts_ms"))).alias("ts"), F.col("cell.value").alias("line")
    )
    # Copies and the tokens of a cell meet in the same task.
    return spread(lines, "seq", "pos").distinct()


def cell_value_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(token, first_alert_tick, running): frequent tokens of cell values, timed by cell version; versions that are no times are left out."""
    lines = cell_value_lines(read_changes(spark, tables_dir)).where(F.col("ts").isNotNull())
    return detect(lines)


def cell_value_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(token, n, cells): occurrences of each token over distinct cell values, and cells holding it."""
    lines = cell_value_lines(read_changes(spark, tables_dir))
    per_cell = (
        lines.select("seq", "pos", F.explode(tokens("line")).alias("token"))
        .groupBy("seq", "pos", "token")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_cell.groupBy("token").agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("cells"))


def token_counts_per_line(lines: DataFrame, key: str) -> DataFrame:
    """(key, tokens, empty_tokens) per row: token count and empty-token count of its line; a null line gives 0, 0."""
    t = tokens("line")
    null = F.col("line").isNull()
    return lines.select(
        key,
        F.when(null, F.lit(0)).otherwise(F.size(t)).cast("bigint").alias("tokens"),
        F.when(null, F.lit(0)).otherwise(F.size(F.filter(t, lambda x: x == ""))).cast("bigint").alias("empty_tokens"),
    )


STALE_MS = 3_600_000  # a delivered cell version older than this counts as stale


def delivery_lag(spark: SparkSession, tables_dir: str, interval_s: int = 60) -> DataFrame:
    """(batch_start, cells, stale_cells, max_lag_ms, p50_lag_ms, p99_lag_ms) per arrival interval.

    The lag of a written cell is its message's delivery time minus the cell's
    version time.  Copies count once.  Percentiles are approximate (a bounded
    sketch per interval); counts and the maximum are exact.
    """
    step = interval_s * 1_000_000
    cells = ch.writes_timed(read_changes(spark, tables_dir)).distinct()
    lag = (F.unix_millis("logged_at") - F.col("ts_ms")).alias("lag")
    timed = cells.select(floor_to(micros("logged_at"), step).alias("_start"), lag)
    return timed.groupBy("_start").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.col("lag") > F.lit(STALE_MS), 1)).alias("stale_cells"),
        F.max("lag").alias("max_lag_ms"),
        F.percentile_approx("lag", 0.5).alias("p50_lag_ms"),
        F.percentile_approx("lag", 0.99).alias("p99_lag_ms"),
    ).select(F.timestamp_micros("_start").alias("batch_start"), "cells", "stale_cells", "max_lag_ms", "p50_lag_ms", "p99_lag_ms")


def row_activity_phases(spark: SparkSession, tables_dir: str, gap_s: int = 1800) -> DataFrame:
    """(row_key, started_at, ended_at, changes, deletes): each row's phases of activity, separated by quiet times."""
    return phases.activity_phases(read_changes(spark, tables_dir), gap_s)
