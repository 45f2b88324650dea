"""Replica jobs: applying the change feed, rebuilding past states, merging and comparing.

The source state of a table is the feed applied to an empty replica.  The
replica scan is reduced to its current version per cell and compared with it
cell by cell, by row and by family.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.messages import parse_piece
from tidemark.operators import changes as ch
from tidemark.operators import history, repair
from tidemark.operators import replica as rp
from tidemark.operators.as_of import cells_in_force
from tidemark.operators.selection import distinct_quantile
from tidemark.plans.changes import split_messages
from tidemark.session import run_dir
from tidemark.sources import schemas
from tidemark.sources.commits import batch_ids, batch_path, committed, write_once
from tidemark.sources.tables import read_changes, read_lines, read_replica_cells

LAG_FRACTION = 0.95  # a lagging replica has applied this share of the distinct messages


def applied(changes: DataFrame) -> DataFrame:
    """Live cells after applying every write and delete of ``changes``."""
    return rp.apply_changes(ch.writes(changes), ch.tombstones(changes))


def as_of_seq(changes: DataFrame, fraction: float = LAG_FRACTION) -> int | None:
    """The smallest seq such that at least ``fraction`` of the distinct seq values are at most it."""
    return distinct_quantile(changes, "seq", fraction)


def apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_key, family, qualifier, value, ts_ms, seq): the replica implied by the whole feed."""
    return applied(read_changes(spark, tables_dir))


def apply_changes_as_of(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    """The replica as it stood after the messages with seq <= as_of (by default the 95% point)."""
    changes = read_changes(spark, tables_dir)
    cut = as_of if as_of is not None else as_of_seq(changes)
    return applied(changes.where(F.col("seq") <= F.lit(cut)))


def _compared(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = applied(read_changes(spark, tables_dir))
    return rp.compare(source, rp.replica_state(read_replica_cells(spark, tables_dir)))


def compare_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_key, family, qualifier, status, source_value, replica_value) for every cell in either side."""
    return _compared(spark, tables_dir)


def compare_replica_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_key, status, matched, different, missing, extra) per row key."""
    return rp.compare_rows(_compared(spark, tables_dir))


def replica_drift_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(family, status, cells): compared cells counted per family and status."""
    return rp.drift_summary(_compared(spark, tables_dir))


def replica_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_key, cells): the applied replica in wide-row form."""
    return rp.wide_rows(applied(read_changes(spark, tables_dir)))


def replica_lag_diff(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    """Cells a replica stopped at ``as_of`` must change to match the full feed."""
    changes = read_changes(spark, tables_dir)
    cut = as_of if as_of is not None else as_of_seq(changes)
    return rp.diff(applied(changes), applied(changes.where(F.col("seq") <= F.lit(cut))))


MERGED = T.StructType(
    [T.StructField(c, T.StringType()) for c in (*rp.CELL_KEY, "value")] + [T.StructField("ts_ms", T.LongType()), T.StructField("seq", T.LongType())]
)

DELETES = T.StructType([T.StructField(c, T.StringType()) for c in ("op", *rp.CELL_KEY)] + [T.StructField("seq", T.LongType())])


def merge_changes_into_replica(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(row_key, family, qualifier, value, ts_ms, seq): the replica with the feed merged in, written and read back.

    Each run adds a version of the table under ``out_dir``, merged from the newest one there; the first starts
    from the replica scan.  Running it again on the same feed changes nothing.  The newest delete of each scope is kept
    beside the table, so an older write that comes with a later feed stays deleted.
    """
    root = out_dir or run_dir(spark, "merge_changes_into_replica")
    versions = batch_ids(spark, root)
    base = spark.read.schema(MERGED).parquet(batch_path(root, versions[-1])) if versions else read_replica_cells(spark, tables_dir)
    changes = read_changes(spark, tables_dir)
    deletes = os.path.join(root, "deletes")
    # A number of its own also after a run that stopped between the two tables.
    version = max([*versions, *batch_ids(spark, deletes)], default=-1) + 1
    merged, scopes = batch_path(root, version), ch.tombstones(changes)
    if versions and committed(spark, batch_path(deletes, versions[-1])):
        scopes = scopes.unionByName(spark.read.schema(DELETES).parquet(batch_path(deletes, versions[-1])))
    write_once(scopes.groupBy("op", *rp.CELL_KEY).agg(F.max("seq").alias("seq")), batch_path(deletes, version))
    write_once(rp.merge_into(base, ch.writes(changes), spark.read.schema(DELETES).parquet(batch_path(deletes, version))), merged)
    return spark.read.schema(MERGED).parquet(merged)


def cell_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_key, family, qualifier, value, ts_ms, from_seq, to_seq, ended_by): every value a cell held, and for how long."""
    changes = read_changes(spark, tables_dir)
    return history.cell_history(ch.writes(changes), ch.tombstones(changes))


def compact_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The change feed without superseded writes and deletes, written as a table that the other jobs can read."""
    changes = read_changes(spark, tables_dir)
    path = out_dir or run_dir(spark, "compact_changes")
    history.compacted(changes, ch.writes(changes), ch.tombstones(changes)).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schemas.CHANGES).parquet(path)


def restore_from_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_key, family, qualifier, value, ts_ms, received_at): the table rebuilt from the received change-log text.

    Messages are ordered by time, then text of their line, then place in it.  Incomplete updates count with the cells
    they still show; incomplete deletes do not count.
    """
    pieces = split_messages(read_lines(spark, tables_dir))
    messages = pieces.select(F.struct("ts", "line", "piece").alias("seq"), parse_piece("message").alias("m")).select("seq", "m.*")
    cells = messages.where("op = 'update'").select("seq", "row_key", F.posexplode("cells").alias("pos", "cell"))
    writes = cells.select("row_key", "cell.*", "seq", "pos")
    live = rp.apply_changes(writes, ch.tombstones(messages.where("complete")))
    return live.select(*rp.CELL_KEY, "value", "ts_ms", F.col("seq.ts").alias("received_at"))


def replica_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(family, cells, behind, ahead, max_lag_ms, avg_lag_ms): how far differing replica cells lag the feed."""
    source = applied(read_changes(spark, tables_dir))
    return rp.staleness(source, rp.replica_state(read_replica_cells(spark, tables_dir)))


def repair_replica(spark: SparkSession, tables_dir: str, out_dir: str | None = None, ranges: int = 256) -> DataFrame:
    """(op, row_key, family, qualifier, cells): the change messages that bring the replica to the state the feed implies.

    Writes ``ranges``, the key ranges that differ, and ``messages`` under ``out_dir``.  Only those ranges are compared cell by cell.
    """
    root = out_dir or run_dir(spark, "repair_replica")
    changes = read_changes(spark, tables_dir)
    source, replica = applied(changes), rp.replica_state(read_replica_cells(spark, tables_dir))
    starts = repair.range_starts(changes, ranges)
    report = os.path.join(root, "ranges")
    repair.differing_ranges(source, replica, starts).write.mode("errorifexists").parquet(report)
    differ = [r["range"] for r in spark.read.parquet(report).select("range").collect()]
    messages = repair.repair_messages(*(repair.in_ranges(side, starts, differ) for side in (source, replica)))
    path = os.path.join(root, "messages")
    messages.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def column_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(family, qualifier, cells, distinct_values, numeric_values, last_ts_ms): the columns that live cells have, and how they are filled."""
    return rp.column_catalog(applied(read_changes(spark, tables_dir)))


def values_at_arrival(spark: SparkSession, tables_dir: str, bucket_s: int = 300) -> DataFrame:
    """(ts, row_key, family, qualifier, value, known_value, known_seq): each received write with what its cell held when the line arrived.

    Writes come from the text feed, what was known from the messages of the change feed that had been delivered by then.
    """
    pieces = split_messages(read_lines(spark, tables_dir))
    updates = pieces.select("ts", parse_piece("message").alias("m")).where("m.op = 'update'").select("ts", "m.row_key", F.explode("m.cells").alias("c"))
    # Each lookup reads the received writes again; parsing the text takes far longer than reading them back.
    path = run_dir(spark, "values_at_arrival")
    updates.select("row_key", "c.family", "c.qualifier", "c.value", F.col("ts").alias("at")).write.parquet(path)
    received = spark.read.parquet(path)
    changes = read_changes(spark, tables_dir).withColumnRenamed("logged_at", "at")
    known = cells_in_force(received, ch.writes(changes, "at"), ch.tombstones(changes, "at"), bucket_s)
    return known.select(F.col("at").alias("ts"), *rp.CELL_KEY, "value", "known_value", "known_seq")
