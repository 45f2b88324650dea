"""What became of each write and delete of a change feed: cell histories and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.replica import CELL_KEY, cell_states, newest_tombstones
from tidemark.operators.windows import floor_to

SEQS_PER_CHUNK = 1_000_000


def cell_history(writes: DataFrame, tombstones: DataFrame) -> DataFrame:
    """(row_key, family, qualifier, value, ts_ms, from_seq, to_seq, ended_by): every write and the message that ended it.

    A write ends with the next write to its cell or the next tombstone that covers it; ``to_seq`` and ``ended_by``
    are null while it is current.  Of a column repeated in one update, the highest ts_ms counts, then the later position.
    """
    newest = F.max(F.struct("ts_ms", "pos", "value")).alias("w")
    history = writes.groupBy(*CELL_KEY, "seq").agg(newest).select(*CELL_KEY, "seq", F.col("w.value").alias("value"), F.col("w.ts_ms").alias("ts_ms"))
    rewrites = writes.select(*CELL_KEY, "seq", F.lit("update").alias("op"))
    deletes = {op: tombstones.where(F.col("op") == op) for op in ("delete_row", "delete_family", "delete_column")}
    cell_events = rewrites.unionByName(deletes["delete_column"].select(*CELL_KEY, "seq", "op"))
    history = _with_next(history, writes, cell_events, CELL_KEY, "_cell")
    history = _with_next(history, writes, deletes["delete_family"], CELL_KEY[:2], "_family")
    history = _with_next(history, writes, deletes["delete_row"], CELL_KEY[:1], "_row")
    end = F.least("_cell", "_family", "_row")
    return history.select(*CELL_KEY, "value", "ts_ms", F.col("seq").alias("from_seq"), end["seq"].alias("to_seq"), end["op"].alias("ended_by"))


def _with_next(history: DataFrame, writes: DataFrame, events: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``history`` with ``name``: (seq, op) of the first of ``events`` on the same ``keys`` with a higher seq, or null.

    Keys are cut into chunks of ``seq``, so that a hot key is spread over tasks.  A table with one row per key and
    chunk hands the first event of later chunks back to earlier ones.
    """
    chunk = floor_to(F.col("seq"), SEQS_PER_CHUNK).alias("_chunk")
    marks = events.select(*keys, "seq", chunk, F.struct("seq", "op").alias("_event"))
    both = history.select("*", chunk, F.lit(True).alias("_kept")).unionByName(marks, allowMissingColumns=True)
    higher = Window.partitionBy(*keys, "_chunk").orderBy(F.desc("seq")).rangeBetween(Window.unboundedPreceding, -1)
    inside = both.withColumn("_inside", F.min("_event").over(higher)).where("_kept")

    chunks = writes.select(*keys, chunk).unionByName(marks.select(*keys, "_chunk", "_event"), allowMissingColumns=True)
    firsts = chunks.groupBy(*keys, "_chunk").agg(F.min("_event").alias("_first"))
    later = Window.partitionBy(*keys).orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    carried = firsts.select(*keys, "_chunk", F.min("_first").over(later).alias("_later")).where(F.col("_later").isNotNull())
    joined = inside.join(carried, [*keys, "_chunk"], "left")
    return joined.select(*history.columns, F.coalesce("_inside", "_later").alias(name))


def compacted(changes: DataFrame, writes: DataFrame, tombstones: DataFrame) -> DataFrame:
    """``changes`` without the writes and deletes that later messages supersede, one row per message with anything left.

    A write goes when its cell is written or deleted later.  A delete goes when a later one covers its whole
    scope, and a column delete also when its column is written later.  Merging the result into any older
    replica gives the same cells as merging the whole feed.
    """
    states = cell_states(writes, tombstones)
    wider = F.greatest("_del_fam", "_del_row")

    def after(seq, *others):
        """Whether ``seq`` is set and higher than all the others that are set."""
        return seq.isNotNull() & F.coalesce(seq > F.greatest(*others, F.lit(None).cast("bigint")), F.lit(True))

    alive = states.where(after(F.col("w.seq"), F.col("_del_col"), wider))
    cell = F.struct("w.pos", F.struct("family", "qualifier", "w.value", "w.ts_ms").alias("cell"))
    # One update's cells: bounded by the message they came from.
    updates = alive.groupBy(F.col("w.seq").alias("seq")).agg(F.array_sort(F.collect_list(cell)).alias("_left"))
    rows, families = newest_tombstones(tombstones)
    deletes = (
        states.where(after(F.col("_del_col"), F.col("w.seq"), wider)).select(F.col("_del_col").alias("seq"))
        .union(families.join(rows, "row_key", "left").where(after(F.col("_del_fam"), F.col("_del_row"))).select("_del_fam"))
        .union(rows.select("_del_row"))
    )
    left = updates.unionByName(deletes, allowMissingColumns=True)
    messages = changes.drop("cells").distinct().join(left, "seq")
    columns = [F.transform("_left", lambda c: c["cell"]).alias(c) if c == "cells" else F.col(c) for c in changes.columns]
    return messages.select(*columns)
