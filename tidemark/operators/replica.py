"""Applying a change feed to a replica, and comparing replicas.

Per cell the write with the highest (seq, ts_ms, list position) wins; it
survives unless a row, family or column tombstone covering it has a higher seq.
Writes are reduced to one winner per cell with a partial aggregate (max of a
struct), so a hot row shrinks to one row per column before the shuffle; column
tombstones share that aggregate.  Row and family tombstones are reduced to their
newest seq and joined back; at run time adaptive execution broadcasts such a
table only when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["row_key", "family", "qualifier"]
STATUSES = ("match", "different", "missing", "extra")


def newest_tombstones(tombstones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Newest tombstone seq per row, and per (row, family)."""
    rows = tombstones.where(F.col("op") == "delete_row").groupBy("row_key").agg(F.max("seq").alias("_del_row"))
    families = tombstones.where(F.col("op") == "delete_family").groupBy("row_key", "family").agg(F.max("seq").alias("_del_fam"))
    return rows, families


def cell_states(writes: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Each cell that a write or a column delete names: its winning write ``w`` and the newest tombstones that cover it.

    ``w`` holds (seq, ts_ms, pos, value); ``_del_col``, ``_del_fam`` and ``_del_row`` hold seqs.  All are null where there is none.
    """
    written = writes.select(*CELL_KEY, F.struct("seq", "ts_ms", "pos", "value").alias("w"))
    deleted = tombstones.where(F.col("op") == "delete_column").select(*CELL_KEY, F.col("seq").alias("_del_col"))
    cells = written.unionByName(deleted, allowMissingColumns=True).groupBy(*CELL_KEY).agg(F.max("w").alias("w"), F.max("_del_col").alias("_del_col"))
    rows, families = newest_tombstones(tombstones)
    return cells.join(families, ["row_key", "family"], "left").join(rows, "row_key", "left")


def live_cells(writes: DataFrame, tombstones: DataFrame) -> DataFrame:
    """The ``cell_states`` whose winning write no newer tombstone covers."""
    deleted = F.greatest("_del_col", "_del_fam", "_del_row")
    alive = F.col("w").isNotNull() & (deleted.isNull() | (F.col("w.seq") > deleted))
    return cell_states(writes, tombstones).where(alive)


def apply_changes(writes: DataFrame, tombstones: DataFrame) -> DataFrame:
    """(row_key, family, qualifier, value, ts_ms, seq): live cells after all writes and deletes.

    ``seq`` can be of any type that sorts in the order of the messages.
    """
    return live_cells(writes, tombstones).select(*CELL_KEY, "w.value", "w.ts_ms", "w.seq")


def replica_state(replica_cells: DataFrame) -> DataFrame:
    """(row_key, family, qualifier, value, ts_ms): the current version of each replica cell (highest ts_ms)."""
    cur = F.max(F.struct("ts_ms", "value")).alias("c")
    return replica_cells.groupBy(*CELL_KEY).agg(cur).select(*CELL_KEY, F.col("c.value").alias("value"), F.col("c.ts_ms").alias("ts_ms"))


def compare(source: DataFrame, replica: DataFrame) -> DataFrame:
    """(row_key, family, qualifier, status, source_value, replica_value) for every cell in either side."""
    s = source.select(*CELL_KEY, F.col("value").alias("source_value"), F.lit(True).alias("_s"))
    r = replica.select(*CELL_KEY, F.col("value").alias("replica_value"), F.lit(True).alias("_r"))
    j = s.join(r, CELL_KEY, "full")
    status = (
        F.when(F.col("_s").isNull(), F.lit("extra"))
        .when(F.col("_r").isNull(), F.lit("missing"))
        .when(F.col("source_value") == F.col("replica_value"), F.lit("match"))
        .otherwise(F.lit("different"))
    )
    return j.select(*CELL_KEY, status.alias("status"), "source_value", "replica_value")


def compare_rows(cell_status: DataFrame) -> DataFrame:
    """(row_key, status, matched, different, missing, extra) per row key."""
    def n(label):
        return F.count(F.when(F.col("status") == label, 1))

    agg = cell_status.groupBy("row_key").agg(
        n("match").alias("matched"), n("different").alias("different"), n("missing").alias("missing"), n("extra").alias("extra"),
        F.count(F.lit(1)).alias("_all"),
    )
    status = (
        F.when(F.col("missing") == F.col("_all"), F.lit("missing"))
        .when(F.col("extra") == F.col("_all"), F.lit("extra"))
        .when(F.col("matched") == F.col("_all"), F.lit("match"))
        .otherwise(F.lit("different"))
    )
    return agg.select("row_key", status.alias("status"), "matched", "different", "missing", "extra")


def drift_summary(cell_status: DataFrame) -> DataFrame:
    """(family, status, cells) counts of compared cells."""
    return cell_status.groupBy("family", "status").agg(F.count(F.lit(1)).alias("cells"))


def wide_rows(cells: DataFrame) -> DataFrame:
    """(row_key, cells): each row's live cells as (family, qualifier, value, ts_ms), by family then qualifier."""
    return cells.groupBy("row_key").agg(
        F.array_sort(F.collect_list(F.struct("family", "qualifier", "value", "ts_ms"))).alias("cells")
    )


BEFORE_ALL = -(2**63)  # the seq of cells that are older than every message


def merge_into(base: DataFrame, writes: DataFrame, tombstones: DataFrame) -> DataFrame:
    """The replica ``base`` (row_key, family, qualifier, value, ts_ms, perhaps seq) with the changes merged in.

    Base cells count as writes: those of an earlier merge at their ``seq``, all others before every message.
    The highest ts_ms of a base cell counts.  Output ``seq`` is null for a cell that no message wrote.
    Merging the same changes again gives the same table.
    """
    seq = F.coalesce("seq", F.lit(BEFORE_ALL)) if "seq" in base.columns else F.lit(BEFORE_ALL)
    held = base.select(*CELL_KEY, "value", "ts_ms", seq.alias("seq"), F.lit(-1).alias("pos"))
    merged = apply_changes(held.unionByName(writes), tombstones)
    return merged.withColumn("seq", F.when(F.col("seq") != F.lit(BEFORE_ALL), F.col("seq")))


def diff(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Cells where the replica differs from the source: status different, missing or extra."""
    return compare(source, replica).where(F.col("status") != "match")


def staleness(source: DataFrame, replica: DataFrame) -> DataFrame:
    """(family, cells, behind, ahead, max_lag_ms, avg_lag_ms) over cells both sides hold with different values.

    ``lag`` is the source version's ts_ms minus the replica version's: positive
    when the replica holds an older write, negative when it holds a newer one.
    """
    s = source.select(*CELL_KEY, F.col("value").alias("_sv"), F.col("ts_ms").alias("_sts"))
    r = replica.select(*CELL_KEY, F.col("value").alias("_rv"), F.col("ts_ms").alias("_rts"))
    lag = (F.col("_sts") - F.col("_rts")).alias("_lag")
    diff = s.join(r, CELL_KEY).where(F.col("_sv") != F.col("_rv")).select("family", lag)
    return diff.groupBy("family").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.col("_lag") > 0, 1)).alias("behind"),
        F.count(F.when(F.col("_lag") < 0, 1)).alias("ahead"),
        F.max("_lag").alias("max_lag_ms"),
        F.avg("_lag").alias("avg_lag_ms"),
    )


PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def column_catalog(cells: DataFrame) -> DataFrame:
    """(family, qualifier, cells, distinct_values, numeric_values, last_ts_ms) of each column that a live cell has.

    Equal values are merged first, so a column with very many cells is spread over its values.
    """
    values = cells.groupBy("family", "qualifier", "value").agg(F.count("*").alias("n"), F.max("ts_ms").alias("last"))
    return values.groupBy("family", "qualifier").agg(
        F.sum("n").alias("cells"), F.count("*").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").rlike(PLAIN_NUMBER), F.col("n"))), F.lit(0)).alias("numeric_values"), F.max("last").alias("last_ts_ms"))
