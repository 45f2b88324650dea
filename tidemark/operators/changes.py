"""Change-feed transforms: copies, validity, encoding, flattening and tombstones.

A message may be delivered twice; a copy repeats its row exactly, so keeping
distinct rows of any projection that includes ``seq`` keeps each message once.
Projections are narrowed before deduplicating so the shuffle carries only the
columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.encode import change_line
from tidemark.sources import schemas
from tidemark.sources.schemas import OPS

DELETE_OPS = ("delete_row", "delete_family", "delete_column")
MARKER_OPS = ("compare", "flush", "close")

# Why a message cannot be encoded or applied, checked in this order.
REASONS = ("no_cells", "null_row_key", "null_family", "null_qualifier", "null_cell_field", "unknown_op")


def cell_has_null(cell: Column) -> Column:
    return cell.isNull() | cell["family"].isNull() | cell["qualifier"].isNull() | cell["value"].isNull() | cell["ts_ms"].isNull()


def invalid_reason(op="op", row_key="row_key", family="family", qualifier="qualifier", cells="cells") -> Column:
    """The first reason a message is invalid, or null for a valid message."""
    op, row_key, family, qualifier, cells = (F.col(c) if isinstance(c, str) else c for c in (op, row_key, family, qualifier, cells))
    return (
        F.when((op == "update") & (cells.isNull() | (F.size(cells) <= 0)), F.lit("no_cells"))
        .when(~op.isin("flush", "close") & row_key.isNull(), F.lit("null_row_key"))
        .when(op.isin("delete_family", "delete_column") & family.isNull(), F.lit("null_family"))
        .when((op == "delete_column") & qualifier.isNull(), F.lit("null_qualifier"))
        .when((op == "update") & F.exists(cells, cell_has_null), F.lit("null_cell_field"))
        .when(~op.isin(*OPS), F.lit("unknown_op"))
    )


def distinct_messages(changes: DataFrame) -> DataFrame:
    """One row per message: copies repeat the whole row, so distinct rows are distinct messages."""
    return changes.distinct()


def valid_messages(changes: DataFrame, ops=OPS) -> DataFrame:
    """Distinct, valid messages of the chosen operations, columns unchanged."""
    kept = changes.where(F.col("op").isin(*ops) & invalid_reason().isNull())
    return distinct_messages(kept)


def quarantine(changes: DataFrame) -> DataFrame:
    """(seq, op, reason) for every distinct invalid message."""
    return changes.select("seq", "op", invalid_reason().alias("reason")).where(F.col("reason").isNotNull()).distinct()


def encoded(changes: DataFrame, ops=OPS, timed: bool = False) -> DataFrame:
    """(seq, op, line) for every distinct valid message of the chosen ops; with ``timed``, also logged_at.

    Without updates among the ops, the cell lists are never referenced, so the
    scan skips that (largest) column.
    """
    cells = "cells" if "update" in ops else F.lit(None).cast(schemas.CHANGES["cells"].dataType)
    columns = ["seq", "op", change_line(cells=cells).alias("line")] + (["logged_at"] if timed else [])
    return changes.where(F.col("op").isin(*ops) & invalid_reason(cells=cells).isNull()).select(*columns).distinct()


def classify(changes: DataFrame) -> DataFrame:
    """(seq, op, reason, line) for every distinct message: a line if valid, a reason if not."""
    reason = invalid_reason()
    return changes.select("seq", "op", reason.alias("reason"), F.when(reason.isNull(), change_line()).alias("line")).distinct()


def flatten_cells(changes: DataFrame) -> DataFrame:
    """(seq, pos, row_key, family, qualifier, value, ts_ms): every cell of every distinct update, in list order."""
    updates = changes.where((F.col("op") == "update") & F.col("cells").isNotNull()).select("seq", "row_key", "cells").distinct()
    return updates.select("seq", "row_key", F.posexplode("cells").alias("pos", "cell")).select(
        "seq", F.col("pos").cast("int").alias("pos"), "row_key",
        F.col("cell.family").alias("family"), F.col("cell.qualifier").alias("qualifier"),
        F.col("cell.value").alias("value"), F.col("cell.ts_ms").alias("ts_ms"),
    )


def writes(changes: DataFrame, *more: str) -> DataFrame:
    """(row_key, family, qualifier, value, ts_ms, seq, pos): cells of updates that can be applied, and ``more`` columns of their messages.

    Copies are kept: they repeat the same write, which changes no maximum.
    """
    updates = changes.where((F.col("op") == "update") & F.col("row_key").isNotNull() & F.col("cells").isNotNull())
    cells = updates.select("seq", "row_key", *more, F.posexplode("cells").alias("pos", "cell"))
    return cells.where(~cell_has_null(F.col("cell"))).select(
        "row_key", F.col("cell.family").alias("family"), F.col("cell.qualifier").alias("qualifier"),
        F.col("cell.value").alias("value"), F.col("cell.ts_ms").alias("ts_ms"), "seq", F.col("pos").cast("int").alias("pos"), *more,
    )


def writes_timed(changes: DataFrame) -> DataFrame:
    """``writes`` with each message's delivery time (logged_at), copies kept."""
    updates = changes.where((F.col("op") == "update") & F.col("row_key").isNotNull() & F.col("cells").isNotNull())
    cells = updates.select("seq", "logged_at", F.posexplode("cells").alias("pos", "cell"))
    return cells.where(~cell_has_null(F.col("cell"))).select(
        "seq", F.col("pos").cast("int").alias("pos"), F.col("cell.ts_ms").alias("ts_ms"), "logged_at"
    )


def tombstones(changes: DataFrame, *more: str) -> DataFrame:
    """(op, row_key, family, qualifier, seq) of deletes that name every part their scope needs, and ``more`` columns of their messages.

    ``family`` is null for row deletes and ``qualifier`` null unless a column delete.
    """
    op = F.col("op")
    ok = (
        op.isin(*DELETE_OPS)
        & F.col("row_key").isNotNull()
        & (~op.isin("delete_family", "delete_column") | F.col("family").isNotNull())
        & ((op != "delete_column") | F.col("qualifier").isNotNull())
    )
    return changes.where(ok).select(
        "op", "row_key",
        F.when(op != "delete_row", F.col("family")).alias("family"),
        F.when(op == "delete_column", F.col("qualifier")).alias("qualifier"),
        "seq", *more,
    )


def tombstone_scopes(changes: DataFrame) -> DataFrame:
    """(op, row_key, family, qualifier, max_seq, deletes): newest tombstone and count per scope."""
    return (
        tombstones(changes).distinct()
        .groupBy("op", "row_key", "family", "qualifier")
        .agg(F.max("seq").alias("max_seq"), F.count(F.lit(1)).alias("deletes"))
    )


def encode_each(changes: DataFrame, *more: str) -> DataFrame:
    """(seq, op, line) for every valid input row, and ``more`` of its columns, without merging rows that repeat a seq."""
    return changes.where(invalid_reason().isNull()).select("seq", "op", change_line().alias("line"), *more)
