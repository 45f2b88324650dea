"""Find where a replica differs from its source by digests of key ranges, and the changes that repair it.

Both sides are summed up range by range, which needs no shuffle of values.  Only ranges whose digests differ are then
compared cell by cell; the condition is on the row key, so Spark applies it before it reduces and joins the cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.replica import CELL_KEY

CELL = "struct<family:string,qualifier:string,value:string,ts_ms:bigint>"


def range_starts(keys: DataFrame, ranges: int = 256) -> list[str]:
    """Up to ``ranges`` - 1 row keys, in order, that cut the distinct keys into about equal ranges.

    ``keys`` has row_key.  The keys with the lowest hashes are an even sample, and a rerun picks the same ones.
    """
    sample = keys.where("row_key IS NOT NULL").select("row_key").distinct().orderBy(F.xxhash64("row_key"), "row_key").limit(ranges - 1)
    return sorted((r.row_key for r in sample.collect()), key=str.encode)


def key_range(starts: list[str], low: int = 0, high: int | None = None) -> Column:
    """The number of the range that holds ``row_key``: how many ``starts`` are not above it.  Each key is compared with a few of them."""
    high = len(starts) if high is None else high
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    return F.when(F.col("row_key") < F.lit(starts[middle]), key_range(starts, low, middle)).otherwise(key_range(starts, middle + 1, high))


def digests(cells: DataFrame, starts: list[str]) -> DataFrame:
    """(range, cells, digest): how many cells each range holds, and a digest of their names and values in any order."""
    parts = [F.bit_xor(F.xxhash64(F.lit(seed), *CELL_KEY, "value")) for seed in (0, 1)]
    return cells.groupBy(key_range(starts).alias("range")).agg(F.count("*").alias("cells"), F.struct(*parts).alias("digest"))


def differing_ranges(source: DataFrame, replica: DataFrame, starts: list[str]) -> DataFrame:
    """(range, from_key, until_key, source_cells, replica_cells) of the ranges that differ; a null key means no limit on that side."""
    s, r = (digests(side, starts).withColumnsRenamed({"cells": f"{name}_cells", "digest": name}) for side, name in ((source, "source"), (replica, "replica")))
    edges = F.array(F.lit(None).cast("string"), *map(F.lit, starts), F.lit(None).cast("string"))
    return s.join(r, "range", "full").where(~F.col("source").eqNullSafe(F.col("replica"))).select(
        "range", edges[F.col("range")].alias("from_key"), edges[F.col("range") + 1].alias("until_key"),
        F.coalesce("source_cells", F.lit(0)).alias("source_cells"), F.coalesce("replica_cells", F.lit(0)).alias("replica_cells"))


def in_ranges(cells: DataFrame, starts: list[str], ranges: list[int]) -> DataFrame:
    """The cells whose row key lies in one of the numbered ranges."""
    return cells.where(key_range(starts).isin(ranges)) if ranges else cells.where(F.lit(False))


def repair_messages(source: DataFrame, replica: DataFrame) -> DataFrame:
    """(op, row_key, family, qualifier, cells): messages that, in any order, turn the replica's cells and values into the source's.

    One update for each row carries the cells that are missing or differ, by family and qualifier.  Cells that only the replica
    has go by the widest delete that touches no cell of the source.  Both sides have one row for each cell.
    """
    s = source.select(*CELL_KEY, F.struct("value", "ts_ms").alias("s"))
    r = replica.select(*CELL_KEY, F.col("value").alias("r"))
    cells = s.join(r, CELL_KEY, "full")
    lacks = F.col("s").isNotNull() & ~F.col("s.value").eqNullSafe(F.col("r"))
    families = cells.groupBy("row_key", "family").agg(
        F.count("s").alias("held"),
        F.collect_list(F.when(lacks, F.struct("family", "qualifier", "s.value", "s.ts_ms"))).alias("cells"),
        F.collect_list(F.when(F.col("s").isNull(), F.col("qualifier"))).alias("gone"))
    families = families.where(F.size("cells") + F.size("gone") > 0).join(
        families.groupBy("row_key").agg(F.sum("held").alias("row_held"), F.min("family").alias("first")), "row_key")
    # Of each row's families, the first one speaks for a delete of the whole row.
    none = F.lit(None).cast("string")
    message = lambda op, family, qualifier: F.struct(F.lit(op).alias("op"), family.alias("family"), qualifier.alias("qualifier"))
    deletes = (
        F.when(F.size("gone") == 0, F.array())
        .when(F.col("row_held") == 0, F.when(F.col("family") == F.col("first"), F.array(message("delete_row", none, none))).otherwise(F.array()))
        .when(F.col("held") == 0, F.array(message("delete_family", F.col("family"), none)))
        .otherwise(F.transform("gone", lambda q: message("delete_column", F.col("family"), q))))
    deletes = families.select(F.explode(deletes).alias("m"), "row_key").select("m.op", "row_key", "m.family", "m.qualifier", F.lit(None).cast(f"array<{CELL}>").alias("cells"))
    updates = families.where(F.size("cells") > 0).groupBy("row_key").agg(F.array_sort(F.flatten(F.collect_list("cells"))).alias("cells"))
    return deletes.unionByName(updates.select(F.lit("update").alias("op"), "row_key", none.alias("family"), none.alias("qualifier"), "cells"))

