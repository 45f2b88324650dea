"""Cut a corpus into shards of nearly equal bytes, keeping equal texts together."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read, running_total, stored


def _cells(rows: DataFrame, bits: int, inside: list | None = None) -> list:
    """Ordered (first key, last key, size) of the groups that share their key's top ``bits`` bits."""
    if inside is not None:
        within = F.lit(False)
        for first, last, _ in inside:
            within |= F.col("key").between(first, last)
        rows = rows.where(within)
    cells = rows.groupBy(F.shiftright("key", 64 - bits)).agg(F.min("key"), F.max("key"), F.sum("size")).collect()
    return sorted(tuple(c)[1:] for c in cells)


def _fill(cells: list, ends: list, shards: int, capacity: int) -> list | None:
    """Greedy end positions of the shards at this capacity, or None if they can't hold everything.

    A cell with one key is atomic; one with more is taken to be divisible anywhere.
    """
    at, cuts = 0, []
    for _ in range(shards):
        if at + capacity >= ends[-1]:
            return cuts
        cell = bisect_right(ends, at + capacity)
        start = ends[cell] - cells[cell][2]
        at = start if cells[cell][0] == cells[cell][1] else at + capacity
        cuts.append(at)
    return None


def cut_keys(rows: DataFrame, shards: int, bits: int = 12) -> list[int]:
    """First keys of the second and later shards, for the smallest possible largest shard.

    ``rows`` has a hash ``key`` per group and a ``size``; groups are taken in key order.  The driver
    holds sizes of at most 2^bits key ranges, finds the smallest capacity that a greedy fill allows,
    and asks for a finer count only of the few ranges that a cut falls into, until every cut lies
    between two groups.
    """
    cells, depth = _cells(rows, bits), {}
    if not cells:
        return []
    while True:
        ends = list(accumulate(c[2] for c in cells))
        low, high = 1, ends[-1]
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if _fill(cells, ends, shards, middle) is not None else (middle + 1, high)
        cuts = _fill(cells, ends, shards, low)
        split = sorted({cells[k] for c in cuts if (k := bisect_right(ends, c)) < len(cells) and ends[k] - cells[k][2] < c})
        if not split:
            return [cells[bisect_right(ends, c)][0] for c in cuts]
        finer = []
        for level in {depth.get(c, bits) for c in split}:
            new = _cells(rows, min(64, level + bits), [c for c in split if depth.get(c, bits) == level])
            depth.update(dict.fromkeys(new, min(64, level + bits)))
            finer += new
        cells = sorted(set(cells) - set(split) | set(finer))


def shard(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Assigns each document a shard and a gapless slot in it.

    ``docs`` has doc_id and text; other columns are ignored.  A document counts its UTF-8 bytes plus 1;
    a null text counts as empty.  Equal texts are one group and stay together; the groups, in the order
    of their hash, are cut where the largest shard is smallest.  A group larger than an even share makes
    its shard larger.  Returns doc_id, size, text_crc32, shard and slot; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                              F.xxhash64(text).alias("key"), F.xxhash64("doc_id", "text").alias("place")), "shard")
    number = F.lit(0)
    for first in cut_keys(rows, shards):
        number = number + (F.col("key") >= first).cast("int")
    placed = rows.select("doc_id", "size", "text_crc32", number.alias("shard"), "place", F.lit(1).cast("long").alias("one"))
    return running_total(placed, "shard", "place", "one", "slot").select("doc_id", "size", "text_crc32", "shard", "slot")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    return shard(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
