"""Find each query vector's nearest rows by cosine with a forest of sorted hash strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1)


def _search(nearest: int, trees: int, bits: int, reach: float):
    """The best rows of one block for each of its queries."""

    def run(table: pa.Table) -> pa.Table:
        rows, queries = table.filter(table["is_query"].to_numpy() == 0), table.filter(table["is_query"].to_numpy() == 1)
        empty = pa.table({"query": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not len(rows) or not len(queries):
            return empty
        ids, x, q = rows["id"].to_numpy(), _matrix(rows["vector"]), _matrix(queries["vector"])
        x, q = x / np.linalg.norm(x, axis=1, keepdims=True), q / np.linalg.norm(q, axis=1, keepdims=True)
        planes = np.random.default_rng(5).standard_normal((x.shape[1], trees * bits))
        places = 1 << np.arange(bits - 1, -1, -1)
        strings = lambda v: ((v @ planes > 0).reshape(len(v), trees, bits) * places).sum(2).T
        hashes, sought = strings(x), strings(q)
        order = np.argsort(hashes, axis=1, kind="stable")
        hashes = np.take_along_axis(hashes, order, 1)
        # Where each query's prefixes begin and end in each sorted tree, for every prefix length.
        bounds = np.empty((bits + 1, 2, trees, len(q)), np.int64)
        for cut in range(bits + 1):
            for t in range(trees):
                prefix = sought[t] >> cut
                bounds[cut, 0, t], bounds[cut, 1, t] = np.searchsorted(hashes[t], prefix << cut), np.searchsorted(hashes[t], (prefix + 1) << cut)
        offered = (bounds[:, 1] - bounds[:, 0]).sum(1)
        # Trees offer many rows twice, so the level where they offer enough entries is only the first that can do.
        due = min(len(x), 1 + max(int(reach * len(x)), trees * nearest))
        level = np.argmax(offered >= due, axis=0)
        out_q, out_v, out_s = [], [], []
        for k, cut in enumerate(level):
            seen, found = np.zeros(len(x), bool), ()
            while len(found) < due:
                for t in range(trees):
                    seen[order[t, bounds[cut, 0, t, k] : bounds[cut, 1, t, k]]] = True
                found, cut = np.flatnonzero(seen), cut + 1
            close = x[found] @ q[k]
            if len(found) > 4 * nearest:
                found = found[np.argpartition(-close, 4 * nearest)[: 4 * nearest]]
            # Summed row by row, so that equal vectors get equal scores.
            score = (x[found] * q[k]).sum(1)
            best = np.lexsort((ids[found], -score))[:nearest]
            out_q.append(np.full(len(best), queries["id"][k].as_py()))
            out_v.append(ids[found[best]])
            out_s.append(score[best])
        return pa.table({"query": np.concatenate(out_q).astype(np.int64), "vec_id": np.concatenate(out_v), "score": np.concatenate(out_s)})
    return run


def nearest_vectors(vectors: DataFrame, is_query, k: int = 5, trees: int = 32, bits: int = 16, reach: float = 0.7, block: int = 8192) -> DataFrame:
    """The ``k`` nearest other rows found for each row where ``is_query`` holds: query_id, rank (from 1), vec_id and score (cosine).

    ``vectors`` has vec_id (an integer) and embedding; other columns are ignored.  Rows with a null id, or a vector that is null, empty,
    all zero, or holds a null, NaN or infinity, take no part, and vectors of different lengths are never compared.
    Equal scores go by vec_id.  Rows that repeat an id count as one.

    Each tree hashes a vector to a string of bits, one for each random plane, and keeps a block's strings sorted.  A query
    starts at its longest common prefix and goes up in all trees at once, until they offer a share ``reach`` of the block's rows, each
    counted once and the query not at all, and no fewer than ``k`` + 1 for each tree; blocks with fewer rows are compared in full.  What
    the trees offer is compared exactly.  Vectors without clusters need a reach of about 0.7, clustered ones much less.
    Of equal vectors only the ``k`` + 1 smallest ids are indexed, as no other can be among the nearest, and equal queries are searched once.
    """
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    norm = F.aggregate("embedding", F.lit(0.0), lambda a, v: a + v.cast("double") * v.cast("double"))
    vectors = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), is_query.alias("asks"), (~bad & (norm > 0)).alias("good"))
    vectors = vectors.where("good AND id IS NOT NULL").drop("good").dropDuplicates(["id"])
    copies = Window.partitionBy("vector").orderBy("id")
    rows = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "vector")
    asked = vectors.where("asks").select("id", "vector")
    queries = asked.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector")
    pairs = rows.select("id", "vector", F.lit(0).alias("is_query")).union(queries.select("id", "vector", F.lit(1))).withColumn("size", F.size("vector"))
    parts = lambda kind: F.greatest(F.ceil(F.count_if(F.col("is_query") == kind) / block), F.lit(1)).cast("int")
    pairs = pairs.join(F.broadcast(pairs.groupBy("size").agg(parts(0).alias("blocks"), parts(1).alias("groups"))), "size")
    # A row belongs to one block and meets every group of queries; a query belongs to one group and meets every block.
    deal = lambda kind, n: F.explode(F.when(F.col("is_query") == kind, F.array(F.pmod(F.xxhash64("id"), n).cast("int"))).otherwise(F.sequence(F.lit(0), F.col(n) - 1)))
    pairs = pairs.withColumn("block", deal(0, "blocks")).withColumn("group", deal(1, "groups")).drop("blocks", "groups")
    found = pairs.groupBy("size", "block", "group").applyInArrow(_search(k + 1, trees, bits, reach), "query long, vec_id long, score double")
    order = lambda by: Window.partitionBy(by).orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(order("query"))).where(F.col("place") <= k + 1)
    # Every row that asks with the same vector gets the same list, without itself.
    lists = found.groupBy("query").agg(F.collect_list(F.struct("vec_id", "score")).alias("found"))
    lists = lists.join(queries.withColumnRenamed("id", "query"), "query").select("vector", "found")
    each = asked.join(lists, "vector").select(F.col("id").alias("query_id"), F.explode("found").alias("x")).select("query_id", "x.*")
    each = each.where("query_id <> vec_id").withColumn("rank", F.row_number().over(order("query_id")))
    return each.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_vectors(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
