"""Mine hard negatives: rows of other labels that score just below an anchor's positives, found with packed R-trees."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

#: Entries are cut off at this size after scaling, so that sums of products fit a long.
MOST = 2**25


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().astype(kind).reshape(len(column), -1)


def packed(x: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Rows in leaves of at most ``leaf``: sorted by one coordinate and cut into equal slabs, each of them by the next coordinate, and so on."""
    parts, leaves = [np.arange(len(x))], -(-len(x) // leaf)
    # As many coordinates as can be cut in two at least, those that vary most.
    order = np.argsort(-x.std(0), kind="stable")[: max(leaves.bit_length() - 1, 1)]
    for done, d in enumerate(order):
        most = max(map(len, parts))
        slabs = math.ceil(round((-(-most // leaf)) ** (1 / (len(order) - done)), 9))
        parts = [slab for p in parts for slab in np.array_split(p[np.argsort(x[p, d], kind="stable")], slabs) if len(slab)]
    return parts


class Tree:
    """An R-tree over rows: boxes around the leaves, and around every ``fan`` neighbouring boxes up to a few at the top."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, leaf: int = 256, fan: int = 8) -> None:
        leaves = packed(x, leaf)
        self.leaves = [(ids[p], labels[p], x[p]) for p in leaves]
        self.fan = fan
        self.boxes = [(np.array([x[p].min(0) for p in leaves]), np.array([x[p].max(0) for p in leaves]))]
        while len(self.boxes[-1][0]) > fan:
            low, high = self.boxes[-1]
            starts = np.arange(0, len(low), fan)
            self.boxes.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def bounds(self, asked: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each level, the least and the largest inner product that each asked vector can have with a row in each box."""
        plus, minus = np.maximum(asked, 0), np.minimum(asked, 0)
        return [(plus @ low.T + minus @ high.T, plus @ high.T + minus @ low.T) for low, high in self.boxes]


class Search:
    """The search for one vector in one tree; leaves are scored when they are first reached."""

    def __init__(self, tree: Tree, vector: np.ndarray, bounds: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.tree, self.vector, self.scores = tree, vector, {}
        self.bounds = [(low.tolist(), high.tolist()) for low, high in bounds]

    def best(self, k: int, least: float, most: float, allowed) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the first ``k`` allowed rows that score from ``least`` to ``most``, by falling score, then by id."""
        top = len(self.bounds) - 1
        queue = [(-high, top, node) for node, high in enumerate(self.bounds[top][1])]
        heapq.heapify(queue)
        ids, scores = np.zeros(0, np.int64), np.zeros(0, self.vector.dtype)
        while queue:
            high, level, node = heapq.heappop(queue)
            if -high < least:
                break  # no box left reaches the last place; one that could tie with it is still opened
            if self.bounds[level][0][node] > most:
                continue
            if level:
                highs = self.bounds[level - 1][1]
                for child in range(node * self.tree.fan, min((node + 1) * self.tree.fan, len(highs))):
                    heapq.heappush(queue, (-highs[child], level - 1, child))
                continue
            row_ids, labels, x = self.tree.leaves[node]
            if node not in self.scores:
                self.scores[node] = x @ self.vector
            found = self.scores[node]
            fit = np.flatnonzero((found >= least) & (found <= most))
            fit = fit[allowed(row_ids[fit], labels[fit])]
            if len(fit):
                ids, scores = np.concatenate([ids, row_ids[fit]]), np.concatenate([scores, found[fit]])
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
                if len(ids) == k:
                    least = scores[-1]
        return ids, scores


def _search(k: int, same: bool):
    """For each anchor and score window, the best rows of one block that have the anchor's label, or another one."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = [[], [], [], []]
        if len(anchors) and len(rows):
            asked, x = _matrix(anchors["vector"], np.int64), _matrix(rows["vector"], np.int64)
            # Floating-point products are many times faster, and exact as long as no sum can pass 2^53.
            if int(abs(asked).max()) * int(abs(x).max()) * x.shape[1] < 2**53:
                asked, x = asked.astype(float), x.astype(float)
            tree = Tree(rows["id"].to_numpy(), rows["label"].to_numpy(), x)
            bounds = tree.bounds(asked)
            for i, (anchor, label, windows) in enumerate(zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), anchors["windows"].to_pylist())):
                search = Search(tree, asked[i], [(low[i], high[i]) for low, high in bounds])
                allowed = lambda ids, labels: ((labels == label) == same) & (ids != anchor)
                for w in windows:
                    ids, scores = search.best(k, w["least"], w["most"], allowed)
                    for column, values in zip(out, (np.full(len(ids), anchor), np.full(len(ids), w["positive"]), ids, scores)):
                        column.append(values.astype(np.int64))
        columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in out]
        return pa.table(columns, ["anchor", "positive", "id", "score"])
    return run


def hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256, block: int = 8192) -> DataFrame:
    """For each row where ``is_anchor`` holds and each of its best ``positives`` rows of the same label, the best ``negatives`` rows of other labels
    that score from ``low`` to ``high`` percent of the positive: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    ``vectors`` has vec_id (an integer), embedding and label; other columns are ignored.  A score is the inner product of vectors whose
    entries are cut to whole numbers, floor(``scale`` * entry), and to ``MOST`` at most; equal scores go by the smaller vec_id.  Rows take no part if
    their id, label or vector is null, or the vector is empty or holds a null, NaN or infinity.  Of rows that repeat an id, the one with the
    smallest label and vector counts.  Vectors of different lengths are never compared.  A positive below 0 has no negatives.

    Rows are dealt to blocks and anchors to groups of about ``block``; every group meets every block, where an R-tree finds the exact best rows.
    """
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = F.transform("embedding", lambda v: F.floor(F.greatest(F.least(v.cast("double") * scale, F.lit(float(MOST))), F.lit(float(-MOST)))).cast("int"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~bad & (F.size("embedding") > 0))
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("asks"))).alias("row"))
    rows = stored(rows.select("id", "row.*").withColumn("size", F.size("vector")), "scored-vectors")
    count = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("anchors")).first()
    blocks, groups = (max(1, -(-n // block)) for n in count)
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    table = rows.select("id", "label", "vector", "size", dealt(blocks).alias("block"), every(groups).alias("group")).groupBy("size", "block", "group")

    def best(anchors: DataFrame, k: int, same: bool) -> DataFrame:
        asked = anchors.withColumn("group", dealt(groups)).withColumn("block", every(blocks))
        asked = asked.toDF(*asked.columns)  # new columns, as both sides come from the same rows
        found = asked.groupBy("size", "block", "group").cogroup(table).applyInArrow(_search(k, same), "anchor long, positive long, id long, score long")
        place = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", place).where(F.col("rank") <= k)

    window = lambda positive, least, most: F.struct(positive.alias("positive"), least.alias("least"), most.alias("most"))
    anchors = rows.where("asks").select("id", "label", "vector", "size")
    everything = F.array(window(F.lit(-1).cast("long"), F.lit(-(2**63)).cast("long"), F.lit(2**63 - 1)))
    good = best(anchors.withColumn("windows", everything), positives, True).where("score >= 0").select(F.col("anchor").alias("id"), F.col("id").alias("positive"), "score")
    # The whole numbers n with low * score <= 100 * n <= high * score.
    windows = good.groupBy("id").agg(F.collect_list(window(F.col("positive"), F.expr(f"({low} * score + 99) div 100"), F.expr(f"({high} * score) div 100"))).alias("windows"))
    found = best(anchors.join(windows, "id"), negatives, False)
    scores = good.select(F.col("id").alias("anchor"), "positive", F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
