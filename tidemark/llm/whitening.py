"""Whiten embeddings: exact covariance from bit planes, then projection on the strongest principal components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read, stored

#: Sums of products are kept in two halves, as the largest ones fit no decimal column; this many bits go to the lower half.
HALF = 64

#: Directions that hold less than this share of the variance are not told apart from rounding errors.
LEAST_SHARE = 1e-10


def scatter(x: np.ndarray) -> np.ndarray:
    """Exact sums over rows of whole numbers: their count at [0, 0], each column's sum in row and column 0, products of columns elsewhere.

    Each column's smallest number is taken off and its bits are packed across rows, 64 to a word.  The product of two columns is then
    the sum, over every two of their bit planes, of the number of rows with both bits set, times the weights of both bits.
    """
    low, (n, dims) = x.min(0), x.shape
    shifted = np.zeros((-(-n // 64) * 64, dims), np.uint64)
    shifted[:n] = x - low
    bits = max(int(shifted.max()).bit_length(), 1)
    planes = [np.packbits((shifted >> np.uint64(b) & np.uint64(1)).astype(bool), axis=0).T for b in range(bits)]
    planes = np.ascontiguousarray(np.concatenate(planes)).view(np.uint64)
    weights = np.array([1 << b for b in range(bits)], np.int64 if 2 * bits + n.bit_length() < 63 else object)
    out = np.zeros((dims + 1, dims + 1), object)
    for p, plane in enumerate(planes):
        bit, column = divmod(p, dims)
        both = np.bitwise_count(planes & plane).sum(1, dtype=np.int64).reshape(bits, dims)
        out[column + 1, 1:] += weights[bit] * (both * weights[:, None]).sum(0)
        out[0, column + 1] += int(weights[bit]) * int(both[bit, column])
    sums, low = out[0, 1:].copy(), low.astype(object)
    out[1:, 1:] += np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)
    out[0, 1:] += n * low
    out[1:, 0], out[0, 0] = out[0, 1:], n
    return out


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each vector length in a batch: the length, its rows and their vectors."""
    vectors = batch.column("x")
    sizes = np.diff(vectors.offsets.to_numpy())
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield size, rows, vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for size, _, x in _by_length(batch):
            totals[size] = totals.get(size, 0) + scatter(x)
    for size, total in totals.items():
        i, j = np.triu_indices(size + 1)
        halves = [[v >> HALF, v & (1 << HALF) - 1] for v in total[i, j].tolist()]
        high, low = (pa.array(map(Decimal, half), pa.decimal128(28, 0)) for half in zip(*halves))
        yield pa.RecordBatch.from_arrays([pa.array([size] * len(i), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), high, low], ["size", "i", "j", "high", "low"])


def _fit(components: int) -> Callable[[pa.Table], pa.Table]:
    """The strongest components of the vectors of one length, from their sums."""

    def run(table: pa.Table) -> pa.Table:
        size = table["size"][0].as_py()
        total = np.zeros((size + 1, size + 1), object)
        for i, j, high, low in zip(*(table[c].to_pylist() for c in ("i", "j", "high", "low"))):
            total[i, j] = total[j, i] = (int(high) << HALF) + int(low)
        n, sums = total[0, 0], total[0, 1:]
        # Centred while the numbers are whole: only the division rounds.
        covariance = ((n * total[1:, 1:] - np.outer(sums, sums)) / n**2).astype(float)
        values, axes = np.linalg.eigh(covariance)
        values, axes, trace = values[::-1][:components], axes.T[::-1][:components], np.trace(covariance)
        values = np.where(values > trace * LEAST_SHARE, values, 0.0)
        lists = [pa.array([v.tolist()], pa.list_(pa.float64())) for v in (values, values / (trace or 1.0), axes.ravel())]
        return pa.table([pa.array([size], pa.int32()), pa.array([n], pa.int64()), pa.array([list(map(str, sums))], pa.list_(pa.string())), *lists],
                        ["size", "n", "sums", "values", "explained", "axes"])
    return run


class Whitening:
    """Mean and components of the vectors of one length."""

    def __init__(self, size: int, n: int, sums: list[str], values: list[float], explained: list[float], axes: list[float]) -> None:
        self.n, self.sums, self.explained = n, np.array([int(s) for s in sums], object), explained
        self.known = np.array(values) > 0
        self.whole = (self.sums // n).astype(np.int64)
        self.rest = ((self.sums % n) / n).astype(float)
        scale = np.sqrt(np.where(self.known, values, 1.0))
        self.axes = np.array(axes).reshape(-1, size) / scale[:, None]

    def project(self, x: np.ndarray) -> np.ndarray:
        """Coordinates with unit variance; meaningless where ``known`` is false."""
        return (x - self.whole - self.rest) @ self.axes.T

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distance to the mean times the square of ``n``, or None where that is no long."""
        most = self.n * max(abs(int(x.min())), abs(int(x.max())))
        apart = self.n * x.astype(np.int64 if most < 2**61 else object) - self.sums.astype(np.int64 if most < 2**61 else object)
        if x.shape[1] * max(abs(int(apart.min())), abs(int(apart.max()))) ** 2 >= 2**63:
            apart = apart.astype(object)
        return [v if v < 2**63 else None for v in (apart**2).sum(1).tolist()]


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Every vector's coordinates on the strongest principal components, scaled to unit variance.

    ``vectors`` has vec_id (an integer) and embedding; other columns are ignored.  Rows with a vector that is null or empty, or holds a null,
    NaN or infinity, are left out; repeated ids and vectors keep their rows.  Entries are cut to whole numbers, floor(``scale`` * entry) + ``shift``
    (those beyond 2^60 count as that), and each distinct vector x counts once in the mean and the covariance.  Vectors of different lengths are
    whitened apart; one small table for each length goes through the driver.

    Returns a row for each vector and component: vec_id, component (from 1, by falling variance), n (distinct vectors), deviation (sum of
    (n * x - sum of all x)^2, null if that is no long), whitened (null for a component without variance), explained (the component's share of
    the variance) and identity_error (how far the covariance of the result, measured on the distinct vectors, is from the identity at most).
    """
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    bound = 2.0**60
    whole = F.transform("embedding", lambda v: F.floor(F.greatest(F.least(v.cast("double") * scale, F.lit(bound)), F.lit(-bound))) + shift)
    rows = vectors.where(~bad & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("x"))
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    sums = distinct.mapInArrow(_sum_up, "size int, i int, j int, high decimal(28,0), low decimal(28,0)")
    sums = sums.groupBy("size", "i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    fitted = sums.groupBy("size").applyInArrow(_fit(components), "size int, n long, sums array<string>, values array<double>, explained array<double>, axes array<double>")
    models = {r["size"]: Whitening(*r) for r in fitted.collect()}

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, x in _by_length(batch):
                white = models[size].project(x)[:, models[size].known]
                totals[size] = totals.get(size, 0) + white.T @ white
        for size, total in totals.items():
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array([size] * len(i), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], ["size", "i", "j", "total"])

    checked = distinct.mapInArrow(products, "size int, i int, j int, total double").groupBy("size", "i", "j").agg(F.sum("total").alias("total")).collect()
    error = max((abs(r.total / models[r["size"]].n - (r.i == r.j)) for r in checked), default=0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, at, x in _by_length(batch):
                model = models[size]
                white, count = model.project(x), len(model.known)
                each = lambda values: pa.array(values).take(pa.array(np.repeat(np.arange(len(x)), count)))
                yield pa.RecordBatch.from_arrays([
                    each(batch.column("vec_id").take(pa.array(at))), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(white.size, model.n)), each(pa.array(model.deviation(x), pa.int64())),
                    pa.array(white.ravel(), mask=np.tile(~model.known, len(x))), pa.array(np.tile(model.explained, len(x)))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    out = rows.mapInArrow(run, "vec_id long, component int, n long, deviation long, whitened double, explained double")
    return out.withColumn("identity_error", F.lit(float(error)))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 16 strongest components."""
    return whiten(read(spark, tables_dir, "embeddings"))
