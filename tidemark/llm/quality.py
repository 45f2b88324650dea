"""Score text quality with a short list of weighted rules over text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read, stored
from tidemark.llm.rolling import Prefixes, chunks

STATISTICS = ("words", "bytes_per_word", "upper", "symbols", "digits", "stops", "lines", "distinct_words", "repeated_words", "accents")
_BYTE = np.arange(256)
_SPACE = np.isin(_BYTE, [9, 10, 11, 12, 13, 32])
_CLASSES = {
    "upper": np.isin(_BYTE, range(65, 91)), "symbols": np.isin(_BYTE, list(b"!#$%&*+/<=>@\\^_`{|}~[]")), "digits": np.isin(_BYTE, range(48, 58)),
    "stops": np.isin(_BYTE, list(b".,;:?")), "lines": _BYTE == 10, "accents": _BYTE > 127,
}


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in chunks(batch.column(1)):
            inside = ~_SPACE[data]
            first = np.ones(len(data) + 1, bool)
            first[1:-1] = ~inside[:-1]
            first[offsets] = True
            starts = np.flatnonzero(inside & first[:-1])
            ends = np.flatnonzero(inside & (np.append(~inside[1:], True)[: len(data)] | first[1:])) + 1
            hashes = Prefixes(data).spans(starts, ends)
            bounds = np.searchsorted(starts, offsets)
            words, size = np.diff(bounds), np.maximum(np.diff(offsets), 1)
            some = np.maximum(words, 1)
            same = np.concatenate([[0], np.cumsum(np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)])])
            found = {"words": np.log1p(words), "bytes_per_word": size / some, "repeated_words": np.diff(same[bounds]) / some,
                     "distinct_words": np.array([len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:])]) / some}
            for name, members in _CLASSES.items():
                found[name] = np.diff(np.concatenate([[0], np.cumsum(members[data])])[offsets]) / size
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), *[pa.array(found[n].astype(float)) for n in STATISTICS]], ["doc_id", *STATISTICS])


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each whole text: shares of kinds of bytes, and of distinct and repeated words."""
    return docs.select("doc_id", "text").mapInArrow(_measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{n} double" for n in STATISTICS))


def _grow(x: np.ndarray, y: np.ndarray, features: np.ndarray, depth: int, path: tuple = ()) -> list[tuple]:
    """All paths of a tree that splits where squared error falls most; a path is a tuple of (statistic, is above, cut)."""
    paths = [path] if path else []
    if depth == 0 or len(y) < 10 or y.min() == y.max():
        return paths
    best = (1e-9, None)
    for f in features:
        for cut in np.unique(np.quantile(x[:, f], np.linspace(0.02, 0.98, 33))):
            above = x[:, f] > cut
            n = above.sum()
            if 5 <= n <= len(y) - 5:
                gain = n * (len(y) - n) / len(y) ** 2 * (y[above].mean() - y[~above].mean()) ** 2
                if gain > best[0]:
                    best = (gain, (int(f), float(cut), above))
    if best[1] is None:
        return paths
    f, cut, above = best[1]
    return paths + _grow(x[above], y[above], features, depth - 1, (*path, (f, True, cut))) + _grow(x[~above], y[~above], features, depth - 1, (*path, (f, False, cut)))


def _holds(x: np.ndarray, rule: tuple) -> np.ndarray:
    return np.all([(x[:, f] > cut) == above for f, above, cut in rule], axis=0)


def fit(x: np.ndarray, y: np.ndarray, trees: int = 20, depth: int = 3, penalty: float = 0.002, steps: int = 400) -> tuple[float, list[tuple[float, tuple]]]:
    """An intercept and weighted rules: paths of trees on random rows and statistics, thinned by lasso logistic regression.

    Both classes weigh the same.  Without two classes there is no rule, and the intercept gives the known class.
    """
    if len(y) == 0 or y.min() == y.max():
        return (4.0 if len(y) == 0 or y[0] else -4.0), []
    random = np.random.default_rng(3)
    rules = []
    for _ in range(trees):
        rows = random.integers(0, len(y), min(len(y), 4000))
        rules += _grow(x[rows], y[rows], random.permutation(x.shape[1])[: max(3, x.shape[1] * 2 // 3)], depth)
    rules = list(dict.fromkeys(rules))
    if not rules:
        return 0.0, []
    holds = np.column_stack([_holds(x, r) for r in rules]).astype(float)
    weight = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum())
    center = weight @ holds
    z = holds - center
    rate = 4 / max(np.linalg.eigvalsh((z * weight[:, None]).T @ z).max(), 1e-9)
    w = ahead = np.zeros(len(rules))
    b, t = 0.0, 1.0
    for _ in range(steps):
        error = weight * (1 / (1 + np.exp(-(z @ ahead + b))) - y)
        b -= 4 * error.sum()
        new = ahead - rate * (z.T @ error)
        new = np.sign(new) * np.maximum(np.abs(new) - rate * penalty, 0)
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, w = new + (before - 1) / t * (new - w), new
    return float(b - w @ center), [(float(v), r) for v, r in zip(w, rules) if v]


def as_column(intercept: float, rules: list[tuple[float, tuple]]) -> Column:
    """The rules as one Spark expression over the columns of ``statistics``: the probability of good quality."""
    total = F.lit(intercept)
    for weight, rule in rules:
        tests = [F.col(STATISTICS[f]) > cut if above else F.col(STATISTICS[f]) <= cut for f, above, cut in rule]
        total = total + F.when(reduce(Column.__and__, tests), F.lit(weight)).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """Each document's quality from 0 to 1: rows of doc_id and score.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1; nulls are ignored); other columns are ignored.
    Rules are fitted on the statistics of about ``most`` labelled documents at most, those with the lowest hashes of their ids; an id counts once.
    Null and empty texts get a score like any other.
    """
    measured = stored(statistics(docs), "quality")
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
    # A bound on the hash lets each task choose its rows alone, so what reaches the driver doesn't grow with the number of tasks.
    bound = -(2**63) + min(2**64 - 1, 2**64 * most // max(known.count(), 1))
    chosen = measured.join(known.where(F.xxhash64("doc_id") <= bound), "doc_id").groupBy("doc_id").agg(F.min(F.struct(*STATISTICS, "quality")).alias("row"))
    sample = chosen.select("doc_id", "row.*").toPandas().sort_values("doc_id")
    return measured.select("doc_id", as_column(*fit(sample[list(STATISTICS)].to_numpy(float), sample["quality"].to_numpy(int))).alias("score"))


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learnt from three quarters of the labels; ``held_out`` marks the documents of the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = read(spark, tables_dir, "labels").where(~held_out)
    scores = score_quality(read(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
