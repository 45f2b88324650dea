"""Find documents that share most of their word shingles, without comparing all pairs."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read, stored
from tidemark.llm.components import components
from tidemark.llm.rolling import BYTES, Prefixes, chunks, mixed

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FOLDED = BYTES.copy()
_FOLDED[65:91] = BYTES[97:123]
_ODD = np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``words``-word shingles, A-Z in lower case.

    A text of fewer words is one shingle; a text without words has none.
    """
    factors = mixed(np.arange(1, words + 1, dtype=np.uint64)) | _ODD
    for _, _, data, offsets in chunks(texts):
        inside = ~_SPACE[data]
        first = np.ones(len(data) + 1, bool)
        first[1:-1] = ~inside[:-1]
        first[offsets] = True
        starts = np.flatnonzero(inside & first[:-1])
        ends = np.flatnonzero(inside & np.concatenate([~inside[1:], [True]])[: len(data)] | inside & first[1:]) + 1
        hashes = Prefixes(data, _FOLDED).spans(starts, ends)
        bounds = np.searchsorted(starts, offsets)
        padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
        shingles = mixed(sum(padded[k : k + len(hashes)] * factors[k] for k in range(words)) + np.uint64(0))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if 0 < b - a < words:
                yield mixed(np.array([(hashes[a:b] * factors[: b - a]).sum()], np.uint64))
            else:
                yield np.unique(shingles[a : max(a, b - words + 1)])


def _paths(shingles: np.ndarray, seeds: np.ndarray, depth: int) -> np.ndarray:
    """The leaves that a set reaches: at each node the path so far picks a hash function, and its least shingle the branch."""
    path = seeds
    for _ in range(depth):
        pick = mixed(path + np.uint64(11)) | _ODD
        path = mixed(path * np.uint64(3) + (shingles[:, None] * pick).min(axis=0))
    return path


def _describe(words: int, paths: int, depth: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mixed(np.arange(1, paths + 1, dtype=np.uint64))
        for batch in batches:
            size, same, leaves = [], [], []
            for s in shingle_sets(batch.column(1), words):
                size.append(len(s))
                same.append(mixed(np.array([s.sum(), (s * (s >> np.uint64(7))).sum()], np.uint64)).tobytes() if len(s) else None)
                leaves.append(_paths(s, seeds, depth).view(np.int64) if len(s) else seeds[:0].view(np.int64))
            ends = np.cumsum([0, *map(len, leaves)]).astype(np.int32)
            leaves = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(leaves) if leaves else np.zeros(0, np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size, pa.int64()), pa.array(same, pa.binary()), leaves],
                                             ["row", "n_shingles", "same", "leaves"])
    return run


def _branch(words: int, paths: int, depth: int):
    """Sends each set on from the leaf it is in, down as many new paths as led there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mixed(np.arange(1, paths + 1, dtype=np.uint64))
        for batch in batches:
            at = batch.column(2).to_numpy().view(np.uint64)
            leaves = [_paths(s, mixed(seeds + leaf), depth).view(np.int64) for s, leaf in zip(shingle_sets(batch.column(3), words), at)]
            rows = np.repeat(np.arange(len(leaves)), paths)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                                              pa.array(np.concatenate(leaves) if leaves else np.zeros(0, np.int64))], ["id", "component", "leaf"])
    return run


def _cells(rows: DataFrame) -> DataFrame:
    """Cuts leaves (id, component, leaf, parts) into cells of two parts each, so that any two members share one.

    Cells inside one component are left out, and of cells with the same members one stays.
    """
    part, parts = F.pmod(F.xxhash64("id"), F.col("parts")), F.col("parts")
    other = F.explode(F.when(parts == 1, F.array(F.lit(0).cast("long"))).otherwise(F.array_remove(F.sequence(F.lit(0).cast("long"), parts - 1), part)))
    rows = rows.withColumn("part", part).withColumn("other", other)
    rows = rows.withColumn("meets", F.least("part", "other") * parts + F.greatest("part", "other")).select("id", "component", F.col("leaf").alias("loose"), "meets")
    cells = rows.groupBy("loose", "meets").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"),
                                               F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
    cells = cells.where("low < high").groupBy("n", "x", "y").agg(F.min(F.struct("loose", "meets")).alias("cell")).select("cell.*")
    return rows.join(cells, ["loose", "meets"])


def _compare(words: int, percent: int):
    """Links inside one group of documents, from exact set sizes; pairs that are already connected are skipped."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, known = table.column("id").to_numpy(), table.column("component").to_numpy()
        sets = list(shingle_sets(table.column("text").combine_chunks(), words))
        sizes = np.array([len(s) for s in sets])
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        label = np.unique(known, return_inverse=True)[1]
        hit, links = np.zeros(codes.max() + 1, bool), []
        for i in range(len(ids)):
            if (label == label[0]).all():
                break
            mine = codes[starts[i] : starts[i] + sizes[i]]
            hit[mine] = True
            common = np.add.reduceat(hit[codes].astype(np.int64), starts)
            hit[mine] = False
            near = 100 * common >= percent * (sizes + sizes[i] - common)
            for other in np.unique(label[near]):
                if other != label[i]:
                    j = np.flatnonzero(near & (label == other))[0]
                    links.append((ids[i], ids[j]))
                    label[label == other] = label[i]
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})
    return run


def _identified(docs: DataFrame) -> DataFrame:
    """Adds a key to each row; rows that repeat an id and its text share it."""
    return docs.withColumn("row", F.xxhash64("doc_id", "text"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, depth: int = 5, recall: float = 0.99999, block: int = 1000) -> DataFrame:
    """Groups of documents linked by similar shingle sets: the size of the intersection is ``percent`` % of the union's, or more.

    ``docs`` has doc_id (an integer) and text; other columns are ignored.  Returns doc_id, n_shingles,
    component_id (the smallest doc_id reachable over links), kept (that document), row, a key of doc_id
    and text, and component, a key of the group.  A text without words links with nothing.  A row without a doc_id links like any other, and
    is kept only if none in its group has one.  Rows that repeat a doc_id are separate documents.

    Equal sets form one class.  Each class is sent down random trees: a node picks a hash function, and
    the shingle with the least hash decides the branch, so two sets part with the share of shingles that
    they don't have in common.  As many paths are followed as bring a pair at the threshold together in a
    leaf with probability ``recall``.  Classes that share leaves form loose groups.  In groups of up to ``block`` classes
    all sets are compared in full.  Larger ones can be chains of texts that have little in common: there, neighbouring
    parts are compared first, which connects large groups of near copies, and then the members of each leaf that are not yet
    connected.  No task compares more than two parts of about ``block`` sets.  A leaf of more than ``paths`` parts branches on first.
    """
    paths = ceil(log(1 - recall) / log(1 - (percent / 100) ** depth))
    docs = _identified(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    sets = docs.select("row", "text").mapInArrow(_describe(words, paths, depth), "row long, n_shingles long, same binary, leaves array<long>")
    sets = stored(sets, "near")
    classes = stored(sets.where("same IS NOT NULL").groupBy("same").agg(F.min("row").alias("id")), "near")
    leaves = sets.select(F.col("row").alias("id"), "leaves").join(classes.select("id"), "id", "left_semi").select("id", F.explode("leaves").alias("leaf"))
    meet = leaves.groupBy("leaf").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last").drop("last")
    loose = stored(components(leaves.join(meet, "leaf").select(F.col("id").alias("a"), "b")), "near")

    sizes = loose.groupBy("component").agg(F.count("*").alias("n"))
    members = loose.join(sizes, "component").withColumn("parts", F.ceil(F.col("n") / block).cast("int"))
    members = members.select("id", F.col("component").alias("loose"), "parts", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"))
    # The members grow with the corpus, so they are merged with the texts at every size and never broadcast.
    texts = members.hint("merge").join(docs.select(F.col("row").alias("id"), "text"), "id").dropDuplicates(["id"])
    texts = stored(texts, "near")

    def compare(rows: DataFrame) -> DataFrame:
        rows = rows.select("loose", "meets", "id", "component", "text")
        return stored(rows.groupBy("loose", "meets").applyInArrow(_compare(words, percent), "a long, b long"), "near")

    both = F.when(F.col("parts") == 1, F.array("part")).otherwise(F.array("part", F.pmod(F.col("part") + 1, F.col("parts"))))
    links = compare(texts.withColumn("meets", F.explode(both)).withColumn("component", F.col("id")))
    found = components(links)
    cut = texts.where("parts > 1")
    if not cut.isEmpty():
        cut = stored(cut.join(found, "id", "left").select("id", "loose", F.coalesce("component", "id").alias("component")), "near")
        # Only leaves with several members, one of them outside its loose group's largest component, can still hold unconnected ones.
        sizes = cut.groupBy("loose", "component").agg(F.count("*").alias("n")).groupBy("loose").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
        astray = cut.join(sizes, "loose").where("component <> main").select("id")
        astray = stored(leaves.join(astray, "id").join(meet, "leaf", "left_semi").select("leaf").distinct(), "near")

        def sized(rows: DataFrame) -> DataFrame:
            held = rows.groupBy("leaf").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / block).alias("parts"))
            return stored(rows.join(held.where("low < high").select("leaf", "parts"), "leaf").select("id", "component", "leaf", "parts"), "near")

        bodies = texts.select("id", "text")
        inside = sized(leaves.join(astray, "leaf", "left_semi").distinct().join(cut, "id").select("id", "component", "leaf"))
        large = inside.where(F.col("parts") > paths)
        if not large.isEmpty():
            large = large.join(bodies.hint("merge"), "id").select("id", "component", "leaf", "text")
            large = sized(large.mapInArrow(_branch(words, paths, depth), "id long, component long, leaf long"))
            inside = inside.where(F.col("parts") <= paths).unionByName(large)
        found = components(links.unionByName(compare(_cells(inside).join(bodies.hint("merge"), "id"))))

    classes = classes.join(found, "id", "left").select("same", F.coalesce("component", "id").alias("component"))
    rows = docs.select("row", "doc_id").join(sets.select("row", "n_shingles", "same").distinct(), "row").join(classes, "same", "left")
    rows = rows.withColumn("component", F.coalesce("component", "row"))
    first = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    return rows.join(first, "component").select("doc_id", "n_shingles", "component_id", kept.alias("kept"), "row", "component")


def without_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its columns: that of the smallest doc_id, nulls last."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row"))
    kept = near_duplicates(docs, **settings).groupBy("component").agg(first.alias("first")).select("first.row")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    docs = docs.select(F.struct(*columns).alias("all"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row"))
    return docs.join(kept.hint("merge"), "row").dropDuplicates(["row"]).select("all.*")


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their near-duplicate groups: 3-word shingles, 85% in common."""
    return near_duplicates(read(spark, tables_dir, "documents"), words=3, percent=85).drop("row", "component")
