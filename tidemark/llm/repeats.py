"""Remove long byte strings that occur more than once in a corpus, wherever they start."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read, stored
from tidemark.llm.rolling import Prefixes, chunks

_LAST = np.uint64(2**64 - 1)


def _digits(data: np.ndarray, offsets: np.ndarray, window: int, digit: int):
    """The digit positions that a chunk's windows sort by first, with the digits and their surroundings.

    Every window is filed under one digit: of the ``digit``-byte strings in it, that with the lowest
    hash, the first if several are equal.  Equal windows have the same digit at the same place.
    """
    span = window - digit + 1
    n = len(data)
    if n < window:
        return None
    lengths = np.diff(offsets)
    ends = np.repeat(offsets[1:], lengths)
    sums = Prefixes(data)
    grams = sums.windows(digit)
    place = np.arange(len(grams), dtype=np.uint64)
    low = np.uint64(max(1, int(n).bit_length()))
    order = (grams >> low << low) | place
    order[np.arange(digit, n + 1) > ends[: len(grams)]] = _LAST
    # The lowest of each run of `span` entries, from lowest-so-far values inside blocks of that length.
    blocks = -(-len(order) // span) * span
    padded = np.full(blocks, _LAST)
    padded[: len(order)] = order
    padded = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = n - window + 1
    lowest = np.minimum(behind[:windows], ahead[span - 1 : span - 1 + windows])
    inside = np.arange(window, n + 1) <= ends[:windows]
    lowest = lowest[inside]
    if not len(lowest):
        return None
    keep = np.ones(len(lowest), bool)
    keep[1:] = lowest[1:] != lowest[:-1]
    at = (lowest[keep] & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    text = np.searchsorted(offsets, at, "right") - 1
    left = np.maximum(at - (span - 1), offsets[text])
    right = np.minimum(at + window, offsets[text + 1])
    around = sums.spans(left, right) + (at - left).astype(np.uint64)
    return text, at - offsets[text], grams[at], around


def _texts(batch: pa.RecordBatch):
    return batch.column(batch.schema.get_field_index("text"))


def _file(window: int, digit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in chunks(_texts(batch)):
                found = _digits(data, offsets, window, digit)
                if found is not None:
                    text, at, grams, around = found
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(text + row)), pa.array(at.astype(np.int32)), pa.array(grams.view(np.int64)), pa.array(around.view(np.int64))],
                        ["row", "at", "digit", "around"])
    return run


def _open_windows(window: int, digit: int):
    """Full-depth hashes of the windows whose digit is repeated in differing surroundings."""
    span = window - digit + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2)
            for row, end, data, offsets in chunks(_texts(batch)):
                if len(data) < window:
                    continue
                places = at.slice(row, end - row)
                text = np.repeat(np.arange(end - row), np.diff(places.offsets.to_numpy()))
                digits = places.flatten().to_numpy() + offsets[text]
                starts = digits[:, None] - np.arange(span)
                valid = (starts >= offsets[text][:, None]) & (starts + window <= offsets[text + 1][:, None])
                starts = np.unique(starts[valid])
                if len(starts):
                    text = np.searchsorted(offsets, starts, "right") - 1
                    hashes = Prefixes(data).spans(starts, starts + window)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(text + row)), pa.array((starts - offsets[text]).astype(np.int32)), pa.array(hashes.view(np.int64))],
                        ["key", "at", "digit"])
    return run


def _cut(window: int, digit: int, as_text: bool):
    """Merges each text's repeated stretches and takes them out."""
    before = window - digit

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, closed, opened in zip(_texts(batch), batch.column("closed"), batch.column("opened")):
                data = (text.as_py() or "").encode()
                spans = []
                c = closed.values.to_numpy() if closed.is_valid else np.zeros(0, np.int32)
                o = opened.values.to_numpy() if opened.is_valid else np.zeros(0, np.int32)
                if len(c) + len(o):
                    starts = np.concatenate([np.maximum(c - before, 0), o])
                    ends = np.concatenate([np.minimum(c + window, len(data)), o + window])
                    order = np.argsort(starts)
                    starts, ends = starts[order], np.maximum.accumulate(ends[order])
                    first = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))
                    last = np.concatenate([first[1:] - 1, [len(ends) - 1]])
                    spans = list(zip(starts[first].tolist(), ends[last].tolist()))
                kept, last = [], 0
                for a, b in spans:
                    kept.append(data[last:a])
                    last = b
                kept.append(data[last:])
                kept = b"".join(kept).decode(errors="ignore") if as_text else b"".join(kept)
                out.append((len(data), [{"start": a, "end": b} for a, b in spans], kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in out], pa.int64()),
                 pa.array([x[1] for x in out], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array([x[2] for x in out], pa.string() if as_text else pa.binary())],
                ["row", "n_bytes", "removed", "kept"])
    return run


def remove_repeats(docs: DataFrame, window: int = 400, as_text: bool = False) -> DataFrame:
    """Each text without the bytes covered by a ``window``-byte string that also starts anywhere else in the corpus.

    ``docs`` has a ``text`` and any other columns, which come back packed in ``row``; added are n_bytes,
    removed (array of start and end, in bytes) and kept (the remaining bytes; ``as_text`` gives a string
    without the characters that a cut went through).  Texts are UTF-8 and null
    is empty.  Matches never cross texts; a match may overlap its copy, and all are judged on the input.

    Nothing is ordered: windows are grouped by hashes in two passes, and each keeps only those that still have an equal:

    1. by a string (the digit) of three quarters of the window, chosen by content, so that only about one position in
       fifty is filed.  Where a copy has the same surroundings too, every window around it is repeated;
    2. where surroundings differ, by the whole window, taken from one text for each kind of surroundings.

    The first pass counts its digits partly before the shuffle.  The second sends each window once, as three
    numbers; a frequent passage spreads over as many tasks as it has windows.
    """
    digit = window * 3 // 4
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    # Rows that repeat as a whole share this key, and so the stretches found in any of them.
    docs = docs.select(row.alias("row"), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("key"), "text")
    texts = docs.select("key", "text")
    filed = texts.mapInArrow(_file(window, digit), "row long, at int, digit long, around long")
    groups = filed.groupBy("digit").agg(F.count("*").alias("n"), F.min("around").alias("a"), F.max("around").alias("b"))
    groups = groups.where("n > 1").select("digit", (F.col("a") == F.col("b")).alias("same"))
    again = stored(filed.join(groups, "digit"), "repeats")
    around = again.where("NOT same").groupBy("digit", "around").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    places = again.join(around, ["digit", "around"], "left")
    closed, speaks = F.col("same") | (F.col("n") > 1), ~F.col("same") & ((F.col("n") == 1) | (F.col("row") == F.col("first")))
    places = places.groupBy(F.col("row").alias("key")).agg(
        F.collect_set(F.when(closed, F.col("at"))).alias("closed"), F.collect_set(F.when(speaks, F.col("at"))).alias("open"))
    docs = docs.join(places, "key", "left")
    # The same columns as below, so that the texts are shuffled once for both.
    windows = docs.where(F.size("open") > 0).select("key", "text", "open", "row").mapInArrow(_open_windows(window, digit), "key long, at int, digit long")
    windows = windows.withColumn("n", F.count("*").over(Window.partitionBy("digit")))
    opened = windows.where("n > 1").groupBy("key").agg(F.collect_set("at").alias("opened"))
    rows = docs.schema["row"].dataType.simpleString()
    return docs.join(opened, "key", "left").select("row", "text", "closed", "opened").mapInArrow(
        _cut(window, digit, as_text), f"row {rows}, n_bytes long, removed array<struct<start:int,end:int>>, kept {'string' if as_text else 'binary'}")


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without their repeated 400-byte strings: digests of what is left, and its text, where a cut character shows as U+FFFD."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "row.doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
