"""Prepare a training corpus: keep good texts, drop near copies and repeated passages, mix the sources, and pack.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as Parquet and read
again as the next stage's ``docs``.  All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read, stored
from tidemark.llm.mixing import mixed_texts
from tidemark.llm.near import without_near_duplicates
from tidemark.llm.packing import pack
from tidemark.llm.quality import score_quality
from tidemark.llm.repeats import remove_repeats


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality rules, learnt from the table of labels, find more likely bad than good."""
    scores = score_quality(docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text"), _labels(docs, read(spark, tables_dir, "labels")))
    good = scores.where("score >= 0.5").select(F.col("doc_id").alias("row")).distinct()
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return docs.select(F.struct(*columns).alias("all"), F.xxhash64("doc_id", "text").alias("row")).join(good, "row", "left_semi").select("all.*")


def _labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels by the key of each row, as ids can repeat."""
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"))
    return rows.join(labels.select("doc_id", "quality"), "doc_id").select(F.col("row").alias("doc_id"), "quality")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80% of its five-word shingles."""
    return without_near_duplicates(docs, words=5, percent=80)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of 200 bytes and more that occur twice out of the texts; a text with nothing left goes."""
    columns = docs.columns
    cut = remove_repeats(docs, window=200, as_text=True).where("kept <> '' OR n_bytes = 0")
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cut.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in columns])


def mix_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats small sources and cuts large ones to reach their weights."""
    return mixed_texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the texts into sequences of 2048 tokens, repeated documents in different ones; TOKENIZER_DIR names the folder of the vocabulary."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), copies_apart=True)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("repeated-passage removal", drop_repeated_passages),
    ("source mixing", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
