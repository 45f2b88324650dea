"""Text fingerprints that keep every word-shingle hash below a fixed share of the hash range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read

#: Longs in hash order start here.
LOWEST = -(2**63)


def sketch(text: Column, words: int = 5, keep: int = 8) -> Column:
    """The retained hashes of a text's ``words``-word shingles, in order: every hash in the lowest 1/``keep`` of the range.

    The smallest hash of all is kept too, so no text has an empty sketch.  Both rules survive a union,
    so the union of two sketches is a sketch of both texts together.  A text with fewer words is one shingle.
    """
    limit = LOWEST + 2**64 // keep
    # One-element arrays bind a value to a name, so that it is worked out once and not for every element.
    # The hash skips the nulls past the last word; the shingles that these leave incomplete are cut off.
    hashes = F.transform(F.array(F.split(text, r"[\x20\x09-\x0D]+")), lambda w: F.slice(
        F.transform(w, lambda _, i: F.xxhash64(*[F.get(w, i + k) for k in range(words)])),
        F.lit(1), F.greatest(F.size(w) - (words - 1), F.lit(1))))
    return F.transform(hashes, lambda h: F.array_sort(F.array_distinct(
        F.concat(F.filter(h, lambda x: x < limit), F.array(F.array_min(h))))))[0]


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other text has too."""
    return F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b))


def as_text(hashes: Column) -> Column:
    """A sketch as a string: each hash's leading 12 hexadecimal digits."""
    return F.array_join(F.transform(hashes, lambda h: F.substring(F.lpad(F.hex(h), 16, "0"), 1, 12)), "")


def _in_ranges(docs: DataFrame, rows: int, most: int) -> DataFrame:
    """Adds ``home``, a range of about ``rows`` neighbouring ids; each range also gets the row after its last one (``extra``).

    64 quantiles cut the ids into parts and each part is cut evenly, so uneven ids still spread.
    The table of first ids has at most ``most`` rows and is broadcast.
    """
    parts = 64
    at = F.percentile_approx("id", [k / parts for k in range(1, parts)], 10_000)
    n, low, high, cuts = docs.agg(F.count("*"), F.min("id"), F.max("id"), at).first()
    edges = [low or 0, *(cuts or [0] * (parts - 1)), (high or 0) + 1]
    pieces = max(1, min(n // rows, most) // parts)
    part = sum((F.col("id") >= e).cast("int") for e in edges[1:-1])
    start, end = (F.element_at(F.array(*[F.lit(e).cast("double") for e in edges[k:parts + k]]), part + 1) for k in (0, 1))
    piece = F.least(F.lit(pieces - 1), F.floor((F.col("id") - start) / F.greatest(end - start, F.lit(1.0)) * pieces))
    docs = docs.withColumn("range", part * pieces + piece)
    firsts = docs.groupBy("range").agg(F.min("id").alias("id"))
    before = F.coalesce(F.lag("range").over(Window.orderBy("range")), F.max("range").over(Window.partitionBy()))
    docs = docs.join(F.broadcast(firsts.select("id", before.alias("before"))), "id", "left")
    homes = F.when(F.col("before").isNull(), F.array("range")).otherwise(F.array("range", "before"))
    return docs.select("*", F.posexplode(homes).alias("extra", "home")).drop("range", "before")


def compare_neighbours(docs: DataFrame, words: int = 5, keep: int = 8, rows: int = 500, most: int = 100_000) -> DataFrame:
    """Fingerprints each text, and the text with its second half overwritten by the start of the next document's.

    ``docs`` has doc_id and text; other columns are ignored.  Order is by doc_id, null first, and repeated
    ids by content; the last document is followed by the first.  Null texts count as empty.  Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    """
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(LOWEST + 1)).cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = _in_ranges(docs, rows, most).repartition("home").withColumn("hashes", sketch(F.col("text"), words, keep))
    order = Window.partitionBy("home").orderBy("extra", "id", F.xxhash64("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    docs = docs.withColumn("after", F.lead("text").over(order)).withColumn("next", F.lead("hashes").over(order)).where("extra = 0")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("after", F.lit(1), half))
    docs = docs.withColumn("edited", edited).withColumn("edited_hashes", sketch(F.col("edited"), words, keep))
    return docs.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("hashes")).alias("fingerprint"), as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"), likeness(F.col("hashes"), F.col("next")).alias("near_next"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how near each is to an edited version and to its neighbour."""
    return compare_neighbours(read(spark, tables_dir, "documents"))
