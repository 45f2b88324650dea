"""Mix sources to target weights, up to whole words, repeating small sources and cutting large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import count_words, read, running_total, stored


def budgets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Each source's words and its target, from rows of (origin, size).

    Sources in order of name take ``weights`` in turn and split ``share`` times all words by weight.
    A target stops at ``most`` times its source's words; what is over goes to the others by weight.
    That is a common level: a target is the smaller of level x weight and its limit.  Sources are
    ordered by limit / weight, so those that stop come first, and running sums give the level.
    """
    per = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy("origin")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    per = per.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    per = per.withColumn("order", F.struct(F.col("limit") / F.col("weight"), F.col("origin")))
    order, everything = Window.orderBy("order"), Window.partitionBy()
    stopped = F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("limit")
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - stopped) / open_weight
    # The level holds from the first source that does not reach its limit; with none, all stop.
    per = per.withColumn("level", level).withColumn("below", F.col("level") * F.col("weight") < F.col("limit"))
    per = per.withColumn("level", F.min_by("level", F.when(F.col("below"), F.col("order"))).over(everything))
    target = F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return per.select("origin", "source_size", target.cast("double").alias("target"))


def _sized(docs: DataFrame, seed: int) -> dict:
    """Columns that place a document in its source's random order.  Null sources sort after all names."""
    return {
        "origin": F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source"))),
        "key": F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")),
        "size": count_words(F.col("text")),
    }


def shares(sizes: DataFrame, weights=(5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source: its words, target, whole passes, and where the last, partial pass ends.

    The partial pass takes documents in order of their random key until its words are used up:
    all with a key below ``cut_key``, and the first ``cut_words`` words of those at it.
    """
    plan = budgets(sizes, weights, share, most)
    whole = F.floor(F.round("target") / F.greatest("source_size", F.lit(1)))
    plan = plan.withColumn("passes", whole).withColumn("rest", (F.round("target") - whole * F.col("source_size")).cast("long"))
    # Repeated rows have one key; together they are one entry of the order.
    entries = sizes.groupBy("origin", "key").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    at = running_total(entries.where("size > 0"), "origin", "key", "size", "before").join(plan.select("origin", "rest"), "origin")
    cut = at.where("before <= rest AND rest < before + size").select(
        "origin", F.col("key").alias("cut_key"), F.floor((F.col("rest") - F.col("before")) / F.col("rows")).alias("cut_words"))
    return plan.join(cut, "origin", "left").drop("rest")


def _taken():
    part = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(F.col("key") == F.col("cut_key"), F.col("cut_words")).otherwise(0)
    return (F.col("passes") * F.col("size") + F.coalesce(part, F.lit(0))).cast("long")


def _planned(rows: DataFrame, plan: DataFrame, most: int = 100_000) -> DataFrame:
    """Gives each row its source's shares.  Their table goes to every task whole, so texts stay where they are, unless there are over ``most`` sources."""
    plan = stored(plan, "mix-shares")
    return rows.join(F.broadcast(plan) if plan.count() <= most else plan, "origin")


def mix(docs: DataFrame, weights=(5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """How many words a weighted mix of sources takes from each document.

    ``docs`` has doc_id, text and source; other columns are ignored.  Returns doc_id, source, size
    (words), source_size, target and taken.  Each source's taken words equal its rounded target, less
    at most the rows that repeat the one document at the cut.  Null or empty texts have size 0 and are
    not taken; a null source is a source of its own; an empty table gives an empty result.
    """
    sizes = stored(docs.select("doc_id", "source", *[c.alias(n) for n, c in _sized(docs, seed).items()]), "mix")
    return _planned(sizes, shares(sizes, weights, share, most)).select(
        "doc_id", "source", "size", "source_size", "target", _taken().alias("taken"))


def mixed_texts(docs: DataFrame, weights=(5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """The mix itself: the rows of ``docs``, each repeated for every whole pass, with the part taken last cut short.

    Keeps the columns of ``docs``; ``n_chars``, if present, follows the text.  Documents that the mix does not take are gone.
    """
    columns = docs.columns
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    sized = docs.select(row, *[c.alias(n) for n, c in _sized(docs, seed).items()])
    plan = shares(stored(sized.select("origin", "key", "size"), "mix"), weights, share, most)
    taken = _planned(sized, plan).withColumn("taken", _taken()).where("taken > 0")
    words = F.explode(F.transform(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")),
                                  lambda i: F.least(F.col("size"), F.col("taken") - (i - 1) * F.col("size"))))
    out = taken.select("row", "size", words.alias("words"))
    cut = F.regexp_extract(F.col("row.text"), r"^[\x20\x09-\x0D]*", 0)
    text = F.when(F.col("words") == F.col("size"), F.col("row.text")).otherwise(
        F.concat(cut, F.array_join(F.slice(F.split(F.substring(F.col("row.text"), F.length(cut) + 1, F.length("row.text")), r"[\x20\x09-\x0D]+"), F.lit(1), F.col("words").cast("int")), " ")))
    out = out.withColumn("text", text)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return out.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in columns])


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents by source takes from each: weights 5, 2, 1 in turn, 150% of all words, twice a source at most."""
    return mix(read(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")
