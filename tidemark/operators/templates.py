"""Templates of log lines: which words are the same in many lines, and which vary."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir

WORD_ENDS = r"[\s+|:=]+"
VARIABLE = "\t"  # stands for a varying word inside paths; no word holds white space


def _path(words: Column, fixed: set[str]) -> Column:
    """The way of ``words`` down the tree, each step led by a space: the word where that leads to a ``fixed`` path, else VARIABLE."""
    def step(path: Column, word: Column) -> Column:
        onward = F.concat(path, F.lit(" "), word)
        return F.when(onward.isin(*sorted(fixed)), onward).otherwise(F.concat(path, F.lit(" " + VARIABLE)))
    return F.aggregate(words, F.lit(""), step)


def line_templates(lines: DataFrame, depth: int = 12, share: float = 0.005, least: int = 10) -> DataFrame:
    """``lines`` with a column ``template``: the line's first ``depth`` words, with * for words that vary, and ... if there are more.

    Words end at white space, +, |, : and =.  They form a tree: a word is fixed if at least ``share`` of all lines, and ``least`` lines, have it
    in this place after the same template so far.  The result does not depend on the order of lines.  A null line has no template, one without
    words an empty one.

    At most 1 / ``share`` words can be fixed in each place, so the tree is small enough to be part of the plan, whatever the input.  Words that
    are too rare in their place to be fixed anywhere are blanked first, and equal rows counted, so the lines are not read again for each level.
    """
    shared_dir(lines.sparkSession)
    words = F.array_remove(F.split("line", WORD_ENDS, -1), "")
    first = lines.where("line IS NOT NULL").select(F.slice(words, 1, depth).alias("words"))
    limit = max(least, ceil(share * first.count()))
    common = first.select(F.posexplode("words").alias("place", "word")).groupBy("place", "word").count().where(F.col("count") >= limit).collect()
    common = sorted(f"{r.place} {r.word}" for r in common)
    blanked = F.transform("words", lambda w, place: F.when(F.concat(place.cast("string"), F.lit(" "), w).isin(*common), w).otherwise(VARIABLE))
    rows = first.select(blanked.alias("words")).groupBy("words").agg(F.count("*").alias("n")).checkpoint()

    fixed: set[str] = set()
    for place in range(depth):
        word = F.get("words", F.lit(place))
        onward = F.concat(_path(F.slice("words", 1, place), fixed), F.lit(" "), word).alias("path")
        counted = rows.where(word != VARIABLE).groupBy(onward).agg(F.sum("n").alias("n"))
        fixed.update(r.path for r in counted.where(F.col("n") >= limit).collect())
    template = F.translate(F.substring(_path(F.slice(words, 1, depth), fixed), 2, 2**31 - 1), VARIABLE, "*")
    return lines.withColumn("template", F.concat(template, F.when(F.size(words) > depth, " ...").otherwise("")))
