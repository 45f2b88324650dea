"""Small stored summaries of a feed's tokens, one for each hour, that answer for any span of hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.counts import token_rows
from tidemark.operators.windows import US, floor_to, micros

HOUR_US = 3600 * US
#: Estimated counts are off by at most 3.5 / TRACKED of a span's occurrences, here 0.043%.
TRACKED = 8192
#: The number of distinct tokens is off by about 0.8% (one standard deviation).
DISTINCT_BITS = 14


def hourly_summaries(lines: DataFrame) -> DataFrame:
    """(hour, occurrences, distinct, frequent): for each hour with tokens, their number and two mergeable sketches.

    ``hour`` is its start in epoch microseconds.  Each task sums up its own rows, so only sketches are shuffled.
    """
    tokens = token_rows(lines).select(floor_to(micros("ts"), HOUR_US).alias("hour"), "token")
    return tokens.groupBy("hour").agg(
        F.count("*").alias("occurrences"), F.hll_sketch_agg("token", DISTINCT_BITS).alias("distinct"),
        F.expr(f"approx_top_k_accumulate(token, {TRACKED})").alias("frequent"))


def span_statistics(summaries: DataFrame, hours: int = 3, share: float = 0.0045) -> DataFrame:
    """(span_end, occurrences, distinct_tokens, frequent) of every span of ``hours`` hours that ends at a full hour and has tokens.

    ``frequent`` lists (token, n) of the tokens that make up at least about ``share`` of the occurrences.
    """
    ends = F.explode(F.sequence(F.col("hour") + F.lit(HOUR_US), F.col("hour") + F.lit(hours * HOUR_US), F.lit(HOUR_US)))
    spans = summaries.withColumn("_end", ends).groupBy("_end").agg(
        F.sum("occurrences").alias("occurrences"), F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct_tokens"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(frequent, {TRACKED}), {int(1 / share) + 1})").alias("_top"))
    frequent = F.transform(F.filter("_top", lambda t: t["count"] >= share * F.col("occurrences")), lambda t: F.struct(t["item"].alias("token"), t["count"].alias("n")))
    return spans.select(F.timestamp_micros("_end").alias("span_end"), "occurrences", "distinct_tokens", frequent.alias("frequent"))
