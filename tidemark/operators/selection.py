"""Exact order statistics of a large column by distributed histogram refinement."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def distinct_quantile(df: DataFrame, column: str, q: float) -> int | None:
    """The smallest value v such that at least a fraction ``q`` of the distinct values are <= v.

    Each round counts distinct values per bucket of the current range (at most
    ``BUCKETS`` rows reach the driver), keeps the bucket holding the wanted rank
    and splits it again, until the range is one value.  Every round is one
    aggregation over the column with the range pushed down as a filter.
    """
    v = F.col(column)
    values = df.select(v).where(v.isNotNull())
    n, lo, hi = values.agg(F.count_distinct(v), F.min(v), F.max(v)).first()
    if not n:
        return None
    frac = Fraction(str(q))
    k = max(1, -(-(frac.numerator * n) // frac.denominator))  # rank of the answer, 1-based
    while lo < hi:
        step = -(-(hi - lo + 1) // BUCKETS)
        # Decimal arithmetic: the distance between two longs can exceed the long range.
        offset = v.cast("decimal(20,0)") - F.lit(lo).cast("decimal(20,0)")
        bucket = F.floor(offset / F.lit(step).cast("decimal(20,0)")).cast("long")
        hist = (
            values.where(v.between(lo, hi)).groupBy(bucket.alias("b")).agg(F.count_distinct(v).alias("c")).collect()
        )
        below = 0
        for row in sorted(hist, key=lambda r: r["b"]):
            if below + row["c"] >= k:
                k -= below
                lo, hi = lo + row["b"] * step, min(hi, lo + row["b"] * step + step - 1)
                break
            below += row["c"]
        else:
            raise AssertionError("rank beyond the values counted")
    return lo
