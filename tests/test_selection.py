import math
import random

import pytest

from tidemark.operators.selection import distinct_quantile


@pytest.mark.parametrize("q", [0.0, 0.5, 0.95, 1.0])
def test_distinct_quantile_is_exact_on_skewed_values(spark, q):
    rng = random.Random(7)
    # A third of the values in one narrow cluster, the rest spread over the whole 63-bit range, with repeats.
    values = [10**12 + rng.randrange(500) for _ in range(700)]
    values += [rng.randrange(-(2**62), 2**62) for _ in range(1400)]
    values += values[:300] + [-(2**63), 2**63 - 1]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "seq long")
    distinct = sorted(set(values))
    k = max(1, math.ceil(q * len(distinct)))
    assert distinct_quantile(df, "seq", q) == distinct[k - 1]


def test_distinct_quantile_of_nothing(spark):
    assert distinct_quantile(spark.createDataFrame([(None,)], "seq long"), "seq", 0.95) is None
