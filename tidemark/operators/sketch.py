"""Count-min sketch of token totals, built and probed with Spark aggregates.

The sketch is ``depth`` rows of ``width`` counters.  Each token adds its weight
to one counter per row, chosen by a row-seeded 64-bit hash; its estimate is the
smallest of its counters.  Estimates never fall below the true total, and with
``width = ceil(e / epsilon)`` and ``depth = ceil(ln(1 / delta))`` each exceeds it
by at most ``epsilon * N`` with probability ``1 - delta``, N being the total
weight.  The counters are a grouped count with a fixed number of groups, so
their size is known before they are collected and inlined as literals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dimensions(epsilon: float, delta: float) -> tuple[int, int]:
    return math.ceil(math.e / epsilon), math.ceil(math.log(1.0 / delta))


def bucket(token: Column, row: int, width: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(row), token), F.lit(width)).cast("int")


def build(items: DataFrame, width: int, depth: int, token: str = "token", weight: str = "weight") -> list[list[int]]:
    """The sketch's counters, depth x width; at most depth * width rows reach the driver."""
    rows = items.select(
        F.explode(F.array(*[F.struct(F.lit(r).alias("r"), bucket(F.col(token), r, width).alias("b")) for r in range(depth)])).alias("_rb"),
        F.col(weight).alias("_w"),
    )
    cells = rows.groupBy(F.col("_rb.r").alias("r"), F.col("_rb.b").alias("b")).agg(F.sum("_w").alias("c")).collect()
    counters = [[0] * width for _ in range(depth)]
    for c in cells:
        counters[c["r"]][c["b"]] = int(c["c"])
    return counters


def estimate(token: Column, counters: list[list[int]]) -> Column:
    """The smallest counter of the token across rows, as a literal-array lookup."""
    width = len(counters[0])
    probes = [
        F.element_at(F.expr("cast(array(%s) as array<bigint>)" % ",".join(map(str, row))), bucket(token, r, width) + 1)
        for r, row in enumerate(counters)
    ]
    return F.least(*probes) if len(probes) > 1 else probes[0]
