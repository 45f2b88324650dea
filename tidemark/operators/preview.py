"""First rows of each batch, as a per-batch printout shows them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, group: str, order: list, n: int = 10, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in the given order, ranked 1..n.

    ``row_number() <= n`` lets Spark cut each group to ``n`` rows per task before
    the shuffle, so a large group never travels whole.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
