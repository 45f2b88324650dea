"""Shifts in a token's rate, found by cumulative sums of how far its counts stray from their mean."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.counts import token_rows
from tidemark.operators.windows import US, floor_to, micros

LEAST_SUM = 10  # a sum must pass this to count as a shift, however steady the token is


def _shifts(codes: np.ndarray, at: np.ndarray, count: np.ndarray, tokens: int, length: int) -> Iterator[tuple[int, str, int, int]]:
    """(token, direction, flagged, started) of ``tokens`` tokens side by side, interval by interval; intervals without a count are 0.

    ``at`` rises; it numbers the intervals from 0 to ``length`` - 1.
    """
    total, squares = np.bincount(codes, count, tokens), np.bincount(codes, count.astype(float) ** 2, tokens)
    mean, spread = total / length, np.sqrt(length * squares - total**2) / length
    limit = np.maximum(5 * spread, LEAST_SUM)
    sums = {"up": np.zeros(tokens), "down": np.zeros(tokens)}
    starts = {"up": np.zeros(tokens, np.int64), "down": np.zeros(tokens, np.int64)}
    edges = np.searchsorted(at, np.arange(length + 1))
    for t in range(length):
        x, now = np.zeros(tokens), slice(edges[t], edges[t + 1])
        x[codes[now]] = count[now]
        for direction, new in (("up", sums["up"] + x - mean - spread), ("down", sums["down"] + mean - spread - x)):
            new = np.maximum(new, 0)
            starts[direction][sums[direction] == 0] = t
            flagged = np.flatnonzero(new > limit)
            yield from ((k, direction, t, starts[direction][k]) for k in flagged.tolist())
            new[flagged] = 0
            sums[direction] = new


def _scan(first: int, length: int, step: int, side_by_side: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def flags(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("_at", kind="stable")
            codes, tokens = pd.factorize(rows["token"])
            found = _shifts(codes, ((rows["_at"] - first) // step).to_numpy(), rows["n"].to_numpy(), len(tokens), length)
            out = pd.DataFrame(found, columns=["token", "direction", "flagged", "started"])
            return out.assign(token=tokens[out["token"].astype(int)], flagged=out["flagged"] * step + first, started=out["started"] * step + first)

        # Rows come sorted by token; the last token of a batch may go on in the next one.
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            if held["token"].nunique() > side_by_side:
                open_token = held["token"] == held["token"].iloc[-1]
                yield flags(held[~open_token])
                held = held[open_token]
        if held is not None and len(held):
            yield flags(held)
    return run


def rate_shifts(lines: DataFrame, interval_s: int = 60, side_by_side: int = 1000) -> DataFrame:
    """(token, direction, flagged_at, started_at): when a token becomes clearly more (up) or less (down) frequent than it usually is.

    Tokens are counted per interval.  Two sums add up how far each count lies above the mean plus one standard deviation, or below the mean
    minus one; a shift is flagged when a sum exceeds five deviations and 10, and the sum starts again.  ``started_at`` is where the
    sum last left 0.  Tokens that occur 10 times or less can never be flagged and leave before the scan.
    """
    step = interval_s * US
    at = floor_to(micros("ts"), step)
    first, last = lines.where("line IS NOT NULL").agg(F.min(at), F.max(at)).first()
    counts = token_rows(lines).groupBy("token", at.alias("_at")).agg(F.count("*").alias("n"))
    counts = counts.withColumn("_total", F.sum("n").over(Window.partitionBy("token"))).where(F.col("_total") > LEAST_SUM).drop("_total")
    length = 0 if first is None else (last - first) // step + 1
    found = counts.repartition("token").sortWithinPartitions("token").mapInPandas(
        _scan(first or 0, length, step, side_by_side), "token string, direction string, flagged long, started long")
    return found.select("token", "direction", F.timestamp_micros("flagged").alias("flagged_at"), F.timestamp_micros("started").alias("started_at"))
