"""Alerts on tokens that are frequent now: totals fade with time, so alerts clear and quiet tokens are forgotten.

The counts of closed windows are read as a stream.  Tokens are dealt to a fixed number of groups, and each group's totals are one value of
the stream's checkpointed state, worked on side by side.  A total is kept as of the token's last count; what it has faded to since
then follows from the time that passed, so results don't depend on how the feed is cut into batches.
"""

from __future__ import annotations

import io
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.windows import DETECTOR_WINDOWS, Windows
from tidemark.sources.commits import read_batches
from tidemark.streaming.common import apply_trigger, read_stream, rocksdb_state, write_batch
from tidemark.streaming.detector import THRESHOLD, WINDOW_COUNTS_TABLE

#: A total below this counts as nothing.
FORGOTTEN = 0.01

#: What is known of each token: its total as of ``tick``, its last count; when its alert was raised (-1: there is none) and the highest total since.
STATE = {"token": "str", "total": "float64", "tick": "int64", "raised": "int64", "peak": "float64"}
#: An alert as of its token's last count; ``cleared`` is null while it stood.  Times are epoch microseconds.
ALERTS = "token string, raised long, cleared long, peak double, total double, tick long"


class Fading:
    """The rules: the length of a tick and the half-life in microseconds, and the threshold of an alert."""

    def __init__(self, w: Windows, half_life_s: int, threshold: float) -> None:
        self.slide, self.half, self.threshold = w.slide_us, half_life_s * 1_000_000 // w.slide_us, threshold

    def after(self, total: np.ndarray, ticks: np.ndarray) -> np.ndarray:
        """What ``total`` has faded to after so many ticks."""
        return total * 0.5 ** (ticks / self.half)

    def cleared(self, total: np.ndarray, tick: np.ndarray) -> np.ndarray:
        """The first tick after ``tick`` at which a ``total`` above the threshold, without further counts, no longer is."""
        ticks = np.maximum(np.ceil(self.half * np.log2(np.maximum(total, self.threshold) / self.threshold)), 1)
        # The logarithm can be off by a rounding error.
        ticks += self.after(total, ticks) > self.threshold
        ticks -= (ticks > 1) & (self.after(total, ticks - 1) <= self.threshold)
        return (tick + ticks * self.slide).astype("int64")

    def fold(self, known: pd.DataFrame, counts: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
        """The tokens known after ``counts`` (token, tick, n), and the alerts that changed or cleared.  All ticks come after those of earlier calls."""
        new = pd.Index(counts["token"].unique()).difference(known["token"], sort=False)
        known = pd.concat([known, pd.DataFrame({"token": new, "total": 0.0, "tick": counts["tick"].min(), "raised": -1, "peak": 0.0})], ignore_index=True)
        token, total, tick, raised, peak = (known[c].to_numpy(copy=True) for c in STATE)
        counts = counts.assign(at=pd.Index(token).get_indexer(counts["token"])).sort_values("tick", kind="stable")
        ended = []

        def clear(at: np.ndarray, until: np.ndarray) -> None:
            """Ends the alerts that cleared by ``until`` with no count since."""
            at = at[raised[at] >= 0]
            when = self.cleared(total[at], tick[at])
            at, when = at[when <= until], when[when <= until]
            ended.append(pd.DataFrame({"token": token[at], "raised": raised[at], "cleared": when, "peak": peak[at], "total": total[at], "tick": tick[at]}))
            raised[at] = -1

        for now, rows in counts.groupby("tick", sort=True):
            at, n = rows["at"].to_numpy(), rows["n"].to_numpy()
            clear(at, now - self.slide)
            ticks = (now - tick[at]) // self.slide
            faded = np.where(self.after(total[at], np.maximum(ticks - 1, 0)) < FORGOTTEN, 0.0, self.after(total[at], ticks))
            total[at], tick[at] = faded + n, now
            low, high = at[total[at] <= self.threshold], at[total[at] > self.threshold]
            low = low[raised[low] >= 0]
            ended.append(pd.DataFrame({"token": token[low], "raised": raised[low], "cleared": now, "peak": peak[low], "total": total[low], "tick": now}))
            raised[low] = -1
            fresh = raised[high] < 0
            peak[high] = np.where(fresh, total[high], np.maximum(peak[high], total[high]))
            raised[high[fresh]] = now
        last = counts["tick"].max()
        clear(np.arange(len(token)), last)
        known = pd.DataFrame(dict(zip(STATE, (token, total, tick, raised, peak))))
        standing = known[(known["raised"] >= 0) & known["token"].isin(counts["token"])].assign(cleared=None)
        known = known[self.after(known["total"], (last - known["tick"]) // self.slide) >= FORGOTTEN]
        return known, pd.concat([x for x in (*ended, standing) if len(x)] or [standing])[["token", "raised", "cleared", "peak", "total", "tick"]]


def _keep(rules: Fading) -> Callable:
    def run(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        known = pd.read_feather(io.BytesIO(state.get[0])) if state.exists else pd.DataFrame({c: pd.Series(dtype=t) for c, t in STATE.items()})
        known, alerts = rules.fold(known, pd.concat(list(batches))[["token", "tick", "n"]])
        if len(known):
            data = io.BytesIO()
            known.reset_index(drop=True).to_feather(data)
            state.update((data.getvalue(),))
        elif state.exists:
            state.remove()
        yield alerts.astype({"cleared": "Int64"})
    return run


def start_fading_alerts(counts: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None, w: Windows = DETECTOR_WINDOWS,
                        half_life_s: int = 600, threshold: float = THRESHOLD, groups: int = 64):
    """Keep fading totals of closed-window ``counts`` (a stream of tick, token, n) and write each batch's new, changed and cleared alerts.

    ``groups`` is how many parts the tokens are dealt to; it stays the same for a checkpoint.  Each part must fit a task's memory: only tokens
    seen in about the last ten half-lives are in it.
    """
    keyed = counts.select(F.pmod(F.xxhash64("token"), F.lit(groups)).alias("part"), "token", F.unix_micros("tick").alias("tick"), "n")
    alerts = keyed.groupBy("part").applyInPandasWithState(_keep(Fading(w, half_life_s, threshold)), ALERTS, "tokens binary", "update", "NoTimeout")
    writer = alerts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(lambda batch, i: write_batch(batch, out_root, i))
    with rocksdb_state(counts.sparkSession):
        return apply_trigger(writer, trigger).start()


def read_fading_alerts(spark: SparkSession, out_root: str, last_tick_us: int, w: Windows = DETECTOR_WINDOWS, half_life_s: int = 600, threshold: float = THRESHOLD) -> DataFrame:
    """(token, raised_at, cleared_at, peak) of all alerts so far, as they stand at ``last_tick_us``."""
    rules = Fading(w, half_life_s, threshold)

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for alerts in batches:
            when = rules.cleared(alerts["total"].to_numpy(), alerts["tick"].to_numpy())
            ended = alerts["cleared"].astype("Int64").fillna(pd.Series(when, alerts.index))
            yield alerts.assign(cleared=ended.where(ended <= last_tick_us))

    schema = StructType.fromDDL(ALERTS)
    # A cleared alert comes after all its standing ones, or with the same last count.
    order = F.struct("tick", F.col("cleared").isNotNull())
    newest = read_batches(spark, out_root, schema).groupBy("token", "raised").agg(*[F.max_by(c, order).alias(c) for c in ("cleared", "peak", "total", "tick")])
    return newest.select(*schema.fieldNames()).mapInPandas(settle, ALERTS).select(
        "token", F.timestamp_micros("raised").alias("raised_at"), F.timestamp_micros("cleared").alias("cleared_at"), "peak")


def counts_stream(spark: SparkSession, path: str) -> DataFrame:
    """The closed-window counts that ``start_window_counts`` appends to, as a stream."""
    return read_stream(spark, path, WINDOW_COUNTS_TABLE)
