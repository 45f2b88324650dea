"""Epoch-aligned time windows over timed rows.

A window of length ``size`` every ``slide`` covers ``[tick - size, tick)`` and is
labelled by its end ``tick``, a multiple of ``slide`` after the epoch.  A row at
``ts`` falls in the ``size / slide`` windows ending at ``b, b + slide, ...`` where
``b = floor(ts / slide) * slide + slide``; a row exactly on a boundary is outside
the window ending there.  Times are handled as epoch microseconds, so results do
not depend on the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

US = 1_000_000


@dataclass(frozen=True)
class Windows:
    """Window length and slide in seconds; the slide must divide the length."""

    size_s: int = 10
    slide_s: int = 5

    def __post_init__(self):
        if self.size_s <= 0 or self.slide_s <= 0 or self.size_s % self.slide_s:
            raise ValueError("window size must be a positive multiple of the slide")

    @property
    def size_us(self) -> int:
        return self.size_s * US

    @property
    def slide_us(self) -> int:
        return self.slide_s * US

    @property
    def per_row(self) -> int:
        """How many windows hold each row."""
        return self.size_s // self.slide_s


# The detector's windows: 10 s long, every 5 s.
DETECTOR_WINDOWS = Windows(10, 5)


def micros(ts) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def floor_to(us: Column, step_us: int) -> Column:
    return us - F.pmod(us, F.lit(step_us))


def bucket_end_us(ts, w: Windows) -> Column:
    """End of the slide-long bucket holding ``ts``: the first window end after it."""
    return floor_to(micros(ts), w.slide_us) + F.lit(w.slide_us)


def window_ends_us(ts, w: Windows) -> Column:
    """array<bigint> of the ends of every window holding ``ts``."""
    b = bucket_end_us(ts, w)
    return F.array(*[b + F.lit(k * w.slide_us) for k in range(w.per_row)])


def last_tick_us(ts_max_us: Column, w: Windows) -> Column:
    """The last tick with any count: the end of the last window holding the latest row."""
    return floor_to(ts_max_us, w.slide_us) + F.lit(w.size_us)


def sliding_windows(lines: DataFrame, w: Windows = DETECTOR_WINDOWS, ts: str = "ts") -> DataFrame:
    """One row per (input row, window holding it): window_start, window_end and the input columns."""
    end = F.explode(window_ends_us(ts, w)).alias("_end")
    return lines.select(end, *lines.columns).select(
        F.timestamp_micros(F.col("_end") - F.lit(w.size_us)).alias("window_start"),
        F.timestamp_micros("_end").alias("window_end"),
        *lines.columns,
    )


def tumbling_batches(lines: DataFrame, interval_s: int = 60, ts: str = "ts") -> DataFrame:
    """Rows per epoch-aligned arrival interval [batch_start, batch_end): one row per non-empty batch."""
    step = interval_s * US
    start = floor_to(micros(ts), step)
    return (
        lines.groupBy(start.alias("_start"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            F.timestamp_micros("_start").alias("batch_start"),
            F.timestamp_micros(F.col("_start") + F.lit(step)).alias("batch_end"),
            "lines",
        )
    )
