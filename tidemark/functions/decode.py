"""Byte decoding of captured cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(binary) -> Column:
    """Decode bytes as UTF-8; each maximal ill-formed subsequence becomes one U+FFFD.

    Latin-1 bytes of older writers, invalid and truncated sequences are replaced
    instead of failing the job.  Empty bytes give '' and null stays null.
    """
    b = F.col(binary) if isinstance(binary, str) else binary
    return F.make_valid_utf8(b.cast("string"))
