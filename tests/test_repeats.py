"""Runs that are repeated, feeds that come late, live jobs, and state that spans days."""

import datetime as dt
import os
import threading
import time
from tidemark.plans import replica
from tidemark.sources import schemas

START = dt.datetime(2024, 1, 1, 23, 59, 50)


def _feed(spark, folder, *messages) -> str:
    """A folder with a change feed of (seq, op, value) for one cell."""
    rows = [(seq, op, "k", "f" if op == "delete_column" else None, "q" if op == "delete_column" else None, [("f", "q", value, 1)] if value else None, START) for seq, op, value in messages]
    spark.createDataFrame(rows, schemas.CHANGES).coalesce(1).write.parquet(os.path.join(folder, "mutations.parquet"))
    return folder


def test_a_late_older_write_stays_deleted_after_a_second_merge(spark, tmp_path):
    out, scan = str(tmp_path / "out"), spark.createDataFrame([], schemas.REPLICA_CELLS)
    for name, messages, want in (("first", [(1, "update", "a"), (5, "delete_column", None)], []), ("second", [(3, "update", "late")], []), ("third", [(9, "update", "new")], ["new"])):
        folder = _feed(spark, str(tmp_path / name), *messages)
        scan.write.parquet(os.path.join(folder, "replica_cells.parquet"))
        assert [r.value for r in replica.merge_changes_into_replica(spark, folder, out).collect()] == want


def _running(spark, rows):
    micros = lambda s: int((START + dt.timedelta(seconds=s) - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    last = spark.range(1).selectExpr(f"{micros(180_000)}L").scalar()
    return spark.createDataFrame([(t, micros(s), n) for t, s, n in rows], "token string, _tick long, running long"), last
