"""Replica repair, the column catalog and phases of activity, against SQL and on small made-up tables."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tidemark.operators import phases, repair
from tidemark.operators import replica as rp
from tidemark.plans import changes, changes_sql, replica, replica_sql

CELLS = "row_key string, family string, qualifier string, value string, ts_ms long"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    con = duck(folder)
    assert_same(replica.repair_replica(spark, folder), con, replica_sql.REPAIR_REPLICA_SQL, ["op", "row_key", "family", "qualifier", "cells"])
    assert_same(replica.column_catalog(spark, folder), con, replica_sql.COLUMN_CATALOG_SQL)
    assert_same(changes.row_activity_phases(spark, folder), con, changes_sql.ROW_ACTIVITY_PHASES_SQL)


def _apply(cells: dict, messages: list) -> dict:
    """A plain replica: the cells after the messages, one by one."""
    for m in messages:
        if m.op == "update":
            cells |= {(m.row_key, c.family, c.qualifier): c.value for c in m.cells}
        else:
            scope = (m.row_key, m.family, m.qualifier)[: {"delete_row": 1, "delete_family": 2, "delete_column": 3}[m.op]]
            cells = {k: v for k, v in cells.items() if k[: len(scope)] != scope}
    return cells


def test_repair_compares_only_ranges_that_differ(spark):
    rng = random.Random(3)
    source = {(f"row{r:04d}", f, q): str(rng.random()) for r in range(600) for f in "ab" for q in "xyz" if rng.random() < 0.7}
    target = dict(source)
    for key in rng.sample(sorted(target), 6):  # made up: six cells lost or changed, and four that only the replica has
        target[key] = "stale" if rng.random() < 0.5 else target.pop(key) and "stale"
    target |= {("zzz", "a", "x"): "1", ("zzz", "b", "x"): "1", ("row0007", "new", "x"): "1", ("row0008", "a", "new"): "1"}
    table = lambda cells: spark.createDataFrame([(*k, v, 1) for k, v in cells.items()], CELLS)
    a, b = table(source), table(target)
    starts = repair.range_starts(a, 64)
    assert len(starts) == 63
    report = repair.differing_ranges(a, b, starts).collect()
    assert 0 < len(report) <= 10
    assert all((r.from_key or "") < (r.until_key or "~") for r in report)
    few = [repair.in_ranges(side, starts, [r["range"] for r in report]) for side in (a, b)]
    assert few[0].count() < a.count() / 4
    messages = repair.repair_messages(*few).collect()
    for _ in range(5):
        rng.shuffle(messages)
        assert _apply(dict(target), messages) == source
    assert repair.differing_ranges(a, a, starts).count() == 0
    assert repair.repair_messages(a, a).count() == 0


def test_key_ranges_follow_the_order_of_keys(spark):
    keys = ["", "a", "b", "é", "😀", "￿", "zz"]
    starts = sorted(["b", "é", "￿"], key=str.encode)
    got = {r.row_key: r.n for r in spark.createDataFrame([(k,) for k in keys], "row_key string").select("row_key", repair.key_range(starts).alias("n")).collect()}
    assert got == {k: sum(s.encode() <= k.encode() for s in starts) for k in keys}


def _message(seq, op, key, minute, cell=("f", "q", "v", 1)):
    at = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)
    return (seq, op, key, "f", "q", [cell] if op == "update" else None, at)
