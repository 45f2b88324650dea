"""Jobs over tables stored as folders, repeated exports, late null lines and extreme cell versions."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.plans import changes, detector
from tidemark.sources import schemas

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def _lines(spark, rows):
    return spark.createDataFrame([(T0 + dt.timedelta(seconds=s), line) for s, line in rows], schemas.LINES)


def _change(seq, ts_ms):
    return (seq, "update", "r", None, None, [("f", "q", f"v{seq} v{seq}", ts_ms)], T0)


def test_exports_into_one_folder_add_up(spark, tmp_path):
    out = str(tmp_path / "out")
    for seq in (1, 2):
        tables = str(tmp_path / f"in{seq}")
        spark.createDataFrame([_change(seq, 1000)], schemas.CHANGES).write.parquet(os.path.join(tables, "mutations.parquet"))
        got = changes.change_export(spark, tables, out)
    assert {r.seq for r in got.collect()} == {1, 2}


def test_a_version_that_is_no_time_is_counted_but_not_timed(spark, tmp_path):
    rows = [_change(1, 2**63 - 1), _change(2, 1000)]
    spark.createDataFrame(rows, schemas.CHANGES).write.parquet(str(tmp_path / "mutations.parquet"))
    assert {(r.token, r.n) for r in changes.cell_value_tokens(spark, str(tmp_path)).collect()} == {("v1", 2), ("v2", 2)}
    assert changes.cell_value_anomalies(spark, str(tmp_path)).count() == 0


def test_a_rerun_adds_no_alert_twice(spark, tmp_path):
    _lines(spark, [(s, "x") for s in range(12)]).write.parquet(str(tmp_path / "feed_lines.parquet"))
    table = str(tmp_path / "alerts")
    first = detector.alert_messages(spark, str(tmp_path), table).count()
    again = detector.alert_messages(spark, str(tmp_path), table)
    assert again.count() == first == again.select(F.countDistinct("tick", "token")).first()[0] > 0
