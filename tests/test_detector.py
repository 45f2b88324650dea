import os

import pytest

from tests.compare import assert_same, duck
from tidemark.plans import detector, detector_sql

# job name -> (expected-result SQL, output columns)
CASES = {
    "line_source": (detector_sql.LINE_SOURCE_SQL, ["ts", "line"]),
    "tokenize": (detector_sql.TOKENIZE_SQL, ["ts", "line", "tokens"]),
    "token_totals": (detector_sql.TOKEN_TOTALS_SQL, ["token", "n"]),
    "tumbling_batches": (detector_sql.TUMBLING_BATCHES_SQL, ["batch_start", "batch_end", "lines"]),
    "sliding_windows": (detector_sql.SLIDING_WINDOWS_SQL, ["window_start", "window_end", "ts", "line"]),
    "window_counts": (detector_sql.WINDOW_COUNTS_SQL, ["tick", "token", "n"]),
    "running_totals": (detector_sql.RUNNING_TOTALS_SQL, ["tick", "token", "n", "running"]),
    "threshold_filter": (detector_sql.THRESHOLD_FILTER_SQL, ["tick", "token", "running"]),
    "anomaly_detector": (detector_sql.ANOMALY_DETECTOR_SQL, ["token", "first_alert_tick", "running"]),
    "anomaly_detector_tumbling": (detector_sql.ANOMALY_DETECTOR_TUMBLING_SQL, ["token", "first_alert_tick", "running"]),
    "state_snapshots": (detector_sql.STATE_SNAPSHOTS_SQL, ["tick", "token", "running"]),
    "alert_history": (detector_sql.ALERT_HISTORY_SQL, ["tick", "token", "running"]),
    "alert_messages": (detector_sql.ALERT_MESSAGES_SQL, ["tick", "token", "message"]),
    "alert_preview": (detector_sql.ALERT_PREVIEW_SQL, ["tick", "rank", "token", "running"]),
    "state_size_per_tick": (detector_sql.STATE_SIZE_PER_TICK_SQL, ["tick", "tokens", "counted", "alerting"]),
    "feed_preview": (detector_sql.FEED_PREVIEW_SQL, ["batch_end", "rank", "ts", "line"]),
}

# Jobs whose output grows with tokens x ticks: on the larger tables they are compared by fingerprint.
LARGE = {"state_snapshots", "alert_history", "alert_messages"}
FINGERPRINT = {
    "state_snapshots": "count(*), sum(running), count(DISTINCT token), min(tick), max(tick)",
    "alert_history": "count(*), sum(running), count(DISTINCT token), min(tick), max(tick)",
    "alert_messages": "count(*), sum(length(message)), count(DISTINCT token), min(tick), max(tick)",
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_expected_sql(spark, data_dir, name, tables):
    folder = os.path.join(data_dir, tables)
    sql, columns = CASES[name]
    df = getattr(detector, name)(spark, folder)
    if tables == "odd" and name in LARGE:
        assert df.columns == columns
        df.createOrReplaceTempView("job_output")
        got = tuple(spark.sql(f"SELECT {FINGERPRINT[name]} FROM job_output").first())
        want = duck(folder).execute(f"SELECT {FINGERPRINT[name]} FROM ({sql})").fetchone()
        assert [_plain(v) for v in got] == [_plain(v) for v in want]
        return
    assert_same(df, duck(folder), sql, columns)


def _plain(v):
    if hasattr(v, "tzinfo"):
        return v.replace(tzinfo=None)
    return int(v) if v is not None else None
