import os

import pytest

from tests.compare import assert_same, duck
from tidemark.plans import changes, changes_sql, replica, replica_sql

CELL = ["row_key", "family", "qualifier", "value", "ts_ms", "seq"]
ALERTS = ["token", "first_alert_tick", "running"]
CASES = {
    "change_source": (changes, changes_sql.CHANGE_SOURCE_SQL, ["seq", "op", "row_key", "family", "qualifier", "cells", "logged_at"]),
    "flatten_cells": (changes, changes_sql.FLATTEN_CELLS_SQL, ["seq", "pos", "row_key", "family", "qualifier", "value", "ts_ms"]),
    "encode_updates": (changes, changes_sql.ENCODE_UPDATES_SQL, ["seq", "line"]),
    "encode_deletes": (changes, changes_sql.ENCODE_DELETES_SQL, ["seq", "op", "line"]),
    "encode_markers": (changes, changes_sql.ENCODE_MARKERS_SQL, ["seq", "op", "line"]),
    "change_export": (changes, changes_sql.CHANGE_EXPORT_SQL, ["seq", "line"]),
    "change_log_sink": (changes, changes_sql.CHANGE_EXPORT_SQL, ["seq", "line"]),
    "quarantine_changes": (changes, changes_sql.QUARANTINE_CHANGES_SQL, ["seq", "op", "reason"]),
    "change_batches": (changes, changes_sql.CHANGE_BATCHES_SQL, ["batch_start", "op", "messages", "cells"]),
    "tombstone_scopes": (changes, changes_sql.TOMBSTONE_SCOPES_SQL, ["op", "row_key", "family", "qualifier", "max_seq", "deletes"]),
    "latest_cell_versions": (changes, changes_sql.LATEST_CELL_VERSIONS_SQL, CELL + ["versions"]),
    "split_fused_messages": (changes, changes_sql.SPLIT_FUSED_MESSAGES_SQL, ["ts", "line", "piece", "message"]),
    "export_then_detect": (changes, changes_sql.EXPORT_THEN_DETECT_SQL, ALERTS),
    "export_then_preview": (changes, changes_sql.EXPORT_THEN_PREVIEW_SQL, ["batch_end", "rank", "seq", "line"]),
    "hot_row_detector": (changes, changes_sql.HOT_ROW_DETECTOR_SQL, ALERTS),
    "cell_value_anomalies": (changes, changes_sql.CELL_VALUE_ANOMALIES_SQL, ALERTS),
    "cell_value_tokens": (changes, changes_sql.CELL_VALUE_TOKENS_SQL, ["token", "n", "cells"]),
    "apply_changes": (replica, replica_sql.APPLY_CHANGES_SQL, CELL),
    "apply_changes_as_of": (replica, replica_sql.APPLY_CHANGES_AS_OF_SQL, CELL),
    "compare_replica": (replica, replica_sql.COMPARE_REPLICA_SQL, ["row_key", "family", "qualifier", "status", "source_value", "replica_value"]),
    "compare_replica_rows": (replica, replica_sql.COMPARE_REPLICA_ROWS_SQL, ["row_key", "status", "matched", "different", "missing", "extra"]),
    "replica_drift_summary": (replica, replica_sql.REPLICA_DRIFT_SUMMARY_SQL, ["family", "status", "cells"]),
    "replica_rows": (replica, replica_sql.REPLICA_ROWS_SQL, ["row_key", "cells"]),
    "replica_lag_diff": (replica, replica_sql.REPLICA_LAG_DIFF_SQL, ["row_key", "family", "qualifier", "status", "source_value", "replica_value"]),
    "merge_changes_into_replica": (replica, replica_sql.MERGE_CHANGES_INTO_REPLICA_SQL, CELL),
    "replica_staleness": (replica, replica_sql.REPLICA_STALENESS_SQL, ["family", "cells", "behind", "ahead", "max_lag_ms", "avg_lag_ms"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_expected_sql(spark, data_dir, name, tables):
    folder = os.path.join(data_dir, tables)
    module, sql, columns = CASES[name]
    assert_same(getattr(module, name)(spark, folder), duck(folder), sql, columns)
