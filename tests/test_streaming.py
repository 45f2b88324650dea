import os

import pytest

ALERTS = ["token", "first_alert_tick", "running"]


def test_state_is_not_counted_row_by_row(spark):
    from tidemark.streaming.common import COUNT_ROWS, STATE_STORE, rocksdb_state

    settings = lambda: (spark.conf.get(STATE_STORE), spark.conf.get(COUNT_ROWS, None))
    before = settings()
    with rocksdb_state(spark):
        assert spark.conf.get(COUNT_ROWS) == "false"
    assert settings() == before
