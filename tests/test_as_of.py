"""As-of lookups against SQL, a plain lookup, and for busy keys."""

import datetime as dt
import os
import random

import pytest

from tests.compare import assert_same, duck
from tidemark.plans import replica, replica_sql

START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_values_at_arrival_match_sql(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    columns = ["ts", "row_key", "family", "qualifier", "value", "known_value", "known_seq"]
    assert_same(replica.values_at_arrival(spark, folder), duck(folder), replica_sql.VALUES_AT_ARRIVAL_SQL, columns)


def test_received_text_is_parsed_once(spark, data_dir):
    plan = replica.values_at_arrival(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract" not in plan and "known_value" in plan
