"""Physical plans keep the properties the jobs rely on at scale: pruned scans, pushed filters, few shuffles."""

import datetime as dt
import os
import re

from tidemark.operators import counts
from tidemark.plans import changes, detector, replica
from tidemark.sources import schemas

START = dt.datetime(2024, 1, 1)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detector_reads_two_columns_and_shuffles_twice(spark, data_dir):
    plan = plan_of(detector.anomaly_detector(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<ts:timestamp,line:string>" in plan
    assert "PushedFilters: [IsNotNull(line)]" in plan
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    assert "partial_count" in plan  # counted per bucket before the first shuffle


def test_replica_prunes_and_pushes_the_update_filter(spark, data_dir):
    plan = plan_of(replica.apply_changes(spark, os.path.join(data_dir, "sf0.001")))
    assert "EqualTo(op,update)" in plan
    assert "logged_at" not in plan  # the delivery time is never read
    assert "partial_max" in plan  # winners reduced before the shuffle


def test_window_count_is_one_shuffle(spark, data_dir):
    plan = plan_of(detector.window_counts(spark, os.path.join(data_dir, "sf0.001")))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_ranked_previews_limit_before_the_shuffle(spark, data_dir):
    plan = plan_of(detector.feed_preview(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_last_tick_is_a_subquery_not_a_driver_value(spark, data_dir):
    plan = plan_of(detector.state_snapshots(spark, os.path.join(data_dir, "sf0.001")))
    assert "Subquery" in plan


def test_encoding_deletes_skips_the_cell_lists(spark, data_dir):
    plan = plan_of(changes.encode_deletes(spark, os.path.join(data_dir, "sf0.001")))
    schema = re.search(r"ReadSchema: (struct<[^ ]*>)", plan).group(1)
    assert "cells" not in schema and "logged_at" not in schema
    assert re.search(r"In\(op, \[delete_column,delete_family,delete_row\]\)", plan)


def test_running_totals_keep_their_tasks_apart(spark):
    """Small when shuffled, large afterwards: merged partitions would fill the memory of one task."""
    lines = spark.createDataFrame([(START + dt.timedelta(seconds=i), f"t{i} u") for i in range(100)], schemas.LINES)
    totals = counts.running_totals(lines)
    assert totals.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert "Aggregate" not in plan_of(totals).split("Exchange")[0]  # one sort, no hash tables


def test_cell_values_are_dealt_out_once_by_cell(spark):
    rows = [(i, "update", f"k{i}", None, None, [("f", "q", f"a b{i}", 1)], START) for i in range(100)]
    df = spark.createDataFrame(rows, schemas.CHANGES)
    assert changes.cell_value_lines(df).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
