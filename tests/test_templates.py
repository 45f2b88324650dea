"""Line templates against a plain tree, planted formats and other orders of the lines."""

import datetime as dt
import os
import re
from collections import Counter
from math import ceil

import pytest

from tidemark.operators.templates import line_templates
from tidemark.plans.detector import line_templates as feed_templates
from tidemark.sources import schemas

START = dt.datetime(2024, 1, 1)


def _plain(lines, depth, share, least):
    """Each line's template, from counts of every prefix."""
    words = [[w for w in re.split(r"[\s+|:=]+", x, flags=re.ASCII) if w] for x in lines]
    limit = max(least, ceil(share * len(lines)))
    paths = [()] * len(lines)
    for place in range(depth):
        counts = Counter((p, w[place]) for p, w in zip(paths, words) if len(w) > place)
        paths = [p if len(w) <= place else (*p, w[place] if counts[p, w[place]] >= limit else None) for p, w in zip(paths, words)]
    return [" ".join("*" if w is None else w for w in p) + (" ..." if len(w) > depth else "") for p, w in zip(paths, words)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_feed_matches_plain_tree(spark, data_dir, tables):
    rows = feed_templates(spark, os.path.join(data_dir, tables)).collect()
    assert len({r.template for r in rows}) > 5
    assert [r.template for r in rows] == _plain([r.line for r in rows], 12, 0.005, 10)


def test_formats_are_told_apart_in_any_order(spark):
    # Log lines made up for the test.
    lines = [f"user {k} logged in" for k in range(30)] + [f"disk sd{k} full at={k}%" for k in range(30)] + [f"rare{k} once" for k in range(5)]
    lines += ["", " + ", None, "* star", "a b c d e f g"]
    def found(order):
        rows = line_templates(spark.createDataFrame([(START, x) for x in order], schemas.LINES), depth=5).collect()
        return {r.line: r.template for r in rows}
    got = found(lines)
    assert got["user 7 logged in"] == "user * logged in" and got["disk sd3 full at=3%"] == "disk * full at *"
    assert got["rare2 once"] == "* *" and got[""] == got[" + "] == "" and got[None] is None and got["a b c d e f g"] == "* * * * * ..."
    assert found(lines[::-1]) == got


def test_no_lines(spark):
    assert line_templates(spark.createDataFrame([], schemas.LINES)).count() == 0
