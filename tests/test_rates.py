"""Rate shifts and stored summaries against SQL, planted cases and exact counts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tidemark.operators import shifts, summaries
from tidemark.operators.counts import token_rows
from tidemark.plans import rates, rates_sql
from tidemark.sources import schemas
from tidemark.sources.tables import read_lines

START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_shifts_match_sql(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    assert_same(rates.token_rate_shifts(spark, folder), duck(folder), rates_sql.TOKEN_RATE_SHIFTS_SQL, ["token", "direction", "flagged_at", "started_at"])


def test_planted_shifts_are_found_and_steady_tokens_are_not(spark):
    rows = []
    for minute in range(120):
        at = START + dt.timedelta(minutes=minute)
        rows += [(at, "steady steady")] * 3
        rows += [(at, "louder")] * (20 if 60 <= minute < 80 else 2)
        rows += [(at, "gone")] * (0 if 40 <= minute < 70 else 9)
    for few in (1, 1000):
        found = shifts.rate_shifts(spark.createDataFrame([*rows, (START, None)], schemas.LINES), side_by_side=few).collect()
        minute = lambda t: int((t - START).total_seconds()) // 60
        first = {}
        for r in sorted(found, key=lambda r: r.flagged_at):
            first.setdefault((r.token, r.direction), (minute(r.flagged_at), minute(r.started_at)))
        assert first["louder", "up"][1] == 60 and 60 < first["louder", "up"][0] < 80
        assert first["gone", "down"][1] == 40 and 40 < first["gone", "down"][0] < 70
        assert not [r for r in found if r.token == "steady"]
    assert shifts.rate_shifts(spark.createDataFrame([], schemas.LINES)).count() == 0


def _check(answers, exact):
    for r in answers:
        counts = exact(r.span_end)
        n = sum(counts.values())
        assert r.occurrences == n and abs(r.distinct_tokens - len(counts)) <= 0.05 * len(counts)
        told = {t.token: t.n for t in r.frequent}
        assert len(told) == len(r.frequent)
        assert {t for t, c in counts.items() if c >= 0.005 * n} <= set(told)
        assert all(counts[t] >= 0.004 * n and abs(counts[t] - c) <= 0.001 * n for t, c in told.items())


def test_any_span_is_answered_from_the_summaries(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    path = rates.store_token_summaries(spark, folder, str(tmp_path))
    hours = {}
    for r in token_rows(read_lines(spark, folder)).groupBy(F.date_trunc("hour", "ts").alias("h"), "token").count().collect():
        hours.setdefault(r.h, {})[r.token] = r["count"]
    for length in (1, 3, 6):
        def exact(end):
            total = {}
            for k in range(1, length + 1):
                for token, n in hours.get(end - dt.timedelta(hours=k), {}).items():
                    total[token] = total.get(token, 0) + n
            return total
        answers = summaries.span_statistics(spark.read.parquet(path), length).collect()
        assert {r.span_end for r in answers} == {h + dt.timedelta(hours=k) for h in hours for k in range(1, length + 1)}
        _check(answers, exact)
    assert rates.token_statistics(spark, folder).columns == ["span_end", "occurrences", "distinct_tokens", "frequent"]
