"""Cell histories, compaction, merging, restoring from text, and alerts that clear."""

import os
import re
from collections import Counter

import pytest

from tests.compare import assert_same, duck, spark_rows
from tests.test_brute_force import py_tokens
from tidemark.operators import changes as ch, history, replica as rp
from tidemark.plans import changes, detector, detector_sql, replica, replica_sql
from tidemark.sources.tables import read_changes, read_replica_cells
from tidemark.streaming.text_logs import watch_text_logs


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("chunk", [50, 1_000_000])
def test_cell_history(spark, data_dir, monkeypatch, tables, chunk):
    monkeypatch.setattr(history, "SEQS_PER_CHUNK", chunk)
    folder = os.path.join(data_dir, tables)
    assert_same(replica.cell_history(spark, folder), duck(folder), replica_sql.CELL_HISTORY_SQL)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_compaction_keeps_what_a_replica_needs(spark, data_dir, tmp_path, tables):
    folder = os.path.join(data_dir, tables)
    short = replica.compact_changes(spark, folder, str(tmp_path / "mutations.parquet"))
    assert_same(short, duck(folder), replica_sql.COMPACT_CHANGES_SQL)
    assert spark_rows(replica.compact_changes(spark, str(tmp_path))) == spark_rows(short)
    feed, old = read_changes(spark, folder), read_replica_cells(spark, folder)
    merged = [spark_rows(rp.merge_into(old, ch.writes(f), ch.tombstones(f))) for f in (feed, short)]
    assert merged[0] == merged[1]


def test_merging_again_changes_nothing(spark, data_dir, tmp_path):
    folder, out = os.path.join(data_dir, "odd"), str(tmp_path / "replica")
    first = replica.merge_changes_into_replica(spark, folder, out)
    again = replica.merge_changes_into_replica(spark, folder, out)
    assert_same(first, duck(folder), replica_sql.MERGE_CHANGES_INTO_REPLICA_SQL)
    assert spark_rows(first) == spark_rows(again)


def test_merge_reads_the_tables_five_times(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    feed = read_changes(spark, folder)
    merged = rp.merge_into(read_replica_cells(spark, folder), ch.writes(feed), ch.tombstones(feed))
    assert len(re.findall("FileScan parquet", merged._jdf.queryExecution().executedPlan().toString())) <= 5


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_restore_replays_the_text(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    pieces = changes.split_messages(changes.read_lines(spark, folder))
    messages = pieces.select("ts", "line", "piece", changes.parse_piece("message").alias("m")).distinct().collect()
    cells = {}
    for r in sorted(messages, key=lambda r: (r.ts, r.line.encode(), r.piece)):
        m = r.m
        if m.op == "update":
            best = {}
            for pos, c in enumerate(m.cells):
                best[c.family, c.qualifier] = max(best.get((c.family, c.qualifier), (c.ts_ms, pos, "")), (c.ts_ms, pos, c.value))
            for (family, qualifier), (ts_ms, _, value) in best.items():
                cells.setdefault(m.row_key, {})[family, qualifier] = (value, ts_ms, r.ts)
        elif m.complete and m.op.startswith("delete"):
            scope = {"delete_row": (), "delete_family": (m.family,), "delete_column": (m.family, m.qualifier)}[m.op]
            row = cells.get(m.row_key, {})
            cells[m.row_key] = {k: v for k, v in row.items() if k[: len(scope)] != scope}
    want = {(key, *column): v for key, row in cells.items() for column, v in row.items()}
    got = replica.restore_from_change_log(spark, folder).collect()
    assert len(got) == len(want)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_token_bursts(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    assert_same(detector.token_bursts(spark, folder), duck(folder), detector_sql.TOKEN_BURSTS_SQL)


def test_text_logs_are_counted_once_over_several_runs(spark, tmp_path):
    logs, root = tmp_path / "logs", str(tmp_path / "root")
    logs.mkdir()
    # Made-up log text with all three kinds of line ends.
    texts = ["a b+b\r\nb\n\nlast", "b b b\ra\n" + "a\n" * 4, "new " * 6]
    for i, text in enumerate(texts):
        (logs / f"{i}.log").write_bytes(text.encode())
        got = {r.token: r.running for r in watch_text_logs(spark, str(logs), root).collect()}
        lines = [line for t in texts[: i + 1] for line in t.splitlines()]
        totals = Counter(token for line in lines for token in py_tokens(line))
        assert got == {t: 2 * n for t, n in totals.items() if 2 * n > 10}
