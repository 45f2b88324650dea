"""Jobs without expected-result SQL, checked against plain Python over the same tables."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tidemark.functions.tokens import DELIMITERS
from tidemark.plans import changes, detector, detector_sql, late
from tidemark.functions.messages import message_pieces, parse_piece


def py_tokens(line):
    if line == "":
        return [""]
    stripped = line.rstrip(DELIMITERS)
    if stripped == "":
        return []
    out, cur = [], []
    for ch in stripped:
        if ch in DELIMITERS:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_decode_and_encode_raw_cells(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    raw = pq.read_table(os.path.join(folder, "raw_cells.parquet")).to_pylist()

    def dec(b):
        return None if b is None else bytes(b).decode("utf-8", "replace")

    cells = {}
    for r in raw:
        cells[(r["update_id"], r["pos"])] = tuple(dec(r[c]) for c in ("row_key", "family", "qualifier", "value")) + (r["ts_ms"],)
    got = {(r.update_id, r.pos): (r.row_key, r.family, r.qualifier, r.value, r.ts_ms) for r in changes.decode_cell_bytes(spark, folder).collect()}
    assert got == cells
    lines = {}
    by_update = {}
    for (uid, pos), c in cells.items():
        by_update.setdefault(uid, []).append((pos, c))
    for uid, cs in by_update.items():
        if any(c[3] is None for _, c in cs):
            continue
        lines[uid] = "update:=|" + "".join(
            f"Key:{k}|Family:{f}|Qualifier:{q}|Value:{v}|Timestamp:{t}|" for _, (k, f, q, v, t) in sorted(cs)
        )
    assert {r.update_id: r.line for r in changes.encode_raw_updates(spark, folder).collect()} == lines


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_document_tokens_python(spark, data_dir, tables):
    from tidemark.plans.changes import token_counts_per_line

    folder = os.path.join(data_dir, tables)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    got = {r.doc_id: (r.tokens, r.empty_tokens) for r in token_counts_per_line(docs.select("doc_id", F.col("text").alias("line")), "doc_id").collect()}
    for r in pq.read_table(os.path.join(folder, "documents.parquet"), columns=["doc_id", "text"]).to_pylist():
        t = [] if r["text"] is None else py_tokens(r["text"])
        assert got[r["doc_id"]] == (len(t), sum(1 for x in t if x == "")), r["doc_id"]


def test_parse_round_trips_exported_lines(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    exported = changes.exported_lines(changes.read_changes(spark, folder))
    pieces = changes.split_messages(exported.select("ts", "line"))
    parsed = pieces.select("line", "piece", "message", parse_piece("message").alias("m"))
    # Every exported message is one piece, unless a value itself holds a message start.
    whole = parsed.where("piece = 0").where(F.col("message") == F.col("line"))
    assert whole.where(~F.col("m.complete")).where("m.op <> 'update'").count() == 0
    source = changes.read_changes(spark, folder).where("op = 'update'").select("seq", F.col("cells").alias("written"))
    rebuilt = exported.join(source.distinct(), "seq").select("line", "written")
    complete = whole.where("m.op = 'update' AND m.complete").select("line", F.col("m.cells").alias("parsed"))
    checked = rebuilt.join(complete, "line")
    bad = checked.where(F.to_json("written") != F.to_json("parsed"))
    assert checked.count() > 0 and bad.count() == 0


def test_split_pieces_concatenate_to_the_line(spark, data_dir):
    from tidemark.sources.tables import read_lines

    folder = os.path.join(data_dir, "odd")
    lines = read_lines(spark, folder).withColumn("id", F.monotonically_increasing_id())
    pieces = lines.select("id", "line", F.posexplode(message_pieces("line")).alias("piece", "message"))
    assert pieces.where((F.col("message") == "") & (F.col("line") != "")).count() == 0
    joined = pieces.groupBy("id", "line").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "message"))), lambda p: p["message"]), "").alias("back"))
    assert joined.where(F.col("back") != F.col("line")).count() == 0


def test_approx_detector_guarantees(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = {r[0]: 2 * r[1] for r in duck(folder).execute(detector_sql.TOKEN_TOTALS_SQL).fetchall()}
    total = sum(truth.values())
    est = {r.token: r.running for r in detector.approx_anomaly_detector(spark, folder).collect()}
    assert all(t in est for t, v in truth.items() if v > 10)
    assert all(est[t] >= truth[t] for t in est)
    assert all(v > 10 for v in est.values())
    over = [t for t in est if est[t] > truth[t] + 0.001 * total]
    assert len(over) <= 0.01 * len(est) + 1


def brute_late(rows, delay_s):
    """rows: (ts_us, line) in stored order."""
    out, prior = [], None
    for i, (ts, line) in enumerate(rows):
        if prior is not None and line is not None:
            wm = prior - delay_s * 1_000_000
            b = ts - ts % 5_000_000 + 5_000_000
            k = sum(1 for e in (b, b + 5_000_000) if e <= wm)
            if k:
                out.append((i, k))
        prior = ts if prior is None else max(prior, ts)
    return out


@pytest.mark.parametrize("delay_s", [0, 30, 3600])
def test_late_lines_brute_force(spark, data_dir, delay_s):
    path = os.path.join(data_dir, "odd", "feed_lines.parquet")
    t = pq.read_table(path)
    rows = [(int(t["ts"][i].value), t["line"][i].as_py()) for i in range(t.num_rows)]
    want = brute_late(rows, delay_s)
    got = sorted((r.row, r.late_windows) for r in late.late_rows(late.stored_lines(spark, path), delay_s).collect())
    assert got == want


def test_merge_is_idempotent(spark, data_dir, tmp_path):
    from tidemark.operators import changes as ch, replica as rp
    from tidemark.sources.tables import read_changes, read_replica_cells

    folder = os.path.join(data_dir, "odd")
    feed = read_changes(spark, folder)
    base = rp.replica_state(read_replica_cells(spark, folder))
    once = rp.merge_into(base, ch.writes(feed), ch.tombstones(feed))
    once.write.parquet(str(tmp_path / "once"))
    again = rp.merge_into(spark.read.parquet(str(tmp_path / "once")).drop("seq"), ch.writes(feed), ch.tombstones(feed))
    a = {tuple(r) for r in spark.read.parquet(str(tmp_path / "once")).select("row_key", "family", "qualifier", "value", "ts_ms").collect()}
    b = {tuple(r) for r in again.select("row_key", "family", "qualifier", "value", "ts_ms").collect()}
    assert a == b


def test_delivery_lag(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = changes.delivery_lag(spark, folder)
    exact = got.select("batch_start", "cells", "stale_cells", "max_lag_ms")
    from tests.compare import assert_same
    from tidemark.plans import changes_sql

    assert_same(exact, duck(folder), changes_sql.DELIVERY_LAG_EXACT_SQL)
    rows = got.collect()
    assert all(r.p50_lag_ms <= r.p99_lag_ms <= r.max_lag_ms for r in rows)
