"""Small hand-built inputs with known answers, odd rows included."""

import datetime as dt

import pytest

from tidemark.functions.tokens import tokens
from tidemark.operators import changes as ch
from tidemark.operators import counts, replica as rp
from tidemark.plans.changes import decoded_cells
from tidemark.plans.detector import detect
from tidemark.sources import schemas

BASE = dt.datetime(2024, 1, 1)


def secs(t):
    return int((t - BASE).total_seconds())


TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("a+b", ["a", "b"]),
    ("a+ +", ["a"]),
    ("a\tb", ["a", "b"]),
    ("a\u000bb", ["a", "b"]),
    ("a\u00a0b", ["a\u00a0b"]),  # a no-break space does not split
    ("A a,", ["A", "a,"]),
    ("", [""]),
    ("   ", []),
    ("+", []),
    ("close: ", ["close:"]),
    ("a \u2028", ["a", "\u2028"]),
    ("x\r\n", ["x"]),
    ("update:=|Key:k|Family:f|Qualifier:q|Value:v|Timestamp:1|", ["update:=|Key:k|Family:f|Qualifier:q|Value:v|Timestamp:1|"]),
]


def test_tokenizer_cases(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(TOKEN_CASES)] + [(99, None)], "i int, line string")
    got = {r.i: r.t for r in df.select("i", tokens("line").alias("t")).collect()}
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert got[i] == want, TOKEN_CASES[i]
    assert got[99] is None


def lines_df(spark, rows):
    return spark.createDataFrame([(BASE + dt.timedelta(seconds=s), line) for s, line in rows], schemas.LINES)


DETECTOR_ROWS = [(1, "a a a a a a"), (2, "b b b b b"), (5, "c+c"), (12, "d d d d d d d d d d d"), (21, "b")]


def test_a_burst_can_last_for_hours(spark):
    """More than 430 ticks in a row: their span in microseconds does not fit an int."""
    lines = lines_df(spark, [(5 * i, "busy " * 6) for i in range(1000)])
    got = [(r.token, secs(r.first_tick), secs(r.last_tick), r.peak) for r in counts.bursts(lines).collect()]
    assert got == [("busy", 10, 5000, 12)]


def test_six_occurrences_alert_and_five_do_not(spark):
    far = [(i * 1000, "x") for i in range(6)] + [(i * 1000 + 7, "y") for i in range(5)]
    found = {r.token: r.running for r in detect(lines_df(spark, far)).collect()}
    assert found == {"x": 12}


CELL = "struct<family:string,qualifier:string,value:string,ts_ms:bigint>"


def change_rows(spark):
    # A made-up feed of nine messages covering every operation.
    rows = [
        (1, "update", "r1", None, None, [("cf", "a", "disk full", 1000), ("cf", "b", "ok", 1000), ("m", "x", "1", 1000)]),
        (2, "update", "r2", None, None, [("cf", "a", "v1", 2000)]),
        (3, "delete_column", "r1", "cf", "b", None),
        (4, "delete_family", "r1", "m", None, None),
        (5, "delete_row", "r2", None, None, None),
        (6, "update", "r2", None, None, [("cf", "b", "v2", 3000)]),
        (7, "compare", "r1", None, None, None),
        (8, "flush", None, None, None, None),
        (9, "close", None, None, None, None),
    ]
    ts = dt.datetime(2026, 6, 1)
    return spark.createDataFrame([r + (ts,) for r in rows], schemas.CHANGES)


def test_change_feed_lines_cells_and_replica(spark):
    changes = change_rows(spark)
    lines = {r.seq: r.line for r in ch.encoded(changes).collect()}
    assert lines == {
        1: "update:=|Key:r1|Family:cf|Qualifier:a|Value:disk full|Timestamp:1000|Key:r1|Family:cf|Qualifier:b|Value:ok|Timestamp:1000|Key:r1|Family:m|Qualifier:x|Value:1|Timestamp:1000|",
        2: "update:=|Key:r2|Family:cf|Qualifier:a|Value:v1|Timestamp:2000|",
        3: "deleteColumn: r1 cf b",
        4: "deleteColumnFamily: r1 m",
        5: "delete: r2",
        6: "update:=|Key:r2|Family:cf|Qualifier:b|Value:v2|Timestamp:3000|",
        7: "compare: r1",
        8: "flush",
        9: "close: ",
    }
    assert ch.flatten_cells(changes).count() == 5
    live = {(r.row_key, r.family, r.qualifier, r.value) for r in rp.apply_changes(ch.writes(changes), ch.tombstones(changes)).collect()}
    assert live == {("r1", "cf", "a", "disk full"), ("r2", "cf", "b", "v2")}
    replica = spark.createDataFrame([("r1", "cf", "a", "disk ok", 1), ("r3", "cf", "a", "v9", 1)], schemas.REPLICA_CELLS)
    status = {r.row_key: r.status for r in rp.compare(rp.apply_changes(ch.writes(changes), ch.tombstones(changes)), replica).collect()}
    assert status == {"r1": "different", "r2": "missing", "r3": "extra"}


def test_invalid_messages_get_their_first_reason(spark):
    ts = dt.datetime(2026, 6, 1)
    rows = [
        (1, "update", None, None, None, None, ts),
        (2, "update", "k", None, None, [], ts),
        (3, "update", "k", None, None, [("f", "q", None, 1)], ts),
        (4, "delete_row", None, None, None, None, ts),
        (5, "delete_family", "k", None, None, None, ts),
        (6, "delete_column", "k", "f", None, None, ts),
        (7, "compare", None, None, None, None, ts),
        (8, "flush", None, None, None, None, ts),
        (8, "flush", None, None, None, None, ts),  # a redelivered copy
    ]
    got = {r.seq: r.reason for r in ch.quarantine(spark.createDataFrame(rows, schemas.CHANGES)).collect()}
    assert got == {1: "no_cells", 2: "no_cells", 3: "null_cell_field", 4: "null_row_key", 5: "null_family",
                   6: "null_qualifier", 7: "null_row_key"}


def test_tombstone_ties_and_late_position(spark):
    ts = dt.datetime(2026, 6, 1)
    rows = [
        (10, "update", "k", None, None, [("f", "q", "first", 5), ("f", "q", "second", 5)], ts),
        (10, "update", "k", None, None, [("f", "q", "first", 5), ("f", "q", "second", 5)], ts),  # copy
        (9, "delete_row", "k", None, None, None, ts),
        (11, "update", "k", None, None, [("g", "q", "old", 1)], ts),
        (12, "delete_family", "k", "g", None, None, ts),
        (13, "update", "K", None, None, [("g", "q", "other key", 1)], ts),
    ]
    changes = spark.createDataFrame(rows, schemas.CHANGES)
    live = {(r.row_key, r.family, r.value, r.seq) for r in rp.apply_changes(ch.writes(changes), ch.tombstones(changes)).collect()}
    assert live == {("k", "f", "second", 10), ("K", "g", "other key", 13)}


# Made-up byte strings, several deliberately invalid UTF-8, for the test.
@pytest.mark.parametrize("raw", [b"a\xff", b"\xff\xfe", b"ab\xe2\x82", b"\xe9t", b"", "é😀".encode(), b"\xf0\x9f\x98", b"\xed\xa0\x80x"])
def test_decoding_replaces_each_bad_sequence(spark, raw):
    df = spark.createDataFrame([(1, 0, raw, raw, raw, raw, 5)], schemas.RAW_CELLS)
    row = decoded_cells(df).first()
    assert row.value == raw.decode("utf-8", "replace")
