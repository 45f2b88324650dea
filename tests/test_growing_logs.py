"""Logs that grow between and during runs, with every kind of line end; all texts are made up."""

import os
import random
import re

from tidemark.sources.growing_logs import GrowingLogReader
from tidemark.streaming.text_logs import follow_growing_log, start_following, watch_text_logs


def _plain(data: bytes) -> list[tuple[int, str]]:
    return [(m.start(), m[1].decode(errors="replace")) for m in re.finditer(rb"([^\r\n]*)(?:\r\n|\r|\n)", data)]


def _append(folder, name: str, data: bytes) -> None:
    with open(os.path.join(folder, name), "ab") as file:
        file.write(data)


def test_any_cuts_give_each_line_once(tmp_path, monkeypatch):
    monkeypatch.setattr("tidemark.sources.growing_logs.BACK_BYTES", 3)
    rng = random.Random(1)
    for run in range(300):
        data = "".join(rng.choices(["a", "bc", "é", "😀", "\r", "\n", "\r\n", "\x0b", ""], k=rng.randint(0, 40))).encode()
        cuts = sorted(rng.randint(0, len(data)) for _ in range(rng.randint(0, 4))) + [len(data)]
        folder, found, start = tmp_path / str(run), [], {}
        folder.mkdir()
        reader = GrowingLogReader(str(folder), rng.randint(1, 9))
        done = 0
        for cut in cuts:
            _append(folder, "log", data[done:cut])
            done, end = cut, reader.latestOffset()
            for part in reader.partitions(start, end):
                for batch in reader.read(part):
                    found += [(r["start"], r["line"]) for r in batch.to_pylist()]
            start = end
        assert found == _plain(data), data


def test_a_split_is_read_in_small_parts(tmp_path):
    data = b"".join(b"%d %s\n" % (i, b"x" * (i % 100)) for i in range(150_000)) + b"y" * 3_000_000 + b"\nlast\n"
    _append(tmp_path, "log", data)
    reader = GrowingLogReader(str(tmp_path), 1 << 30)
    (part,) = reader.partitions({}, reader.latestOffset())
    batches = list(reader.read(part))
    assert [(r["start"], r["line"]) for b in batches for r in b.to_pylist()] == _plain(data)
    assert max(b.num_rows for b in batches) < 50_000


def test_lines_appended_between_runs_come_once(spark, tmp_path):
    logs, root = tmp_path / "logs", str(tmp_path / "root")
    logs.mkdir()
    rows = lambda df: sorted((r.log, r.start, r.line) for r in df.collect())
    _append(logs, "a.log", b"one\ntwo\r")
    _append(logs, "_tmp", b"no log\n")
    assert rows(follow_growing_log(spark, str(logs), root)) == [("a.log", 0, "one"), ("a.log", 4, "two")]
    assert len(rows(follow_growing_log(spark, str(logs), root))) == 2
    _append(logs, "a.log", b"\nthr")
    _append(logs, "b.log", b"\n\nunfinished")
    follow_growing_log(spark, str(logs), root)
    _append(logs, "a.log", b"ee\n")
    got = rows(follow_growing_log(spark, str(logs), root))
    assert got == [("a.log", 0, "one"), ("a.log", 4, "two"), ("a.log", 9, "three"), ("b.log", 0, ""), ("b.log", 1, "")]


def test_a_live_run_takes_lines_as_they_are_written(spark, tmp_path):
    logs, out = tmp_path / "logs", str(tmp_path / "out")
    logs.mkdir()
    _append(logs, "x", b"0\n")
    query = start_following(spark, str(logs), out, str(tmp_path / "checkpoint"), {"processingTime": "0 seconds"})
    try:
        for i in range(1, 6):
            _append(logs, "x", f"{i}\n".encode())
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.line for r in spark.read.parquet(out).collect()) == list("012345")


def test_the_detector_counts_appended_lines(spark, tmp_path):
    logs, root = tmp_path / "logs", str(tmp_path / "root")
    logs.mkdir()
    _append(logs, "x", b"disk full\n" * 4)
    assert watch_text_logs(spark, str(logs), root, growing=True).count() == 0
    _append(logs, "x", b"disk\n" * 4)
    assert {r.token: r.running for r in watch_text_logs(spark, str(logs), root, growing=True).collect()} == {"disk": 16}
