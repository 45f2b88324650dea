"""Text logs that keep growing, as a stream source: every finished line exactly once.

The offset of the stream is the size of each log.  A batch covers the bytes that were appended since the last
one, cut into splits, and a line belongs to the split that holds its end.  So an unfinished line waits until its end arrives, a
repeated batch gives the same rows, and a stopped stream goes on where it was.  Only the splits read the logs; planning lists their sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

#: log: the file's name; start: position of the line's first byte in it; line: its text without the line end.
SCHEMA = "log string, start bigint, line string"
SPLIT_BYTES = 32 * 1024 * 1024
#: How much of a split is in memory at a time.
READ_BYTES = 1024 * 1024
#: How much is read at a time when the start of a line is sought before the part that holds its end.
BACK_BYTES = 64 * 1024

_LF, _CR = 10, 13


def _line_ends(data: bytes, before: int) -> np.ndarray:
    """Positions in ``data`` that end a line: every CR, and every LF without a CR in front; ``before`` is the byte in front of ``data``."""
    d = np.frombuffer(data, np.uint8)
    previous = np.concatenate([[before], d[:-1]])
    return np.flatnonzero((d == _CR) | ((d == _LF) & (previous != _CR)))


class Split(InputPartition):
    """The bytes of one log from ``start`` up to ``end``."""

    def __init__(self, log: str, start: int, end: int) -> None:
        self.log, self.start, self.end = log, start, end


class GrowingLogReader(DataSourceStreamReader):
    def __init__(self, folder: str, split_bytes: int) -> None:
        self.folder, self.split_bytes = folder, split_bytes

    def _files(self) -> tuple[fs.FileSystem, str]:
        # A path without a scheme is one of this machine's, such as a mounted share.
        return fs.FileSystem.from_uri(self.folder) if "://" in self.folder or self.folder.startswith("file:") else (fs.LocalFileSystem(), self.folder)

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        files, path = self._files()
        logs = files.get_file_info(fs.FileSelector(path))
        return {i.base_name: i.size for i in logs if i.type == fs.FileType.File and i.size and not i.base_name.startswith(("_", "."))}

    def partitions(self, start: dict, end: dict) -> list[Split]:
        shrunk = [log for log, size in end.items() if size < start.get(log, 0)]
        if shrunk:
            raise ValueError(f"logs may only grow, but these lost text that was already read: {', '.join(sorted(shrunk)[:10])}")
        step = self.split_bytes
        return [Split(log, a, min(a + step, size)) for log, size in sorted(end.items()) for a in range(start.get(log, 0), size, step)]

    def read(self, partition: Split) -> Iterator[pa.RecordBatch]:
        files, path = self._files()
        with files.open_input_file(f"{path.rstrip('/')}/{partition.log}") as file:
            for start in range(partition.start, partition.end, READ_BYTES):
                yield from self._lines(file, Split(partition.log, start, min(start + READ_BYTES, partition.end)))

    def _lines(self, file, part: Split) -> Iterator[pa.RecordBatch]:
        """The lines that end in a part of a log."""
        ask = max(part.start - 1, 0)
        file.seek(ask)
        data = file.read(part.end - ask)
        before, data = (data[0], data[1:]) if part.start else (0, data)
        ends = _line_ends(data, before)
        if not len(ends):
            return
        head, start = self._before(file, part.start, before)
        starts = np.concatenate([[0], ends[:-1] + 1])
        # An LF right after a CR still belongs to the line end before it.
        if part.start and before == _CR and data[0] == _LF:
            starts[0], start = 1, part.start + 1
        starts[1:] += (np.frombuffer(data, np.uint8)[starts[1:]] == _LF) & (np.frombuffer(data, np.uint8)[starts[1:] - 1] == _CR)
        lines = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        lines[0] = head + lines[0]
        places = starts + part.start
        places[0] = start
        texts = pa.array((line.decode(errors="replace") for line in lines), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array([part.log] * len(lines)), pa.array(places.astype(np.int64)), texts], ["log", "start", "line"])

    def _before(self, file, position: int, before: int) -> tuple[bytes, int]:
        """The part of the line at ``position`` that lies in front of it, and where the line starts."""
        parts, at = [], position
        while at and before not in (_LF, _CR):
            start = max(at - BACK_BYTES, 0)
            file.seek(start)
            data = file.read(at - start)
            cut = max(data.rfind(b"\n"), data.rfind(b"\r")) + 1
            parts.append(data[cut:])
            at = start + cut
            if cut:
                break
        return b"".join(reversed(parts)), at


class GrowingLogs(DataSource):
    """Format ``growing_logs``; options ``path`` (the folder of logs) and ``split_bytes``."""

    @classmethod
    def name(cls) -> str:
        return "growing_logs"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> GrowingLogReader:
        return GrowingLogReader(self.options["path"], int(self.options.get("split_bytes", SPLIT_BYTES)))


def growing_lines(spark: SparkSession, logs_dir: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """(log, start, line): the finished lines of all logs in a folder, as a stream.

    A line ends at LF, CR or CRLF and is UTF-8; bytes that are not show as U+FFFD.  Names that start with "_" or "." are no logs.  Every
    executor must reach the folder: on a mounted share, or at an address that Arrow opens (such as hdfs:// or s3://).  Logs keep
    their names and only grow; one that is removed is done with, one that shrinks stops the stream.
    """
    spark.dataSource.register(GrowingLogs)
    return spark.readStream.format("growing_logs").option("path", logs_dir).option("split_bytes", split_bytes).load()
