"""Stream sources, triggers and per-batch sink helpers."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.commits import batch_path, write_once

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Counting the rows of the state, for progress reports only, takes a lookup for every row written.
COUNT_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk), for state larger than memory.

    Takes effect for queries started afterwards with a new checkpoint.
    """
    spark.conf.set(STATE_STORE, ROCKSDB)


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, without counting its rows; later ones follow the session's settings again."""
    before, counted = spark.conf.get(STATE_STORE), spark.conf.get(COUNT_ROWS, None)
    use_rocksdb_state(spark)
    spark.conf.set(COUNT_ROWS, "false")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)
        if counted is None:
            spark.conf.unset(COUNT_ROWS)
        else:
            spark.conf.set(COUNT_ROWS, counted)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` on its file system (local, HDFS, object store) if it does not exist."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def read_stream(spark: SparkSession, path: str, schema, glob: str | None = None, max_files_per_trigger: int | None = None,
                recursive: bool = False) -> DataFrame:
    """Parquet files of a folder as a stream with a declared schema; ``glob`` picks file names.

    If ``glob`` names a sub-folder, it is a table stored as many files, and that folder is read.

    With ``recursive``, files in sub-folders (such as one folder per upstream
    batch) are read too, and the folder may start empty.
    """
    if glob and is_folder(spark, os.path.join(path, glob)):
        path, glob = os.path.join(path, glob), None
    reader = spark.readStream.schema(schema)
    if recursive:
        ensure_folder(spark, path)
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def apply_trigger(writer, trigger: dict | None):
    """``trigger`` is passed to ``DataStreamWriter.trigger``; the default drains what is available and stops."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def interval(every_s: int | None) -> dict | None:
    """The trigger of a live run that looks for new input every so many seconds; without a number, the default one."""
    return {"processingTime": f"{every_s} seconds"} if every_s else None


def finish(query: StreamingQuery, wait: bool = True) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input; failures are raised, not swallowed."""
    if wait:
        query.awaitTermination()
    return query


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to their own folder, once: a retried batch that already committed is skipped."""
    write_once(df, batch_path(root, batch_id))


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as later than the watermark, over its recent batches.

    Read from Spark's progress reports on the driver; ``late_lines`` lists such
    rows for a stored feed.
    """
    total = 0
    for progress in query.recentProgress:
        for op in progress.stateOperators:
            total += int(getattr(op, "numRowsDroppedByWatermark", 0) or 0)
    return total
