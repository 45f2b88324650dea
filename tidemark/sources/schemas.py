"""Declared schemas of the feeds and tables the jobs read."""

from pyspark.sql import types as T

CELL = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)

# Text lines as a monitor receives them, timed by arrival.
LINES = T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("line", T.StringType())])

# The change feed: one row per callback message of the wide-column table.
CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("cells", T.ArrayType(CELL)),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

# Cells of captured updates, as bytes before decoding.
RAW_CELLS = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("row_key", T.BinaryType()),
        T.StructField("family", T.BinaryType()),
        T.StructField("qualifier", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)

# A scan of the replica: one row per cell version.
REPLICA_CELLS = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)

# The encoded change log: the message's sequence number and its text line.
CHANGE_LOG = T.StructType([T.StructField("seq", T.LongType()), T.StructField("line", T.StringType())])

OPS = ("update", "delete_row", "delete_family", "delete_column", "compare", "flush", "close")
