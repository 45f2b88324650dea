"""tidemark: change feeds, replicas and token-frequency alerts on Spark.

The library turns the updates and deletes of a wide-column table into a change
log, applies them to a replica and compares the two, and counts tokens of a
line feed over sliding windows to flag those whose running total passes a
threshold.  Every job is a composition of DataFrame operations, so a live
feed (Structured Streaming) and a replayed table share the same logic.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
