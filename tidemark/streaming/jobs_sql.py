"""Expected-result SQL (DuckDB dialect) for the streaming jobs' final outputs.

With watermark delay D = 1 hour, once a table is read exactly the windows
ending at or before max(ts) - D are closed; each job's output equals its
batch counterpart restricted to those windows.
"""

from tidemark.plans.changes_sql import CHANGE_EXPORT_SQL, CLASSIFIED_CTES
from tidemark.plans.detector_sql import DETECTOR_CTES, FEED_LINES_CTE, LINE_SOURCE_SQL
from tidemark.plans.replica_sql import APPLY_CHANGES_SQL

# Windows closed by the watermark of the whole line feed, with running totals over them.
CLOSED_CTES = """,
closed AS (SELECT * FROM win WHERE tick_us <= (SELECT max(epoch_us(ts)) FROM feed_lines) - 3600000000),
crun AS (SELECT tick_us, token, n, CAST(sum(n) OVER (PARTITION BY token ORDER BY tick_us) AS BIGINT) AS running FROM closed)
"""

LINE_SOURCE_STREAM_SQL = LINE_SOURCE_SQL

WINDOW_COUNTS_STREAM_SQL = "WITH " + FEED_LINES_CTE + "," + DETECTOR_CTES + CLOSED_CTES + """
SELECT make_timestamp(tick_us) AS tick, token, n FROM closed"""

RUNNING_TOTALS_STREAM_SQL = "WITH " + FEED_LINES_CTE + "," + DETECTOR_CTES + CLOSED_CTES + """
SELECT token, CAST(sum(n) AS BIGINT) AS running FROM closed GROUP BY token"""

ANOMALY_DETECTOR_STREAM_SQL = "WITH " + FEED_LINES_CTE + "," + DETECTOR_CTES + CLOSED_CTES + """
SELECT token, make_timestamp(min(tick_us)) AS first_alert_tick, max(running) AS running
FROM crun WHERE running > 10 GROUP BY token"""

ALERT_MESSAGES_STREAM_SQL = "WITH " + FEED_LINES_CTE + "," + DETECTOR_CTES + CLOSED_CTES + """
SELECT token, make_timestamp(min(tick_us)) AS first_alert_tick, 'anomaly detected on ' || token AS message
FROM crun WHERE running > 10 GROUP BY token"""

DEDUPE_CHANGES_STREAM_SQL = "SELECT DISTINCT * FROM mutations"

CHANGE_EXPORT_STREAM_SQL = CHANGE_EXPORT_SQL

APPLY_CHANGES_STREAM_SQL = APPLY_CHANGES_SQL

EXPORT_THEN_DETECT_STREAM_SQL = "WITH " + CLASSIFIED_CTES + """,
lines AS (SELECT DISTINCT seq, logged_at AS ts, line FROM cls WHERE reason IS NULL),""" + DETECTOR_CTES + """,
closed AS (SELECT * FROM win WHERE tick_us <= (SELECT max(epoch_us(logged_at)) FROM mutations) - 3600000000),
crun AS (SELECT tick_us, token, n, CAST(sum(n) OVER (PARTITION BY token ORDER BY tick_us) AS BIGINT) AS running FROM closed)
SELECT token, make_timestamp(min(tick_us)) AS first_alert_tick, max(running) AS running
FROM crun WHERE running > 10 GROUP BY token"""
