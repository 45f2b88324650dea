"""Expected-result SQL (DuckDB dialect) for the detector jobs, over a view ``feed_lines``.

Each statement states what its job returns; tests run both and compare.
Ticks are epoch microseconds until the final projection.  DuckDB's ``\\s``
omits the vertical tab, so the delimiter class names it as ``\\x0B``.
"""

# The detector's input: every non-null line of the feed.
FEED_LINES_CTE = "lines AS (SELECT ts, line FROM feed_lines WHERE line IS NOT NULL)"

# Detector stages over a ``lines`` (ts, line) relation: tokens, window counts,
# running totals, the last tick and the per-tick state.
DETECTOR_CTES = r"""
tok AS (
  SELECT ts, unnest(CASE WHEN line = '' THEN ['']
                         WHEN regexp_full_match(line, '[\s\x0B+]+') THEN []::VARCHAR[]
                         ELSE regexp_split_to_array(regexp_replace(line, '[\s\x0B+]+$', ''), '[\s\x0B+]') END) AS token
  FROM lines),
win AS (
  SELECT (epoch_us(ts) // 5000000 + k) * 5000000 AS tick_us, token, count(*) AS n
  FROM tok, (VALUES (1), (2)) v(k) GROUP BY ALL),
run AS (
  SELECT tick_us, token, n, CAST(sum(n) OVER (PARTITION BY token ORDER BY tick_us) AS BIGINT) AS running FROM win),
last AS (SELECT (max(epoch_us(ts)) // 5000000) * 5000000 + 10000000 AS l FROM lines),
snap AS (
  SELECT unnest(generate_series(tick_us, coalesce(nxt, (SELECT l FROM last) + 5000000) - 5000000, 5000000)) AS tick_us,
         token, running
  FROM (SELECT *, lead(tick_us) OVER (PARTITION BY token ORDER BY tick_us) AS nxt FROM run))
"""

TOKENS_CTE = "WITH " + FEED_LINES_CTE + "," + DETECTOR_CTES

# Final step of the detector: first alert tick and final total per alerting token.
FIRST_ALERTS_SELECT = """
SELECT token, make_timestamp(min(tick_us)) AS first_alert_tick, max(running) AS running
FROM run WHERE running > 10 GROUP BY token
"""

LINE_SOURCE_SQL = "SELECT ts, line FROM feed_lines WHERE line IS NOT NULL"

TOKENIZE_SQL = r"""
SELECT ts, line,
       CASE WHEN line = '' THEN ['']
            WHEN regexp_full_match(line, '[\s\x0B+]+') THEN []::VARCHAR[]
            ELSE regexp_split_to_array(regexp_replace(line, '[\s\x0B+]+$', ''), '[\s\x0B+]') END AS tokens
FROM feed_lines WHERE line IS NOT NULL
"""

TOKEN_TOTALS_SQL = TOKENS_CTE + "SELECT token, count(*) AS n FROM tok GROUP BY token"

TUMBLING_BATCHES_SQL = """
SELECT make_timestamp(s) AS batch_start, make_timestamp(s + 60000000) AS batch_end, count(*) AS lines
FROM (SELECT (epoch_us(ts) // 60000000) * 60000000 AS s FROM feed_lines WHERE line IS NOT NULL) GROUP BY s
"""

SLIDING_WINDOWS_SQL = """
SELECT make_timestamp(e - 10000000) AS window_start, make_timestamp(e) AS window_end, ts, line
FROM (SELECT ts, line, (epoch_us(ts) // 5000000 + k) * 5000000 AS e
      FROM feed_lines, (VALUES (1), (2)) v(k) WHERE line IS NOT NULL)
"""

WINDOW_COUNTS_SQL = TOKENS_CTE + "SELECT make_timestamp(tick_us) AS tick, token, n FROM win"

RUNNING_TOTALS_SQL = TOKENS_CTE + "SELECT make_timestamp(tick_us) AS tick, token, n, running FROM run"

THRESHOLD_FILTER_SQL = TOKENS_CTE + "SELECT make_timestamp(tick_us) AS tick, token, running FROM run WHERE running > 10"

ANOMALY_DETECTOR_SQL = TOKENS_CTE + FIRST_ALERTS_SELECT

ANOMALY_DETECTOR_TUMBLING_SQL = TOKENS_CTE.replace("(VALUES (1), (2))", "(VALUES (1))") + FIRST_ALERTS_SELECT

STATE_SNAPSHOTS_SQL = TOKENS_CTE + "SELECT make_timestamp(tick_us) AS tick, token, running FROM snap"

ALERT_HISTORY_SQL = TOKENS_CTE + "SELECT make_timestamp(tick_us) AS tick, token, running FROM snap WHERE running > 10"

ALERT_MESSAGES_SQL = TOKENS_CTE + """
SELECT make_timestamp(tick_us) AS tick, token, 'anomaly detected on ' || token AS message FROM snap WHERE running > 10
"""

ALERT_PREVIEW_SQL = TOKENS_CTE + """
SELECT make_timestamp(tick_us) AS tick, CAST(rk AS INTEGER) AS rank, token, running
FROM (SELECT *, row_number() OVER (PARTITION BY tick_us ORDER BY token) AS rk FROM snap WHERE running > 10)
WHERE rk <= 10
"""

STATE_SIZE_PER_TICK_SQL = TOKENS_CTE + """,
firsts AS (SELECT token, min(tick_us) AS f, min(CASE WHEN running > 10 THEN tick_us END) AS a FROM run GROUP BY token),
ticks AS (SELECT unnest(generate_series((SELECT min(tick_us) FROM run), (SELECT l FROM last), 5000000)) AS t)
SELECT make_timestamp(t) AS tick,
       (SELECT count(*) FROM firsts WHERE f <= t) AS tokens,
       (SELECT count(*) FROM run WHERE tick_us = t) AS counted,
       (SELECT count(*) FROM firsts WHERE a <= t) AS alerting
FROM ticks
"""

FEED_PREVIEW_SQL = """
SELECT make_timestamp(s + 60000000) AS batch_end, CAST(rk AS INTEGER) AS rank, ts, line
FROM (SELECT ts, line, (epoch_us(ts) // 60000000) * 60000000 AS s,
             row_number() OVER (PARTITION BY (epoch_us(ts) // 60000000) ORDER BY ts, line) AS rk
      FROM feed_lines WHERE line IS NOT NULL)
WHERE rk <= 10
"""

# Consecutive ticks rise in step with their row number, so the difference names the run.
TOKEN_BURSTS_SQL = TOKENS_CTE + """
SELECT token, make_timestamp(min(tick_us)) AS first_tick, make_timestamp(max(tick_us)) AS last_tick, max(n) AS peak
FROM (SELECT *, tick_us - 5000000 * row_number() OVER (PARTITION BY token ORDER BY tick_us) AS burst FROM run WHERE n > 10)
GROUP BY token, burst
"""
