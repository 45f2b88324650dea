"""Expected-result SQL (DuckDB dialect) for jobs on token rates, over a view ``feed_lines``."""

from tidemark.plans.detector_sql import TOKENS_CTE

# One step of the recursion is one minute, for all tokens at once.
TOKEN_RATE_SHIFTS_SQL = TOKENS_CTE.replace("WITH ", "WITH RECURSIVE ", 1) + """,
span AS (SELECT min(epoch_us(ts)) // 60000000 AS a, max(epoch_us(ts)) // 60000000 AS b FROM lines),
x AS MATERIALIZED (SELECT token, epoch_us(ts) // 60000000 AS t, count(*) AS n FROM tok GROUP BY ALL),
stats AS MATERIALIZED (
  SELECT token, sum(n) / (b - a + 1) AS m, sqrt((b - a + 1) * sum(n * n) - sum(n) * sum(n)) / (b - a + 1) AS s FROM x, span GROUP BY token, a, b),
sums AS (
  SELECT token, a - 1 AS t, 0.0::DOUBLE AS up, 0.0::DOUBLE AS down, 0::BIGINT AS up_from, 0::BIGINT AS down_from, false AS up_flag, false AS down_flag FROM stats, span
  UNION ALL
  SELECT token, t, CASE WHEN u > greatest(5 * s, 10) THEN 0 ELSE u END, CASE WHEN d > greatest(5 * s, 10) THEN 0 ELSE d END,
         up_from, down_from, u > greatest(5 * s, 10), d > greatest(5 * s, 10)
  FROM (SELECT p.token, p.t + 1 AS t, s, greatest(0, up + coalesce(n, 0) - m - s) AS u, greatest(0, down + m - s - coalesce(n, 0)) AS d,
               CASE WHEN up = 0 THEN p.t + 1 ELSE up_from END AS up_from, CASE WHEN down = 0 THEN p.t + 1 ELSE down_from END AS down_from
        FROM sums p JOIN stats USING (token) LEFT JOIN x ON x.token = p.token AND x.t = p.t + 1, span WHERE p.t < b))
SELECT token, 'up' AS direction, make_timestamp(t * 60000000) AS flagged_at, make_timestamp(up_from * 60000000) AS started_at FROM sums WHERE up_flag
UNION ALL
SELECT token, 'down', make_timestamp(t * 60000000), make_timestamp(down_from * 60000000) FROM sums WHERE down_flag
"""
