"""Expected-result SQL (DuckDB dialect) for the replica jobs, over views ``mutations`` and ``replica_cells``."""

from tidemark.plans.changes_sql import SPLIT_FUSED_MESSAGES_SQL

# Smallest seq with at least 95% of the distinct seq values at or below it.
AS_OF_CTE = """
cut_point AS (SELECT min(seq) AS a
         FROM (SELECT seq, row_number() OVER (ORDER BY seq) AS r, count(*) OVER () AS n FROM (SELECT DISTINCT seq FROM mutations))
         WHERE r * 100 >= 95 * n)
"""


def applied_ctes(name: str, feed: str) -> str:
    """CTEs ``<name>_w`` (writes), ``<name>_t`` (tombstones) and ``<name>`` (live cells) over relation ``feed``."""
    return f"""
{name}_w AS (SELECT row_key, c.family AS family, c.qualifier AS qualifier, c.value AS value, c.ts_ms AS ts_ms, seq, pos
      FROM (SELECT seq, row_key, unnest(cells) AS c, unnest(generate_series(0, len(cells) - 1)) AS pos
            FROM {feed} WHERE op = 'update' AND row_key IS NOT NULL AND cells IS NOT NULL)
      WHERE c.family IS NOT NULL AND c.qualifier IS NOT NULL AND c.value IS NOT NULL AND c.ts_ms IS NOT NULL),
{name}_t AS (SELECT op, row_key, family, qualifier, seq FROM {feed}
      WHERE op IN ('delete_row', 'delete_family', 'delete_column') AND row_key IS NOT NULL
        AND (op NOT IN ('delete_family', 'delete_column') OR family IS NOT NULL)
        AND (op <> 'delete_column' OR qualifier IS NOT NULL)),
{name} AS (
  SELECT row_key, family, qualifier, value, ts_ms, seq
  FROM (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY seq DESC, ts_ms DESC, pos DESC, value DESC) AS rn
        FROM {name}_w) x
  WHERE rn = 1 AND NOT EXISTS (
    SELECT 1 FROM {name}_t t WHERE t.seq > x.seq AND t.row_key = x.row_key
      AND (t.op = 'delete_row' OR (t.op = 'delete_family' AND t.family = x.family)
           OR (t.op = 'delete_column' AND t.family = x.family AND t.qualifier = x.qualifier))))
"""


SOURCE_CTES = applied_ctes("src", "mutations")

# Current replica version per cell.
REPLICA_CTE = """
rep AS (SELECT row_key, family, qualifier, value, ts_ms
        FROM (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts_ms DESC) AS rn FROM replica_cells)
        WHERE rn = 1)
"""


def _compare(name: str, left: str, right: str) -> str:
    return f"""
{name} AS (
  SELECT coalesce(s.row_key, r.row_key) AS row_key, coalesce(s.family, r.family) AS family,
         coalesce(s.qualifier, r.qualifier) AS qualifier,
         CASE WHEN s.row_key IS NULL THEN 'extra' WHEN r.row_key IS NULL THEN 'missing'
              WHEN s.value = r.value THEN 'match' ELSE 'different' END AS status,
         s.value AS source_value, r.value AS replica_value
  FROM {left} s FULL OUTER JOIN {right} r ON s.row_key = r.row_key AND s.family = r.family AND s.qualifier = r.qualifier)
"""


COMPARED_CTES = SOURCE_CTES + "," + REPLICA_CTE + "," + _compare("cmp", "src", "rep")

APPLY_CHANGES_SQL = "WITH " + SOURCE_CTES + "SELECT * FROM src"

APPLY_CHANGES_AS_OF_SQL = (
    "WITH " + AS_OF_CTE + ", feed AS (SELECT * FROM mutations WHERE seq <= (SELECT a FROM cut_point)),"
    + applied_ctes("lag", "feed") + "SELECT * FROM lag"
)

COMPARE_REPLICA_SQL = "WITH " + COMPARED_CTES + "SELECT * FROM cmp"

COMPARE_REPLICA_ROWS_SQL = "WITH " + COMPARED_CTES + """
SELECT row_key,
       CASE WHEN count(*) FILTER (WHERE status = 'missing') = count(*) THEN 'missing'
            WHEN count(*) FILTER (WHERE status = 'extra') = count(*) THEN 'extra'
            WHEN count(*) FILTER (WHERE status = 'match') = count(*) THEN 'match'
            ELSE 'different' END AS status,
       count(*) FILTER (WHERE status = 'match') AS matched,
       count(*) FILTER (WHERE status = 'different') AS different,
       count(*) FILTER (WHERE status = 'missing') AS missing,
       count(*) FILTER (WHERE status = 'extra') AS extra
FROM cmp GROUP BY row_key
"""

REPLICA_DRIFT_SUMMARY_SQL = "WITH " + COMPARED_CTES + "SELECT family, status, count(*) AS cells FROM cmp GROUP BY family, status"

REPLICA_ROWS_SQL = "WITH " + SOURCE_CTES + """
SELECT row_key, list_sort(list(struct_pack(family := family, qualifier := qualifier, value := value, ts_ms := ts_ms))) AS cells
FROM src GROUP BY row_key
"""

REPLICA_LAG_DIFF_SQL = (
    "WITH " + AS_OF_CTE + ", feed AS (SELECT * FROM mutations WHERE seq <= (SELECT a FROM cut_point)),"
    + SOURCE_CTES + "," + applied_ctes("lag", "feed") + "," + _compare("d", "src", "lag")
    + "SELECT * FROM d WHERE status <> 'match'"
)

MERGE_CHANGES_INTO_REPLICA_SQL = "WITH " + SOURCE_CTES + "," + REPLICA_CTE + """
SELECT * FROM src
UNION ALL
SELECT b.row_key, b.family, b.qualifier, b.value, b.ts_ms, CAST(NULL AS BIGINT) AS seq FROM rep b
WHERE NOT EXISTS (SELECT 1 FROM src_w w WHERE w.row_key = b.row_key AND w.family = b.family AND w.qualifier = b.qualifier)
  AND NOT EXISTS (SELECT 1 FROM src_t t WHERE t.row_key = b.row_key
                  AND (t.op = 'delete_row' OR (t.op = 'delete_family' AND t.family = b.family)
                       OR (t.op = 'delete_column' AND t.family = b.family AND t.qualifier = b.qualifier)))
"""

REPLICA_STALENESS_SQL = "WITH " + SOURCE_CTES + "," + REPLICA_CTE + """
SELECT s.family, count(*) AS cells,
       count(*) FILTER (WHERE s.ts_ms > r.ts_ms) AS behind,
       count(*) FILTER (WHERE s.ts_ms < r.ts_ms) AS ahead,
       max(s.ts_ms - r.ts_ms) AS max_lag_ms, avg(s.ts_ms - r.ts_ms) AS avg_lag_ms
FROM src s JOIN rep r ON s.row_key = r.row_key AND s.family = r.family AND s.qualifier = r.qualifier
WHERE s.value <> r.value
GROUP BY s.family
"""

# Every write once, with the next write to its cell and the first later tombstone that covers it.
CELL_HISTORY_SQL = "WITH " + SOURCE_CTES + """,
once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, seq ORDER BY ts_ms DESC, pos DESC) AS rn FROM src_w) WHERE rn = 1),
chained AS (SELECT *, lead(seq) OVER (PARTITION BY row_key, family, qualifier ORDER BY seq) AS next_write FROM once),
gone AS (SELECT c.row_key, c.family, c.qualifier, c.seq, min(t.seq) AS del, arg_min(t.op, t.seq) AS del_op
         FROM chained c JOIN src_t t ON t.row_key = c.row_key AND t.seq > c.seq
          AND (t.op = 'delete_row' OR (t.op = 'delete_family' AND t.family = c.family)
               OR (t.op = 'delete_column' AND t.family = c.family AND t.qualifier = c.qualifier))
         GROUP BY ALL)
SELECT c.row_key, c.family, c.qualifier, c.value, c.ts_ms, c.seq AS from_seq, least(c.next_write, g.del) AS to_seq,
       CASE WHEN c.next_write IS NULL THEN g.del_op WHEN g.del IS NULL OR c.next_write < g.del THEN 'update' ELSE g.del_op END AS ended_by
FROM chained c LEFT JOIN gone g ON g.row_key = c.row_key AND g.family = c.family AND g.qualifier = c.qualifier AND g.seq = c.seq
"""

COMPACT_CHANGES_SQL = "WITH " + SOURCE_CTES + """,
cells_left AS (SELECT s.seq, s.row_key, s.family, s.qualifier, s.value, s.ts_ms, max(w.pos) AS pos
               FROM src s JOIN src_w w USING (row_key, family, qualifier, seq, ts_ms, value) GROUP BY ALL),
kept AS (
  SELECT seq, list(struct_pack(family := family, qualifier := qualifier, value := value, ts_ms := ts_ms) ORDER BY pos) AS cells
  FROM cells_left GROUP BY seq
  UNION ALL
  SELECT DISTINCT t.seq, NULL FROM src_t t
  WHERE NOT EXISTS (SELECT 1 FROM src_t u WHERE u.seq > t.seq AND u.row_key = t.row_key
                    AND (u.op = 'delete_row' OR (u.op = 'delete_family' AND t.op <> 'delete_row' AND u.family = t.family)
                         OR (u.op = 'delete_column' AND t.op = 'delete_column' AND u.family = t.family AND u.qualifier = t.qualifier)))
    AND NOT EXISTS (SELECT 1 FROM src_w w WHERE t.op = 'delete_column' AND w.seq > t.seq AND w.row_key = t.row_key
                    AND w.family = t.family AND w.qualifier = t.qualifier))
SELECT m.seq, m.op, m.row_key, m.family, m.qualifier, k.cells, m.logged_at
FROM (SELECT DISTINCT seq, op, row_key, family, qualifier, logged_at FROM mutations) m JOIN kept k USING (seq)
"""

REPAIR_REPLICA_SQL = "WITH " + COMPARED_CTES + """,
full_rows AS (SELECT c.*, s.ts_ms, count(source_value) OVER (PARTITION BY c.row_key) AS in_row, count(source_value) OVER (PARTITION BY c.row_key, c.family) AS in_family
              FROM cmp c LEFT JOIN src s ON s.row_key = c.row_key AND s.family = c.family AND s.qualifier = c.qualifier)
SELECT 'update' AS op, row_key, NULL AS family, NULL AS qualifier,
       list(struct_pack(family := family, qualifier := qualifier, value := source_value, ts_ms := ts_ms) ORDER BY family, qualifier) AS cells
FROM full_rows WHERE status IN ('missing', 'different') GROUP BY row_key
UNION ALL
SELECT DISTINCT CASE WHEN in_row = 0 THEN 'delete_row' WHEN in_family = 0 THEN 'delete_family' ELSE 'delete_column' END, row_key,
       CASE WHEN in_row > 0 THEN family END, CASE WHEN in_family > 0 THEN qualifier END, NULL
FROM full_rows WHERE status = 'extra'
"""

COLUMN_CATALOG_SQL = "WITH " + SOURCE_CTES + """
SELECT family, qualifier, count(*) AS cells, count(DISTINCT value) AS distinct_values,
       count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+(\\.[0-9]+)?')) AS numeric_values, max(ts_ms) AS last_ts_ms
FROM src GROUP BY family, qualifier
"""

# Received writes are cut from the text of update messages; then each is looked up among what had been delivered by its time.
VALUES_AT_ARRIVAL_SQL = "WITH pieces AS (" + SPLIT_FUSED_MESSAGES_SQL + r"""),
upd AS (SELECT row_number() OVER () AS id, ts, message, regexp_extract(message, '(?s)^update:=\|Key:(.*?)\|Family:', 1) AS row_key FROM pieces WHERE starts_with(message, 'update:=|')),
cell_texts AS (SELECT id, ts, row_key, unnest(regexp_extract_all(message, '(?s)Key:.*?\|Family:.*?\|Qualifier:.*?\|Value:.*?\|Timestamp:-?[0-9]+\|')) AS c FROM upd),
received AS (
  SELECT row_number() OVER () AS id, ts, row_key, regexp_extract(c, '(?s)^Key:.*?\|Family:(.*?)\|Qualifier:', 1) AS family,
         regexp_extract(c, '(?s)^Key:.*?\|Family:.*?\|Qualifier:(.*?)\|Value:', 1) AS qualifier,
         regexp_extract(c, '(?s)^Key:.*?\|Family:.*?\|Qualifier:.*?\|Value:(.*?)\|Timestamp:-?[0-9]+\|', 1) AS value FROM cell_texts),
writes AS (SELECT row_key, c.family AS family, c.qualifier AS qualifier, c.value AS value, c.ts_ms AS ts_ms, seq, pos, logged_at
           FROM (SELECT seq, logged_at, row_key, unnest(cells) AS c, unnest(generate_series(0, len(cells) - 1)) AS pos
                 FROM mutations WHERE op = 'update' AND row_key IS NOT NULL AND cells IS NOT NULL)
           WHERE c.family IS NOT NULL AND c.qualifier IS NOT NULL AND c.value IS NOT NULL AND c.ts_ms IS NOT NULL),
known AS (
  SELECT r.id, arg_max(w.value, (w.seq, w.ts_ms, w.pos, w.value)) AS value, max(w.seq) AS seq
  FROM received r JOIN writes w ON w.row_key = r.row_key AND w.family = r.family AND w.qualifier = r.qualifier AND w.logged_at <= r.ts GROUP BY r.id),
gone AS (
  SELECT r.id, max(t.seq) AS seq FROM received r JOIN mutations t ON t.row_key = r.row_key AND t.logged_at <= r.ts
    AND (t.op = 'delete_row' OR (t.op = 'delete_family' AND t.family = r.family) OR (t.op = 'delete_column' AND t.family = r.family AND t.qualifier = r.qualifier))
  GROUP BY r.id)
SELECT r.ts, r.row_key, r.family, r.qualifier, r.value, CASE WHEN coalesce(g.seq, -1) < k.seq THEN k.value END AS known_value,
       CASE WHEN coalesce(g.seq, -1) < k.seq THEN k.seq END AS known_seq
FROM received r LEFT JOIN known k USING (id) LEFT JOIN gone g USING (id)
"""
