"""Expected-result SQL (DuckDB dialect) for the change-feed jobs, over a view ``mutations``."""

from tidemark.plans.detector_sql import DETECTOR_CTES, FIRST_ALERTS_SELECT

# First reason a message is invalid, null when valid.
INVALID_REASON = """
CASE WHEN op = 'update' AND (cells IS NULL OR len(cells) = 0) THEN 'no_cells'
     WHEN op NOT IN ('flush', 'close') AND row_key IS NULL THEN 'null_row_key'
     WHEN op IN ('delete_family', 'delete_column') AND family IS NULL THEN 'null_family'
     WHEN op = 'delete_column' AND qualifier IS NULL THEN 'null_qualifier'
     WHEN op = 'update' AND list_bool_or(list_transform(cells, lambda c: c IS NULL OR c.family IS NULL
          OR c.qualifier IS NULL OR c.value IS NULL OR c.ts_ms IS NULL)) THEN 'null_cell_field'
END"""

# Change-log text of a message.
CHANGE_LINE = """
CASE op
  WHEN 'update' THEN 'update:=|' || array_to_string(list_transform(cells, lambda c: 'Key:' || row_key || '|Family:' || c.family
       || '|Qualifier:' || c.qualifier || '|Value:' || c.value || '|Timestamp:' || CAST(c.ts_ms AS VARCHAR) || '|'), '')
  WHEN 'delete_row' THEN 'delete: ' || row_key
  WHEN 'delete_family' THEN 'deleteColumnFamily: ' || row_key || ' ' || family
  WHEN 'delete_column' THEN 'deleteColumn: ' || row_key || ' ' || family || ' ' || qualifier
  WHEN 'compare' THEN 'compare: ' || row_key
  WHEN 'flush' THEN 'flush'
  WHEN 'close' THEN 'close: '
END"""

# Distinct messages classified: a reason if invalid, the line if valid.
CLASSIFIED_CTES = f"""
msg AS (SELECT DISTINCT * FROM mutations),
cls AS (SELECT *, {INVALID_REASON} AS reason, CASE WHEN ({INVALID_REASON}) IS NULL THEN {CHANGE_LINE} END AS line FROM msg)
"""

CHANGE_SOURCE_SQL = "WITH " + CLASSIFIED_CTES + """
SELECT seq, op, row_key, family, qualifier, cells, logged_at FROM cls WHERE reason IS NULL"""

FLATTEN_CELLS_SQL = """
SELECT seq, CAST(pos - 1 AS INTEGER) AS pos, row_key, c.family AS family, c.qualifier AS qualifier, c.value AS value, c.ts_ms AS ts_ms
FROM (SELECT seq, row_key, unnest(cells) AS c, unnest(generate_series(1, len(cells))) AS pos
      FROM (SELECT DISTINCT seq, row_key, cells FROM mutations WHERE op = 'update' AND cells IS NOT NULL))
"""

ENCODE_UPDATES_SQL = "WITH " + CLASSIFIED_CTES + "SELECT seq, line FROM cls WHERE reason IS NULL AND op = 'update'"

ENCODE_DELETES_SQL = "WITH " + CLASSIFIED_CTES + """
SELECT seq, op, line FROM cls WHERE reason IS NULL AND op IN ('delete_row', 'delete_family', 'delete_column')"""

ENCODE_MARKERS_SQL = "WITH " + CLASSIFIED_CTES + """
SELECT seq, op, line FROM cls WHERE reason IS NULL AND op IN ('compare', 'flush', 'close')"""

CHANGE_EXPORT_SQL = "WITH " + CLASSIFIED_CTES + "SELECT seq, line FROM cls WHERE reason IS NULL"

QUARANTINE_CHANGES_SQL = "WITH " + CLASSIFIED_CTES + "SELECT seq, op, reason FROM cls WHERE reason IS NOT NULL"

CHANGE_BATCHES_SQL = """
SELECT make_timestamp(s) AS batch_start, op, count(*) AS messages, CAST(sum(n) AS BIGINT) AS cells
FROM (SELECT DISTINCT seq, op, (epoch_us(logged_at) // 60000000) * 60000000 AS s, coalesce(len(cells), 0) AS n FROM mutations)
GROUP BY s, op
"""

# Deletes that name every part of their scope.
TOMBSTONES_CTE = """
t AS (SELECT op, row_key, CASE WHEN op <> 'delete_row' THEN family END AS family,
             CASE WHEN op = 'delete_column' THEN qualifier END AS qualifier, seq
      FROM mutations
      WHERE op IN ('delete_row', 'delete_family', 'delete_column') AND row_key IS NOT NULL
        AND (op NOT IN ('delete_family', 'delete_column') OR family IS NOT NULL)
        AND (op <> 'delete_column' OR qualifier IS NOT NULL))
"""

TOMBSTONE_SCOPES_SQL = "WITH " + TOMBSTONES_CTE + """
SELECT op, row_key, family, qualifier, max(seq) AS max_seq, count(*) AS deletes
FROM (SELECT DISTINCT * FROM t) GROUP BY op, row_key, family, qualifier
"""

# Applicable writes: cells of updates with a row key, no field null.
WRITES_CTE = """
w AS (SELECT row_key, c.family AS family, c.qualifier AS qualifier, c.value AS value, c.ts_ms AS ts_ms, seq, pos
      FROM (SELECT seq, row_key, unnest(cells) AS c, unnest(generate_series(0, len(cells) - 1)) AS pos
            FROM mutations WHERE op = 'update' AND row_key IS NOT NULL AND cells IS NOT NULL)
      WHERE c.family IS NOT NULL AND c.qualifier IS NOT NULL AND c.value IS NOT NULL AND c.ts_ms IS NOT NULL)
"""

LATEST_CELL_VERSIONS_SQL = "WITH " + WRITES_CTE + """
SELECT row_key, family, qualifier, value, ts_ms, seq, versions
FROM (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY seq DESC, ts_ms DESC, pos DESC) AS rn,
             count(*) OVER (PARTITION BY row_key, family, qualifier) AS versions
      FROM (SELECT DISTINCT * FROM w))
WHERE rn = 1
"""

# Cut before each message start: mark starts with chr(1), split, drop a leading empty piece.
SPLIT_FUSED_MESSAGES_SQL = r"""
WITH l AS (SELECT ts, line,
                  string_split(regexp_replace(line, '(update:=\||delete: |deleteColumnFamily: |deleteColumn: |compare: |flush|close: )',
                                              chr(1) || '\1', 'g'), chr(1)) AS parts
           FROM feed_lines WHERE line IS NOT NULL),
p AS (SELECT ts, line, CASE WHEN len(parts) > 1 AND parts[1] = '' THEN parts[2:] ELSE parts END AS parts FROM l)
SELECT ts, line, CAST(i - 1 AS INTEGER) AS piece, parts[i] AS message
FROM (SELECT ts, line, parts, unnest(generate_series(1, len(parts))) AS i FROM p)
"""

EXPORT_THEN_DETECT_SQL = "WITH " + CLASSIFIED_CTES + """,
lines AS (SELECT DISTINCT seq, logged_at AS ts, line FROM cls WHERE reason IS NULL),""" + DETECTOR_CTES + FIRST_ALERTS_SELECT

EXPORT_THEN_PREVIEW_SQL = "WITH " + CLASSIFIED_CTES + """
SELECT make_timestamp(s + 60000000) AS batch_end, CAST(rk AS INTEGER) AS rank, seq, line
FROM (SELECT seq, line, (epoch_us(logged_at) // 60000000) * 60000000 AS s,
             row_number() OVER (PARTITION BY (epoch_us(logged_at) // 60000000) ORDER BY logged_at, seq) AS rk
      FROM cls WHERE reason IS NULL)
WHERE rk <= 10
"""

HOT_ROW_DETECTOR_SQL = """
WITH lines AS (SELECT DISTINCT seq, logged_at AS ts, row_key AS line FROM mutations WHERE row_key IS NOT NULL),
""" + DETECTOR_CTES + FIRST_ALERTS_SELECT

# Distinct cell values of updates, timed by the cell's version.
CELL_LINES_CTE = """
cl AS (SELECT DISTINCT seq, pos, c.ts_ms AS ts_ms, c.value AS line
       FROM (SELECT seq, unnest(cells) AS c, unnest(generate_series(0, len(cells) - 1)) AS pos
             FROM mutations WHERE op = 'update' AND cells IS NOT NULL)
       WHERE c.value IS NOT NULL)
"""

CELL_VALUE_ANOMALIES_SQL = "WITH " + CELL_LINES_CTE + """,
lines AS (SELECT seq, pos, make_timestamp(ts_ms * 1000) AS ts, line FROM cl WHERE ts_ms IS NOT NULL),
""" + DETECTOR_CTES + FIRST_ALERTS_SELECT

CELL_VALUE_TOKENS_SQL = "WITH " + CELL_LINES_CTE + r""",
ct AS (SELECT seq, pos, unnest(CASE WHEN line = '' THEN ['']
                                    WHEN regexp_full_match(line, '[\s\x0B+]+') THEN []::VARCHAR[]
                                    ELSE regexp_split_to_array(regexp_replace(line, '[\s\x0B+]+$', ''), '[\s\x0B+]') END) AS token
       FROM cl),
pc AS (SELECT seq, pos, token, count(*) AS k FROM ct GROUP BY ALL)
SELECT token, CAST(sum(k) AS BIGINT) AS n, count(*) AS cells FROM pc GROUP BY token
"""

# The exact columns of delivery_lag (its percentiles are approximate and checked separately).
DELIVERY_LAG_EXACT_SQL = """
WITH c AS (SELECT DISTINCT seq, pos, c.ts_ms AS ts_ms, logged_at
           FROM (SELECT seq, logged_at, unnest(cells) AS c, unnest(generate_series(0, len(cells) - 1)) AS pos
                 FROM mutations WHERE op = 'update' AND row_key IS NOT NULL AND cells IS NOT NULL)
           WHERE c.family IS NOT NULL AND c.qualifier IS NOT NULL AND c.value IS NOT NULL AND c.ts_ms IS NOT NULL)
SELECT make_timestamp((epoch_us(logged_at) // 60000000) * 60000000) AS batch_start, count(*) AS cells,
       count(*) FILTER (WHERE epoch_us(logged_at) // 1000 - ts_ms > 3600000) AS stale_cells,
       max(epoch_us(logged_at) // 1000 - ts_ms) AS max_lag_ms
FROM c GROUP BY 1
"""

ROW_ACTIVITY_PHASES_SQL = """
WITH msgs AS (SELECT DISTINCT * FROM mutations WHERE row_key IS NOT NULL AND (
       (op = 'update' AND len(cells) > 0 AND len(list_filter(cells, lambda c: c IS NULL OR c.family IS NULL OR c.qualifier IS NULL OR c.value IS NULL OR c.ts_ms IS NULL)) = 0)
       OR op = 'delete_row' OR (op = 'delete_family' AND family IS NOT NULL) OR (op = 'delete_column' AND family IS NOT NULL AND qualifier IS NOT NULL))),
gaps AS (SELECT row_key, op, seq, logged_at,
         coalesce(logged_at - lag(logged_at) OVER (PARTITION BY row_key ORDER BY logged_at, seq) >= INTERVAL 30 MINUTE, true) AS starts FROM msgs),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY row_key ORDER BY logged_at, seq) AS phase FROM gaps)
SELECT row_key, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS changes, count(*) FILTER (WHERE op <> 'update') AS deletes
FROM numbered GROUP BY row_key, phase
"""
