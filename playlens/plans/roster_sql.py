"""SQL (DuckDB dialect) stating the results of the roster and shared-table queries."""

PLAYER_LEVEL_REPORT_SQL = """
SELECT p.rank, l.level_name, count(*) AS num_players
FROM players p JOIN levels l ON p.level_id = l.level_id
GROUP BY p.rank, l.level_name
"""

PLAYERS_PER_LEVEL_SQL = """
SELECT l.level_id, l.level_name, count(p.player_id) AS num_players
FROM levels l LEFT JOIN players p ON p.level_id = l.level_id
GROUP BY l.level_id, l.level_name
"""

UNKNOWN_LEVEL_PLAYERS_SQL = """
SELECT player_id, level_id,
       CASE WHEN level_id IS NULL THEN 'null_level' ELSE 'unknown_level' END AS reason
FROM players
WHERE level_id IS NULL OR level_id NOT IN (SELECT level_id FROM levels WHERE level_id IS NOT NULL)
"""

DUPLICATE_LEVEL_NAMES_SQL = """
SELECT level_name, count(*) AS n_levels, list(level_id ORDER BY level_id) AS level_ids
FROM levels WHERE level_name IS NOT NULL
GROUP BY level_name HAVING count(*) >= 2
"""

PLAYER_KEY_VIOLATIONS_SQL = """
WITH k AS (SELECT player_id FROM players UNION ALL SELECT player_id FROM player_inserts)
SELECT player_id, count(*) AS occurrences FROM k
GROUP BY player_id HAVING count(*) > 1 OR player_id IS NULL
"""

DIFF_TABLES_SQL = """
WITH t AS (SELECT player_id, player_name, rank, level_id, 1 AS l, 0 AS r FROM players
           UNION ALL
           SELECT player_id, player_name, rank, level_id, 0 AS l, 1 AS r FROM player_inserts),
c AS (SELECT player_id, player_name, rank, level_id, sum(l) AS lc, sum(r) AS rc
      FROM t GROUP BY player_id, player_name, rank, level_id)
SELECT CASE WHEN lc > rc THEN 'left_only' ELSE 'right_only' END AS side,
       player_id, player_name, rank, level_id, CAST(abs(lc - rc) AS BIGINT) AS copies
FROM c WHERE lc <> rc
"""

SEGMENT_NATION_COUNTS_SQL = """
SELECT c.c_mktsegment, n.n_name, count(*) AS num_customers
FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey
GROUP BY c.c_mktsegment, n.n_name
"""

LINEITEM_KEY_VIOLATIONS_SQL = """
SELECT l_orderkey, l_linenumber, count(*) AS occurrences,
       (l_orderkey IS NULL OR l_linenumber IS NULL) AS is_null
FROM lineitem GROUP BY l_orderkey, l_linenumber
HAVING count(*) > 1 OR l_orderkey IS NULL OR l_linenumber IS NULL
"""

EVENT_DISTINCT_ITEMS_PER_USER_SQL = """
SELECT user_id, count(*) AS distinct_items
FROM (SELECT DISTINCT user_id, event_type, props FROM events)
GROUP BY user_id ORDER BY distinct_items DESC, user_id ASC NULLS FIRST
"""

EVENT_TOP_ITEMS_SQL = """
SELECT event_type, props, count(*) AS n FROM events GROUP BY event_type, props
ORDER BY n DESC, event_type ASC NULLS FIRST, props ASC NULLS FIRST LIMIT 100
"""

# Sessions of 720 minutes under the rounded rule: a gap of 43,230 s or more
# opens one.  Items are props ordered by time, then event_id.
EVENT_LONGEST_SESSIONS_SQL = """
WITH b AS (SELECT *, epoch_us(ts) AS us, CAST(floor(epoch_us(ts) / 1000000.0) AS BIGINT) AS s FROM events),
d AS (SELECT DISTINCT user_id, s FROM b WHERE s IS NOT NULL),
g AS (SELECT user_id, s, s - lag(s) OVER (PARTITION BY user_id ORDER BY s) AS gap FROM d),
o AS (SELECT user_id, s, sum(CASE WHEN gap IS NULL OR gap >= 43230 THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY s ROWS UNBOUNDED PRECEDING) AS k FROM g),
z AS (SELECT user_id, count(*) AS nn FROM b WHERE s IS NULL GROUP BY user_id),
sp AS (SELECT b.*, CAST(coalesce(z.nn, 0) + coalesce(o.k, 0) AS BIGINT) AS session_id
       FROM b LEFT JOIN o ON b.user_id IS NOT DISTINCT FROM o.user_id AND b.s = o.s
              LEFT JOIN z ON b.user_id IS NOT DISTINCT FROM z.user_id),
st AS (SELECT user_id, session_id, min(us) AS a, max(us) AS e, CAST(max(s) - min(s) AS BIGINT) AS duration_s
       FROM sp GROUP BY user_id, session_id),
top AS (SELECT * FROM st ORDER BY duration_s DESC NULLS LAST, user_id ASC NULLS FIRST, session_id ASC LIMIT 10)
SELECT t.user_id, t.session_id, to_timestamp(t.a / 1000000.0) AS session_start,
       to_timestamp(t.e / 1000000.0) AS session_end, t.duration_s,
       CAST(round(t.duration_s / 3600.0) AS DOUBLE) AS length_hours,
       coalesce((SELECT list(p.props ORDER BY p.us, p.event_id) FROM sp p
                 WHERE p.user_id IS NOT DISTINCT FROM t.user_id AND p.session_id = t.session_id
                   AND p.props IS NOT NULL), CAST([] AS VARCHAR[])) AS items
FROM top t ORDER BY t.duration_s DESC NULLS LAST, t.user_id ASC NULLS FIRST, t.session_id ASC
"""
