"""SQL (DuckDB dialect) stating what the listening-log queries return.

Each constant is a complete query over a view named ``plays``.  They are
written the straightforward single-machine way, with whole-user windows, and
serve as independent statements of the results to compare against.
"""

# Epoch seconds per play, plays grouped into sessions under the rounded
# 20-minute rule (a gap of 1,230 s or more opens a session), null-time plays
# numbered first.
_SESSION_CTE = """
b AS (SELECT *, epoch_us("timestamp") AS us,
             CAST(floor(epoch_us("timestamp") / 1000000.0) AS BIGINT) AS s FROM plays),
d AS (SELECT DISTINCT userid, s FROM b WHERE s IS NOT NULL),
g AS (SELECT userid, s, s - lag(s) OVER (PARTITION BY userid ORDER BY s) AS gap FROM d),
o AS (SELECT userid, s,
             sum(CASE WHEN gap IS NULL OR gap >= {threshold} THEN 1 ELSE 0 END)
               OVER (PARTITION BY userid ORDER BY s ROWS UNBOUNDED PRECEDING) AS k FROM g),
z AS (SELECT userid, count(*) AS nn FROM b WHERE s IS NULL GROUP BY userid),
sp AS (SELECT b.*, CAST(coalesce(z.nn, 0) + coalesce(o.k, 0) AS BIGINT) AS session_id
       FROM b LEFT JOIN o ON b.userid = o.userid AND b.s = o.s
              LEFT JOIN z ON b.userid = z.userid),
st AS (SELECT userid, session_id, min("timestamp") AS session_start, max("timestamp") AS session_end,
              CAST(max(s) - min(s) AS BIGINT) AS duration_s, count(*) AS n_plays, min(s) AS start_s
       FROM sp GROUP BY userid, session_id)
"""

SESSIONS_20_CTE = _SESSION_CTE.format(threshold=1230)

SESSIONIZE_SQL = f"""
WITH {SESSIONS_20_CTE}
SELECT userid, "timestamp", artistid, artistname, trackid, trackname, session_id FROM sp
"""

SESSIONIZE_EXACT_SQL = f"""
WITH {_SESSION_CTE.format(threshold=1201)}
SELECT userid, "timestamp", artistid, artistname, trackid, trackname, session_id FROM sp
"""

LONGEST_SESSIONS_SQL = f"""
WITH {SESSIONS_20_CTE}
SELECT userid, session_id, session_start, session_end, duration_s,
       CAST(round(duration_s / 3600.0) AS DOUBLE) AS length_hours
FROM st ORDER BY duration_s DESC NULLS LAST, userid ASC, session_id ASC LIMIT 10
"""

LONGEST_SESSIONS_WITH_ITEMS_SQL = f"""
WITH {SESSIONS_20_CTE},
top AS (SELECT * FROM st ORDER BY duration_s DESC NULLS LAST, userid ASC, session_id ASC LIMIT 10)
SELECT t.userid, t.session_id, t.session_start, t.session_end, t.duration_s,
       CAST(round(t.duration_s / 3600.0) AS DOUBLE) AS length_hours,
       coalesce((SELECT list(p.trackname ORDER BY p.s, p.trackname) FROM sp p
                 WHERE p.userid = t.userid AND p.session_id = t.session_id
                   AND p.trackname IS NOT NULL), CAST([] AS VARCHAR[])) AS tracklist
FROM top t ORDER BY t.duration_s DESC NULLS LAST, t.userid ASC, t.session_id ASC
"""

SESSION_TRACKLISTS_SQL = f"""
WITH {SESSIONS_20_CTE}
SELECT userid, session_id, min("timestamp") AS session_start, max("timestamp") AS session_end,
       CAST(max(s) - min(s) AS BIGINT) AS duration_s, count(*) AS n_plays,
       coalesce(list(trackname ORDER BY s, trackname) FILTER (WHERE trackname IS NOT NULL),
                CAST([] AS VARCHAR[])) AS tracklist
FROM sp GROUP BY userid, session_id
"""

PLAY_GAPS_SQL = """
WITH b AS (SELECT userid, "timestamp", epoch_us("timestamp") AS m FROM plays),
r AS (SELECT userid, "timestamp", m,
             lag(m) OVER (PARTITION BY userid ORDER BY m ASC NULLS FIRST) AS pm FROM b)
SELECT userid, "timestamp",
       CASE WHEN m IS NULL OR pm IS NULL THEN NULL ELSE to_timestamp(pm / 1000000.0) END AS previous_ts,
       CASE WHEN m IS NULL OR pm IS NULL THEN NULL
            ELSE CAST(floor(m / 1000000.0) - floor(pm / 1000000.0) AS BIGINT) END AS gap_s
FROM r
"""

SESSION_COUNT_BY_CUTOFF_SQL = """
WITH b AS (SELECT userid, CAST(floor(epoch_us("timestamp") / 1000000.0) AS BIGINT) AS s FROM plays),
c AS (SELECT * FROM (VALUES (5), (10), (20), (30), (60), (120), (720)) AS t(cutoff_minutes)),
d AS (SELECT userid, s, count(*) AS n FROM b WHERE s IS NOT NULL GROUP BY userid, s),
g AS (SELECT c.cutoff_minutes, d.userid, d.s, d.n,
             d.s - lag(d.s) OVER (PARTITION BY c.cutoff_minutes, d.userid ORDER BY d.s) AS gap
      FROM d CROSS JOIN c),
o AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap >= cutoff_minutes * 60 + 30 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY cutoff_minutes, userid ORDER BY s ROWS UNBOUNDED PRECEDING) AS k
      FROM g),
ts AS (SELECT cutoff_minutes, userid, k, sum(n) AS rows_, max(s) - min(s) AS dur
       FROM o GROUP BY cutoff_minutes, userid, k),
ns AS (SELECT c.cutoff_minutes, count(*) AS rows_, CAST(NULL AS BIGINT) AS dur
       FROM b CROSS JOIN c WHERE b.s IS NULL GROUP BY c.cutoff_minutes, b.userid),
a AS (SELECT cutoff_minutes, rows_, dur FROM ts UNION ALL SELECT cutoff_minutes, rows_, dur FROM ns)
SELECT CAST(cutoff_minutes AS INTEGER) AS cutoff_minutes, count(*) AS sessions,
       count(*) FILTER (WHERE rows_ >= 2) AS multi_play_sessions, CAST(max(dur) AS BIGINT) AS longest_s
FROM a GROUP BY cutoff_minutes
"""

SESSION_STATS_PER_USER_SQL = f"""
WITH {SESSIONS_20_CTE}
SELECT userid, count(*) AS sessions, CAST(sum(n_plays) AS BIGINT) AS plays,
       max(duration_s) AS longest_s, avg(duration_s) AS mean_s,
       CAST(sum(duration_s) AS BIGINT) AS total_listening_s
FROM st GROUP BY userid
"""

TOP_SESSIONS_PER_USER_SQL = f"""
WITH {SESSIONS_20_CTE},
r AS (SELECT userid, CAST(row_number() OVER (PARTITION BY userid
                     ORDER BY duration_s DESC NULLS LAST, session_id ASC) AS INTEGER) AS rank,
             session_id, session_start, session_end, duration_s, n_plays FROM st)
SELECT * FROM r WHERE rank <= 5
"""

LONGEST_SESSION_OWNERS_SQL = f"""
WITH {SESSIONS_20_CTE},
r AS (SELECT *, row_number() OVER (ORDER BY duration_s DESC NULLS LAST, userid ASC, session_id ASC) AS rk
      FROM st)
SELECT userid, count(*) FILTER (WHERE rk <= 10) AS in_top_10, count(*) AS in_top_100,
       max(duration_s) AS longest_s
FROM r WHERE rk <= 100 GROUP BY userid
"""

LISTENING_TIME_PER_DAY_SQL = f"""
WITH {SESSIONS_20_CTE}
SELECT userid, CAST(DATE '1970-01-01' + CAST(floor(start_s / 86400.0) AS INTEGER) AS DATE) AS play_date,
       count(*) AS sessions, CAST(sum(n_plays) AS BIGINT) AS plays,
       CAST(sum(duration_s) AS BIGINT) AS listening_s
FROM st WHERE start_s IS NOT NULL GROUP BY 1, 2
"""

REPEAT_PLAY_SHARE_SQL = f"""
WITH {SESSIONS_20_CTE},
pss AS (SELECT userid, session_id, artistname, trackname, count(*) AS c
        FROM sp GROUP BY userid, session_id, artistname, trackname),
pse AS (SELECT userid, session_id, sum(c) AS r, count(*) AS songs FROM pss GROUP BY userid, session_id)
SELECT userid, CAST(sum(r) AS BIGINT) AS plays, CAST(sum(r - songs) AS BIGINT) AS repeat_plays,
       CAST(sum(r - songs) AS DOUBLE) / CAST(sum(r) AS DOUBLE) AS repeat_share
FROM pse GROUP BY userid
"""

DISTINCT_ITEMS_PER_USER_SQL = """
SELECT userid, count(*) AS distinct_songs
FROM (SELECT DISTINCT userid, artistname, trackname FROM plays)
GROUP BY userid ORDER BY distinct_songs DESC, userid ASC
"""

TOP_ITEMS_SQL = """
SELECT artistname, trackname, count(*) AS plays FROM plays
GROUP BY artistname, trackname
ORDER BY plays DESC, artistname ASC NULLS FIRST, trackname ASC NULLS FIRST LIMIT 100
"""

TOP_ITEMS_PER_USER_SQL = """
WITH c AS (SELECT userid, artistname, trackname, count(*) AS plays FROM plays
           GROUP BY userid, artistname, trackname),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY userid ORDER BY plays DESC,
                     artistname ASC NULLS FIRST, trackname ASC NULLS FIRST) AS INTEGER) AS rank FROM c)
SELECT userid, rank, artistname, trackname, plays FROM r WHERE rank <= 10
"""

TOP_ARTISTS_SQL = """
SELECT artistname, count(*) AS plays, count(DISTINCT userid) AS listeners FROM plays
GROUP BY artistname ORDER BY plays DESC, artistname ASC NULLS FIRST LIMIT 100
"""

SONG_STATS_SQL = """
SELECT artistname, trackname, count(*) AS plays, count(DISTINCT userid) AS listeners,
       min("timestamp") AS first_played, max("timestamp") AS last_played
FROM plays GROUP BY artistname, trackname
"""

TOP_LISTENERS_PER_SONG_SQL = """
WITH t AS (SELECT artistname, trackname, count(*) AS c FROM plays GROUP BY artistname, trackname
           ORDER BY c DESC, artistname ASC NULLS FIRST, trackname ASC NULLS FIRST LIMIT 100),
u AS (SELECT p.artistname, p.trackname, p.userid, count(*) AS plays
      FROM plays p JOIN t ON p.artistname IS NOT DISTINCT FROM t.artistname
                         AND p.trackname IS NOT DISTINCT FROM t.trackname
      GROUP BY p.artistname, p.trackname, p.userid),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY artistname, trackname
                     ORDER BY plays DESC, userid ASC) AS INTEGER) AS rank FROM u)
SELECT artistname, trackname, rank, userid, plays FROM r WHERE rank <= 5
"""

DEDUPE_PLAYS_SQL = """
SELECT DISTINCT userid, "timestamp", artistid, artistname, trackid, trackname FROM plays
"""

USER_ACTIVITY_SPAN_SQL = """
SELECT userid, count(*) AS plays, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_time_plays,
       min("timestamp") AS first_play, max("timestamp") AS last_play,
       count(DISTINCT floor(epoch_us("timestamp") / 86400000000.0)) AS active_days
FROM plays GROUP BY userid
"""

DAILY_ACTIVE_USERS_SQL = """
WITH b AS (SELECT userid, artistname, trackname,
                  CAST(DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000.0) AS INTEGER)
                       AS DATE) AS play_date
           FROM plays WHERE "timestamp" IS NOT NULL),
s AS (SELECT play_date, count(*) AS distinct_songs
      FROM (SELECT DISTINCT play_date, artistname, trackname FROM b) GROUP BY play_date)
SELECT b.play_date, count(DISTINCT b.userid) AS active_users, count(*) AS plays,
       any_value(s.distinct_songs) AS distinct_songs
FROM b JOIN s ON b.play_date = s.play_date GROUP BY b.play_date
"""

HOURLY_PLAY_PROFILE_SQL = """
WITH b AS (SELECT userid, CAST(floor(epoch_us("timestamp") / 1000000.0) AS BIGINT) AS s
           FROM plays WHERE "timestamp" IS NOT NULL),
h AS (SELECT CAST(floor((((s % 86400) + 86400) % 86400) / 3600.0) AS INTEGER) AS hour_of_day, userid FROM b)
SELECT hour_of_day, count(*) AS plays, count(DISTINCT userid) AS listeners,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM h GROUP BY hour_of_day
"""

NEW_SONGS_PER_MONTH_SQL = """
WITH b AS (SELECT userid, artistname, trackname,
                  CAST(floor(epoch_us("timestamp") / 1000000.0) AS BIGINT) AS s
           FROM plays WHERE "timestamp" IS NOT NULL),
pm AS (SELECT userid, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(s / 86400.0) AS INTEGER))
                           AS DATE) AS play_month, count(*) AS plays FROM b GROUP BY 1, 2),
f AS (SELECT userid, artistname, trackname, min(s) AS fs FROM b GROUP BY userid, artistname, trackname),
fm AS (SELECT userid, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(fs / 86400.0) AS INTEGER))
                           AS DATE) AS play_month, count(*) AS new_songs FROM f GROUP BY 1, 2)
SELECT pm.userid, pm.play_month, pm.plays, coalesce(fm.new_songs, 0) AS new_songs
FROM pm LEFT JOIN fm ON pm.userid = fm.userid AND pm.play_month = fm.play_month
"""

MONTHLY_COHORT_RETENTION_SQL = """
WITH um AS (SELECT DISTINCT userid,
                   CAST(date_trunc('month', DATE '1970-01-01'
                        + CAST(floor(epoch_us("timestamp") / 86400000000.0) AS INTEGER)) AS DATE) AS active_month
            FROM plays WHERE "timestamp" IS NOT NULL),
co AS (SELECT userid, min(active_month) AS cohort FROM um GROUP BY userid),
sz AS (SELECT cohort, count(*) AS cohort_size FROM co GROUP BY cohort)
SELECT co.cohort, um.active_month,
       CAST((year(um.active_month) - year(co.cohort)) * 12 + month(um.active_month) - month(co.cohort)
            AS INTEGER) AS months_since,
       sz.cohort_size, count(*) AS active_users
FROM um JOIN co ON um.userid = co.userid JOIN sz ON co.cohort = sz.cohort
GROUP BY co.cohort, um.active_month, sz.cohort_size
"""

# The plain window over a listener's plays in a total order; plays at one time
# share their session, as the sum runs over all of them (RANGE).
SESSIONIZE_WITH_GAPS_SQL = """
WITH b AS (SELECT *, CAST(floor(epoch_us("timestamp") / 1000000.0) AS BIGINT) AS s FROM plays),
g AS (SELECT *, lag("timestamp") OVER w AS previous_ts, round((s - lag(s) OVER w) / 60.0) AS delta_mins
      FROM b WINDOW w AS (PARTITION BY userid ORDER BY "timestamp" NULLS FIRST, artistname NULLS FIRST,
                          trackname NULLS FIRST, artistid NULLS FIRST, trackid NULLS FIRST)),
f AS (SELECT *, CASE WHEN delta_mins <= 20 THEN 0 ELSE 1 END AS session_flag FROM g)
SELECT userid, "timestamp", artistid, artistname, trackid, trackname, previous_ts,
       CAST(delta_mins AS DOUBLE) AS delta_mins, session_flag,
       CAST(sum(session_flag) OVER (PARTITION BY userid ORDER BY "timestamp" NULLS FIRST
                                    RANGE UNBOUNDED PRECEDING) AS BIGINT) AS session_id
FROM f
"""
