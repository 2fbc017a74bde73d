"""SQL (DuckDB dialect) stating the results of the data-quality reports and song graph."""

from playlens.plans.listening_sql import SESSIONS_20_CTE

ARTIST_NAME_VARIANTS_SQL = """
SELECT artistid, count(DISTINCT artistname) AS n_names, list_sort(list(DISTINCT artistname)) AS names,
       count(*) AS plays
FROM plays WHERE artistid IS NOT NULL AND artistname IS NOT NULL
GROUP BY artistid HAVING count(DISTINCT artistname) >= 2
"""

MISSING_IDS_REPORT_SQL = """
SELECT userid, count(*) AS plays,
       count(*) FILTER (WHERE artistid IS NULL) AS no_artistid,
       count(*) FILTER (WHERE trackid IS NULL) AS no_trackid,
       count(*) FILTER (WHERE artistname IS NULL) AS no_artistname,
       count(*) FILTER (WHERE trackname IS NULL) AS no_trackname,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS no_timestamp
FROM plays GROUP BY userid
"""

# 946684800 and 1893456000 are 2000-01-01 and 2030-01-01 in epoch seconds.
PLAY_QUALITY_REPORT_SQL = """
WITH t AS (SELECT count(*) AS n FROM plays),
r AS (SELECT count(*) FILTER (WHERE "timestamp" IS NULL) AS null_ts,
             count(*) FILTER (WHERE epoch_us("timestamp") < 946684800000000) AS early,
             count(*) FILTER (WHERE epoch_us("timestamp") >= 1893456000000000) AS late,
             count(*) FILTER (WHERE artistname IS NULL OR trackname IS NULL) AS null_song
      FROM plays),
rep AS (SELECT CAST(sum(c - 1) AS BIGINT) AS x
        FROM (SELECT count(*) AS c FROM plays
              GROUP BY userid, "timestamp", artistid, artistname, trackid, trackname)),
tie AS (SELECT CAST(coalesce(sum(c) FILTER (WHERE c > 1 AND ts IS NOT NULL), 0) AS BIGINT) AS x
        FROM (SELECT "timestamp" AS ts, count(*) AS c FROM plays GROUP BY userid, "timestamp"))
SELECT 'null_timestamp' AS check_name, r.null_ts AS failing, t.n AS total FROM r, t
UNION ALL SELECT 'before_2000', r.early, t.n FROM r, t
UNION ALL SELECT 'after_2030', r.late, t.n FROM r, t
UNION ALL SELECT 'null_song', r.null_song, t.n FROM r, t
UNION ALL SELECT 'repeated_row', rep.x, t.n FROM rep, t
UNION ALL SELECT 'tied_time', tie.x, t.n FROM tie, t
"""

TRACK_TRANSITIONS_SQL = f"""
WITH {SESSIONS_20_CTE},
t AS (SELECT lag(artistname) OVER w AS fa, lag(trackname) OVER w AS ft, artistname AS ta, trackname AS tt,
             row_number() OVER w AS rn
      FROM sp WHERE s IS NOT NULL
      WINDOW w AS (PARTITION BY userid, session_id
                   ORDER BY us, artistname ASC NULLS FIRST, trackname ASC NULLS FIRST))
SELECT fa AS from_artist, ft AS from_track, ta AS to_artist, tt AS to_track, count(*) AS transitions
FROM t WHERE rn > 1 GROUP BY fa, ft, ta, tt
"""

CO_PLAYED_SONGS_SQL = f"""
WITH {SESSIONS_20_CTE},
ss AS (SELECT DISTINCT userid, session_id, artistname, trackname FROM sp),
pr AS (SELECT a.artistname AS a_artist, a.trackname AS a_track, b.artistname AS b_artist,
              b.trackname AS b_track, count(*) AS sessions
       FROM ss a JOIN ss b ON a.userid = b.userid AND a.session_id = b.session_id
        AND ((a.artistname IS NULL AND b.artistname IS NOT NULL) OR a.artistname < b.artistname
             OR (a.artistname IS NOT DISTINCT FROM b.artistname
                 AND ((a.trackname IS NULL AND b.trackname IS NOT NULL) OR a.trackname < b.trackname)))
       GROUP BY 1, 2, 3, 4)
SELECT * FROM pr
ORDER BY sessions DESC, a_artist ASC NULLS FIRST, a_track ASC NULLS FIRST,
         b_artist ASC NULLS FIRST, b_track ASC NULLS FIRST
LIMIT 100
"""
