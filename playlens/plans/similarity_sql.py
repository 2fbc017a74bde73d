"""SQL (DuckDB dialect) for listeners with similar song sets, comparing every pair."""

SIMILAR_LISTENERS_THRESHOLD_SQL = """
WITH p AS (SELECT userid, artistname, trackname FROM plays
           UNION ALL SELECT userid, artistname, trackname FROM imported_plays),
h AS (SELECT userid, dense_rank() OVER (ORDER BY artistname, trackname) AS song
      FROM (SELECT DISTINCT * FROM p)),
n AS (SELECT userid, count(*) AS size FROM h GROUP BY userid),
s AS (SELECT a.userid AS a, b.userid AS b, count(*) AS shared
      FROM h a JOIN h b ON a.song = b.song AND a.userid < b.userid GROUP BY ALL)
SELECT s.a AS userid_a, s.b AS userid_b, s.shared,
       s.shared / CAST(na.size + nb.size - s.shared AS DOUBLE) AS jaccard
FROM s JOIN n na ON s.a = na.userid JOIN n nb ON s.b = nb.userid
WHERE 2 * s.shared >= na.size + nb.size - s.shared
"""

SIMILAR_LISTENERS_SQL = """
WITH h AS (SELECT userid, dense_rank() OVER (ORDER BY artistname, trackname) AS song
           FROM (SELECT DISTINCT userid, artistname, trackname FROM plays)),
n AS (SELECT userid, count(*) AS size FROM h GROUP BY userid),
s AS (SELECT a.userid AS a, b.userid AS b, count(*) AS shared
      FROM h a JOIN h b ON a.song = b.song AND a.userid <> b.userid GROUP BY ALL),
j AS (SELECT s.a, s.b, s.shared, s.shared / CAST(na.size + nb.size - s.shared AS DOUBLE) AS jaccard
      FROM s JOIN n na ON s.a = na.userid JOIN n nb ON s.b = nb.userid)
SELECT a AS userid, CAST(row_number() OVER (PARTITION BY a ORDER BY jaccard DESC, shared DESC, b) AS INTEGER) AS rank,
       b AS other_userid, shared, jaccard
FROM j QUALIFY rank <= 10
"""
