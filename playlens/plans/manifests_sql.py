"""SQL (DuckDB dialect) stating the results of the manifest parsers.

Lines are the content split at line feeds, one final line feed dropped, one
trailing carriage return dropped per line, numbered from 1.
"""

_LINES_CTE = """
m AS (SELECT path,
             CASE WHEN content = '' THEN CAST([] AS VARCHAR[])
                  ELSE string_split(regexp_replace(content, '\\n$', ''), chr(10)) END AS ls
      FROM manifests),
l AS (SELECT path, CAST(i AS BIGINT) AS line_no, regexp_replace(ls[i], '\\r$', '') AS line, len(ls) AS n
      FROM m, range(1, len(m.ls) + 1) AS t(i))
"""

MANIFEST_LINES_CTE = _LINES_CTE

MANIFEST_RECORDS_SQL = f"""
WITH {_LINES_CTE}
SELECT path, line_no, split_part(line, chr(9), 1) AS record_id, split_part(line, chr(9), 2) AS url,
       split_part(line, chr(9), 3) AS description
FROM l WHERE line_no > 1 AND line <> ''
"""

MANIFEST_URLS_SQL = f"""
WITH {_LINES_CTE}
SELECT path, line_no, coalesce(regexp_extract_all(line, '[^ \\t]+')[2], '') AS url
FROM l WHERE line_no % 2 = 0 AND line_no <= 100
"""

MANIFEST_URLS_POSITIONAL_SQL = """
WITH m AS (SELECT path,
                  CASE WHEN content = '' THEN CAST([] AS VARCHAR[])
                       ELSE string_split(regexp_replace(content, '\\n$', ''), chr(10)) END AS ls
           FROM manifests)
SELECT path, CAST(p AS BIGINT) AS line_position,
       split_part(regexp_replace(ls[least(p, len(ls))], '\\r$', ''), chr(9), 2) AS url
FROM m, range(2, 101, 2) AS t(p)
WHERE len(ls) > 0
"""
