manifest AS (SELECT DISTINCT request_key AS issn FROM work_pages WHERE status = 200),
counts AS (
  SELECT (SELECT count(*) FROM valid v WHERE v.issn NOT IN (SELECT issn FROM manifest)) AS failed,
         (SELECT count(*) FROM comp_articles) AS articles
)
SELECT articles + failed AS total, failed,
       CASE WHEN articles + failed = 0 THEN 0.0
            ELSE ((failed * 20000 + articles + failed) // (2 * (articles + failed))) / 100.0
       END AS error_percent
FROM counts
