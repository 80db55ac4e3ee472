missing AS (
  SELECT DISTINCT a.source_issn, a.doi FROM comp_articles a
  WHERE a.doi IS NOT NULL
    AND a.source_issn IN (SELECT source_issn FROM comp_authors)
    AND NOT EXISTS (SELECT 1 FROM comp_authors c
                    WHERE c.source_issn = a.source_issn AND c.doi = a.doi)
),
counts AS (
  SELECT v.issn,
         (SELECT count(*) FROM comp_articles a WHERE a.source_issn = v.issn) AS total,
         (SELECT count(*) FROM missing m WHERE m.source_issn = v.issn) AS failed
  FROM valid v
)
SELECT issn, total, failed,
       CASE WHEN total = 0 THEN 100.0
            ELSE ((failed * 20000 + total) // (2 * total)) / 100.0 END AS error_percent
FROM counts
