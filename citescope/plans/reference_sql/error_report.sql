rates AS (
  SELECT v.issn, v.first_position,
         (SELECT count(*) FROM comp_articles a WHERE a.source_issn = v.issn) AS total,
         (SELECT count(*) FROM comp_missing m WHERE m.source_issn = v.issn) AS failed
  FROM valid v
),
summary AS (
  SELECT 1 AS ord, 'base issn' AS object, (SELECT issn FROM base) AS issn,
         (SELECT count(*) FROM base_articles) AS total,
         (SELECT count(*) FROM base_articles a
          WHERE NOT EXISTS (SELECT 1 FROM records_usable r WHERE r.request_key = a.doi)) AS failed,
         0.0 AS if_zero
  UNION ALL
  SELECT 2, 'competitor articles', 'all below',
         (SELECT count(*) FROM comp_articles)
           + (SELECT count(*) FROM valid v WHERE v.issn NOT IN
                (SELECT request_key FROM work_pages WHERE status = 200)),
         (SELECT count(*) FROM valid v WHERE v.issn NOT IN
                (SELECT request_key FROM work_pages WHERE status = 200)),
         0.0
  UNION ALL
  SELECT 3, 'competitor average', 'all below', (SELECT coalesce(sum(total), 0) FROM rates),
         (SELECT coalesce(sum(failed), 0) FROM rates), 0.0
  UNION ALL
  SELECT 3 + row_number() OVER (ORDER BY r.first_position, r.issn), coalesce(n.name, 'Unknown'),
         r.issn, r.total, r.failed, 100.0
  FROM rates r LEFT JOIN report_names n USING (issn)
)
SELECT CAST(ord AS INTEGER) AS "order", object, issn, CAST(total AS BIGINT) AS total,
       CAST(failed AS BIGINT) AS failed,
       CASE WHEN total = 0 THEN if_zero
            ELSE ((failed * 20000 + total) // (2 * total)) / 100.0 END AS error_percent
FROM summary
