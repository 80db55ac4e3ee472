page_ok AS (
  SELECT request_key, page, bool_or(status = 200 AND body IS NOT NULL) AS answered
  FROM work_pages GROUP BY request_key, page
),
page_items AS (
  SELECT p.request_key, sum(coalesce(len(a.arr), 0)) AS items
  FROM pages_usable p LEFT JOIN page_arrays a USING (request_key, page)
  GROUP BY p.request_key
),
status AS (
  SELECT k.request_key AS issn, NOT bool_and(k.answered) AS failed,
         coalesce(any_value(i.items), 0) = 0 AS empty
  FROM page_ok k LEFT JOIN page_items i USING (request_key)
  GROUP BY k.request_key
)
SELECT 'base_dois' AS ledger, NULL AS source, a.doi AS key, count(*) AS occurrence
FROM base_articles a
WHERE NOT EXISTS (SELECT 1 FROM records_usable r WHERE r.request_key = a.doi)
GROUP BY a.doi
UNION ALL
SELECT 'competitor_dois', source_issn, doi, 1 FROM comp_missing
UNION ALL
SELECT 'failed_issns', NULL, issn, 1 FROM status WHERE failed AND issn IN (SELECT issn FROM valid)
UNION ALL
SELECT 'empty_issns', NULL, issn, 1 FROM status WHERE empty AND issn IN (SELECT issn FROM valid)
