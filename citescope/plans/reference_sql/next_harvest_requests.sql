related AS (SELECT DISTINCT related_doi AS doi FROM base_links WHERE related_doi IS NOT NULL),
needed AS (
  SELECT 'work_pages' AS source, issn AS request_key, NULL AS mode FROM (SELECT issn FROM base UNION SELECT issn FROM valid)
  UNION
  SELECT 'work_records', doi, NULL FROM (SELECT doi FROM base_articles UNION SELECT doi FROM comp_articles)
  UNION
  SELECT 'work_records', doi, NULL FROM related WHERE doi NOT IN (
    SELECT request_key FROM venues_usable
    WHERE coalesce(json_array_length(json_extract(body, '$.message."container-title"')), 0) > 0)
  UNION
  SELECT 'venue_lookups', doi, NULL FROM related
  UNION
  SELECT 'link_records', doi, unnest(['citations', 'references']) FROM base_articles
  UNION
  SELECT 'journal_lookups', issn, NULL FROM final_rows WHERE issn <> ''
),
asked AS (
  SELECT DISTINCT 'work_pages' AS source, request_key, NULL AS mode FROM work_pages
  UNION ALL SELECT DISTINCT 'work_records', request_key, NULL FROM work_records
  UNION ALL SELECT DISTINCT 'venue_lookups', request_key, NULL FROM venue_lookups
  UNION ALL SELECT DISTINCT 'link_records', request_key, mode FROM link_records
  UNION ALL SELECT DISTINCT 'journal_lookups', request_key, NULL FROM journal_lookups
),
answered AS (
  SELECT 'work_pages' AS source, request_key, NULL AS mode FROM work_pages w
  GROUP BY request_key
  HAVING count(DISTINCT page) = (SELECT count(*) FROM pages_usable p WHERE p.request_key = w.request_key)
  UNION ALL SELECT 'work_records', request_key, NULL FROM records_usable
  UNION ALL SELECT 'venue_lookups', request_key, NULL FROM venues_usable
  UNION ALL SELECT DISTINCT 'link_records', request_key, mode FROM link_records WHERE status = 200
  UNION ALL SELECT 'journal_lookups', issn, NULL FROM titles
)
SELECT n.source, n.request_key, n.mode, a.source IS NOT NULL AS asked
FROM needed n
LEFT JOIN asked a ON a.source = n.source AND a.request_key = n.request_key AND a.mode IS NOT DISTINCT FROM n.mode
WHERE n.request_key IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM answered r WHERE r.source = n.source AND r.request_key = n.request_key AND r.mode IS NOT DISTINCT FROM n.mode)
