responses AS (
  SELECT 'link_records' AS source, request_key, mode AS part, response_id, fetched_at, coalesce(status = 200, false) AS ok FROM link_records
  UNION ALL SELECT 'work_pages', request_key, CAST(page AS VARCHAR), response_id, fetched_at, coalesce(status = 200 AND json_valid(body), false) FROM work_pages
  UNION ALL SELECT 'work_records', request_key, NULL, response_id, fetched_at, coalesce(status = 200 AND json_valid(body), false) FROM work_records
  UNION ALL SELECT 'venue_lookups', request_key, NULL, response_id, fetched_at, coalesce(status = 200 AND json_valid(body), false) FROM venue_lookups
  UNION ALL SELECT 'journal_lookups', request_key, NULL, response_id, fetched_at, coalesce(status = 200 AND json_valid(body), false) FROM journal_lookups
),
requests AS (
  SELECT source, request_key, part, min(fetched_at) FILTER (WHERE NOT ok) AS first_failed_at,
         count(DISTINCT response_id) FILTER (WHERE NOT ok) AS failures, min(fetched_at) FILTER (WHERE ok) AS answered_at
  FROM responses GROUP BY source, request_key, part
)
SELECT source, request_key, part, first_failed_at, first_failed_at + INTERVAL 168 HOUR AS due_at, failures, answered_at
FROM requests
WHERE first_failed_at + INTERVAL 168 HOUR <= (SELECT max(fetched_at) FROM responses)
  AND (answered_at IS NULL OR answered_at > first_failed_at + INTERVAL 168 HOUR)
