journals_usable AS (
  SELECT request_key, body FROM (SELECT DISTINCT * FROM journal_lookups)
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY attempt, fetched_at, response_id) = 1
)
SELECT k.request_key AS issn,
       NULLIF(json_extract_string(u.body, '$.message.title'), '') AS title,
       u.request_key IS NOT NULL AS found
FROM (SELECT DISTINCT request_key FROM journal_lookups) k
LEFT JOIN journals_usable u USING (request_key)
