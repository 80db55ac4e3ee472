usable AS (
  SELECT request_key, response_id, attempt, fetched_at FROM (SELECT DISTINCT * FROM work_records)
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY attempt, fetched_at, response_id) = 1
)
SELECT k.request_key, u.request_key IS NOT NULL AS usable, u.response_id, u.attempt, u.fetched_at,
       k.tries
FROM (SELECT request_key, count(DISTINCT attempt) AS tries FROM work_records GROUP BY 1) k
LEFT JOIN usable u USING (request_key)
