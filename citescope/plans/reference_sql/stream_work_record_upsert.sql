record_rows AS (SELECT DISTINCT * FROM work_records),
usable AS (
  SELECT request_key, fetched_at,
         CAST(json_array_length(json_extract(body, '$.authorships')) AS INTEGER) AS authorships
  FROM record_rows WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY attempt, fetched_at, response_id) = 1
),
latest AS (
  SELECT request_key, status FROM record_rows
  QUALIFY row_number() OVER (PARTITION BY request_key
                             ORDER BY attempt DESC, fetched_at DESC, response_id DESC) = 1
),
tries AS (SELECT request_key, count(DISTINCT attempt) AS attempts FROM record_rows GROUP BY 1)
SELECT t.request_key,
       CAST(CASE WHEN u.request_key IS NOT NULL THEN 200 ELSE l.status END AS INTEGER) AS status,
       t.attempts, u.authorships, u.fetched_at
FROM tries t JOIN latest l USING (request_key) LEFT JOIN usable u USING (request_key)
