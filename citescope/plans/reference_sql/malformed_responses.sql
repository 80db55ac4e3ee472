SELECT 'work_pages' AS "table", request_key,
       count(*) FILTER (WHERE body IS NULL OR NOT json_valid(body)) AS malformed
FROM (SELECT DISTINCT * FROM work_pages WHERE status = 200) GROUP BY request_key
HAVING malformed > 0
UNION ALL
SELECT 'work_records', request_key, count(*) FILTER (WHERE body IS NULL OR NOT json_valid(body))
FROM (SELECT DISTINCT * FROM work_records WHERE status = 200) GROUP BY request_key
HAVING count(*) FILTER (WHERE body IS NULL OR NOT json_valid(body)) > 0
UNION ALL
SELECT 'venue_lookups', request_key, count(*) FILTER (WHERE body IS NULL OR NOT json_valid(body))
FROM (SELECT DISTINCT * FROM venue_lookups WHERE status = 200) GROUP BY request_key
HAVING count(*) FILTER (WHERE body IS NULL OR NOT json_valid(body)) > 0
UNION ALL
SELECT 'journal_lookups', request_key, count(*) FILTER (WHERE body IS NULL OR NOT json_valid(body))
FROM (SELECT DISTINCT * FROM journal_lookups WHERE status = 200) GROUP BY request_key
HAVING count(*) FILTER (WHERE body IS NULL OR NOT json_valid(body)) > 0
