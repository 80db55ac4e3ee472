counts AS (
  SELECT (SELECT count(*) FROM base_articles) AS total,
         (SELECT count(*) FROM base_articles a
          WHERE NOT EXISTS (SELECT 1 FROM records_usable r WHERE r.request_key = a.doi)) AS failed
)
SELECT total, failed,
       CASE WHEN total = 0 THEN 0.0
            ELSE ((failed * 20000 + total) // (2 * total)) / 100.0 END AS error_percent
FROM counts
