SELECT 'source' AS level, source_issn, count(*) FILTER (WHERE journal IS NULL) AS null_journal,
       count(*) AS rows
FROM final_rows GROUP BY source_issn
UNION ALL
SELECT 'all', NULL, count(*) FILTER (WHERE journal IS NULL), count(*) FROM final_rows
