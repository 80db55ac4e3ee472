SELECT source, count(*) AS dois, count(*) FILTER (WHERE issn IS NULL) AS null_issn
FROM journal_map GROUP BY source
