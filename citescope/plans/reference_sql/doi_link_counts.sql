SELECT related_doi,
       count(*) FILTER (WHERE mode = 'citations') AS cites,
       count(*) FILTER (WHERE mode = 'references') AS referenced
FROM base_links GROUP BY related_doi
