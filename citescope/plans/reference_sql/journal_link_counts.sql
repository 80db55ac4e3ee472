SELECT l.mode, m.journal, m.issn, count(*) AS links
FROM base_links l JOIN journal_map m ON l.related_doi = m.doi
WHERE m.journal IS NOT NULL AND m.issn IS NOT NULL
GROUP BY ALL
