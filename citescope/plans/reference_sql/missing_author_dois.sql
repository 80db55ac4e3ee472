SELECT DISTINCT a.source_issn, a.doi FROM comp_articles a
WHERE a.doi IS NOT NULL
  AND a.source_issn IN (SELECT source_issn FROM comp_authors)
  AND NOT EXISTS (SELECT 1 FROM comp_authors c
                  WHERE c.source_issn = a.source_issn AND c.doi = a.doi)
