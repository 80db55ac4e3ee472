oriented AS (
  SELECT DISTINCT
         CASE WHEN mode = 'citations' THEN related_doi ELSE source_doi END AS citing_doi,
         CASE WHEN mode = 'citations' THEN source_doi ELSE related_doi END AS cited_doi
  FROM base_links
),
doi_issn AS (
  SELECT doi, (SELECT issn FROM base) AS issn FROM (SELECT DISTINCT doi FROM base_articles)
  UNION ALL
  SELECT doi, issn FROM journal_map
  WHERE doi NOT IN (SELECT doi FROM base_articles WHERE doi IS NOT NULL)
)
SELECT s.issn AS citing_issn, t.issn AS cited_issn, count(*) AS pairs
FROM oriented o JOIN doi_issn s ON s.doi = o.citing_doi JOIN doi_issn t ON t.doi = o.cited_doi
WHERE s.issn IS NOT NULL AND t.issn IS NOT NULL
GROUP BY ALL
