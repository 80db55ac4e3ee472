works AS (
  SELECT doi, min(CAST(regexp_extract(published_date, '^([0-9]{4})', 1) AS INTEGER)) AS year
  FROM base_articles WHERE doi IS NOT NULL AND published_date IS NOT NULL GROUP BY doi
),
dated_links AS (
  SELECT request_key AS source_doi,
         CASE WHEN regexp_matches(citing, '(^| )doi:') THEN regexp_extract(citing, '(^| )doi:([^ ]*)', 2) ELSE citing END AS related_doi,
         min(CAST(regexp_extract(creation, '^([0-9]{4})', 1) AS INTEGER)) AS year
  FROM link_usable WHERE mode = 'citations' AND citing <> '' AND regexp_matches(creation, '^[0-9]{4}') GROUP BY ALL
),
counted AS (
  SELECT y.year, (SELECT count(*) FROM works w WHERE w.year IN (y.year - 1, y.year - 2)) AS works,
         (SELECT count(*) FROM dated_links l JOIN works w ON w.doi = l.source_doi
          WHERE l.year = y.year AND w.year IN (y.year - 1, y.year - 2)) AS citations
  FROM (SELECT unnest([2023, 2024, 2025]) AS year) y
)
SELECT year, works, citations, citations / NULLIF(works, 0) AS impact FROM counted
