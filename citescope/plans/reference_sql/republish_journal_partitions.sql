SELECT source_issn, doi, published_date, issn, type FROM comp_articles
UNION ALL
SELECT (SELECT issn FROM base), doi, published_date, issn, type FROM base_articles
