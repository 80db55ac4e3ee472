SELECT source_issn, doi, published_date, issn, type FROM comp_articles
