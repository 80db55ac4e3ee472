SELECT doi, published_date, issn, type FROM base_articles
