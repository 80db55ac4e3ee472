SELECT a.doi FROM base_articles a
WHERE NOT EXISTS (SELECT 1 FROM records_usable r WHERE r.request_key = a.doi)
