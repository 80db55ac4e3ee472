SELECT * FROM base_authors
