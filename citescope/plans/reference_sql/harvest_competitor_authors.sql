SELECT * FROM comp_authors
