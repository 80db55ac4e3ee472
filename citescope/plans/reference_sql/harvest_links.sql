SELECT mode, source_doi, related_doi FROM base_links
