SELECT doi, published_date, issn, oa_status, type, author_name, author_position, orcid,
       affiliation, country, author_id, source_issn, region, cites, referenced, journal_author,
       journal
FROM final_rows
