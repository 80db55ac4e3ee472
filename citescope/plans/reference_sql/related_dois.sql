SELECT related_doi AS doi, bool_or(mode = 'citations') AS in_citations,
       bool_or(mode = 'references') AS in_references
FROM base_links WHERE related_doi IS NOT NULL GROUP BY related_doi
