SELECT response_id,
       CASE WHEN regexp_matches(citing, '(^| )doi:') THEN regexp_extract(citing, '(^| )doi:([^ ]*)', 2)
            ELSE citing END AS citing_doi,
       CASE WHEN regexp_matches(cited, '(^| )doi:') THEN regexp_extract(cited, '(^| )doi:([^ ]*)', 2)
            ELSE cited END AS cited_doi,
       coalesce(regexp_matches(citing, '(^| )doi:'), false) AS citing_has_doi,
       coalesce(regexp_matches(cited, '(^| )doi:'), false) AS cited_has_doi
FROM (SELECT DISTINCT * FROM link_records WHERE item IS NOT NULL)
