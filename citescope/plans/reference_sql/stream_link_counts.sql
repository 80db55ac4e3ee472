SELECT request_key, mode,
       count(*) FILTER (WHERE coalesce(v, '') <> '') AS links,
       count(*) FILTER (WHERE coalesce(v, '') <> '' AND regexp_matches(v, '(^| )doi:')) AS doi_links
FROM (SELECT request_key, mode, CASE WHEN mode = 'citations' THEN citing ELSE cited END AS v
      FROM link_usable)
GROUP BY ALL
