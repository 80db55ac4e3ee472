SELECT affiliation AS institution, country,
       count(DISTINCT doi) FILTER (WHERE issn = (SELECT issn FROM base)) AS journal_publications
FROM final_rows WHERE affiliation IS NOT NULL AND country IS NOT NULL
GROUP BY affiliation, country
