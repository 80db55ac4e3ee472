SELECT affiliation AS institution, country, count(DISTINCT doi) AS publications
FROM final_rows WHERE affiliation IS NOT NULL AND country IS NOT NULL
GROUP BY affiliation, country
