SELECT affiliation AS institution, country,
       count(*) FILTER (WHERE author_position IN ('first', 'last')) AS lead_rows,
       count(*) AS rows,
       round_even(CAST(count(*) FILTER (WHERE author_position IN ('first', 'last')) AS DOUBLE)
                  / count(*) * 1000, 0) / 1000 AS leadership_percentage
FROM final_rows WHERE affiliation IS NOT NULL AND country IS NOT NULL
GROUP BY affiliation, country
