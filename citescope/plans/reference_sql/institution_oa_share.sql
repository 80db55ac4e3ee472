SELECT affiliation AS institution, country,
       count(DISTINCT doi) FILTER (WHERE coalesce(oa_status NOT IN ('hybrid', 'closed'), true)) AS oa_works,
       CASE WHEN count(DISTINCT doi) = 0 THEN NULL
            ELSE round_even(CAST(count(DISTINCT doi) FILTER (
                   WHERE coalesce(oa_status NOT IN ('hybrid', 'closed'), true)) AS DOUBLE)
                 / count(DISTINCT doi) * 1000, 0) / 1000 END AS oa_percentage
FROM final_rows WHERE affiliation IS NOT NULL AND country IS NOT NULL
GROUP BY affiliation, country
