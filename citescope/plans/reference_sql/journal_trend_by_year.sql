SELECT journal, year, count(DISTINCT doi) AS works, count(*) AS authorships,
       count(DISTINCT (affiliation, country)) FILTER (
         WHERE affiliation IS NOT NULL AND country IS NOT NULL) AS institutions
FROM (SELECT *, TRY_CAST(regexp_extract(published_date, '^([0-9]{4})', 1) AS INTEGER) AS year
      FROM final_rows)
WHERE journal IS NOT NULL AND year IS NOT NULL
GROUP BY journal, year
