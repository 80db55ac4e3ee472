SELECT CASE grouping(journal, year) WHEN 0 THEN 'journal,year' WHEN 1 THEN 'journal'
                                   WHEN 2 THEN 'year' ELSE '' END AS level,
       journal, year, count(DISTINCT doi) AS works,
       count(DISTINCT (affiliation, country)) FILTER (
         WHERE affiliation IS NOT NULL AND country IS NOT NULL) AS institutions
FROM (SELECT *, TRY_CAST(regexp_extract(published_date, '^([0-9]{4})', 1) AS INTEGER) AS year
      FROM final_rows)
GROUP BY CUBE (journal, year)
