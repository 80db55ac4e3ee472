works AS (
  SELECT year, affiliation, country, count(DISTINCT doi) AS works
  FROM institution_works GROUP BY ALL
)
SELECT year, rank, institution, country, works FROM (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY works DESC,
                                       affiliation COLLATE "C", country COLLATE "C") AS INTEGER) AS rank,
         affiliation AS institution, country, works
  FROM works)
WHERE rank <= 10
