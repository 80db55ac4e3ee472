pairs AS (
  SELECT DISTINCT doi, affiliation, country, coalesce((SELECT r.region FROM region_codes r WHERE r.code = country), 'Other') AS region
  FROM institution_works
)
SELECT least(a.region, b.region) AS a_region, greatest(a.region, b.region) AS b_region, count(*) AS weight
FROM pairs a JOIN pairs b ON a.doi = b.doi
WHERE (a.affiliation COLLATE "C", a.country COLLATE "C") < (b.affiliation COLLATE "C", b.country COLLATE "C")
GROUP BY ALL
