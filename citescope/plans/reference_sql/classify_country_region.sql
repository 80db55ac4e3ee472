SELECT country,
       coalesce((SELECT r.region FROM region_codes r WHERE r.code = c.country), 'Other') AS region,
       count(*) AS authorships
FROM author_cols c GROUP BY country
