SELECT institution, country, CAST(publications AS DOUBLE) AS publications, region,
       oa_percentage, leadership_percentage,
       CAST(journal_publications AS DOUBLE) AS journal_publications,
       0 AS region_cluster, 1 AS region_cluster_k
FROM features
WHERE region IN (SELECT region FROM features GROUP BY region HAVING count(*) < 3)
