bounds AS (
  SELECT region, count(*) AS n,
         min(publications) AS p_lo, max(publications) AS p_hi,
         min(oa_percentage) AS o_lo, max(oa_percentage) AS o_hi,
         min(leadership_percentage) AS l_lo, max(leadership_percentage) AS l_hi,
         min(journal_publications) AS j_lo, max(journal_publications) AS j_hi
  FROM features GROUP BY region
)
SELECT f.institution, f.country, f.region,
       CASE WHEN p_hi = p_lo THEN 0.0 ELSE (f.publications - p_lo) / CAST(p_hi - p_lo AS DOUBLE) END
         AS publications,
       CASE WHEN o_hi = o_lo THEN 0.0 ELSE (f.oa_percentage - o_lo) / (o_hi - o_lo) END
         AS oa_percentage,
       CASE WHEN l_hi = l_lo THEN 0.0 ELSE (f.leadership_percentage - l_lo) / (l_hi - l_lo) END
         AS leadership_percentage,
       CASE WHEN j_hi = j_lo THEN 0.0
            ELSE (f.journal_publications - j_lo) / CAST(j_hi - j_lo AS DOUBLE) END
         AS journal_publications
FROM features f JOIN bounds b USING (region)
WHERE b.n >= 3
