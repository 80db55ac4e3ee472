pairs AS (SELECT DISTINCT doi, affiliation, country FROM institution_works)
SELECT a.affiliation AS a_institution, a.country AS a_country,
       b.affiliation AS b_institution, b.country AS b_country, count(DISTINCT a.doi) AS works
FROM pairs a JOIN pairs b ON a.doi = b.doi
WHERE (a.affiliation COLLATE "C", a.country COLLATE "C") < (b.affiliation COLLATE "C", b.country COLLATE "C")
GROUP BY ALL
