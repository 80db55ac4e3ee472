first_page AS (
  SELECT request_key,
         CAST(json_extract_string(body, '$.message."total-results"') AS BIGINT) AS announced
  FROM pages_usable
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY page) = 1
),
page_counts AS (
  SELECT p.request_key, count(*) FILTER (WHERE coalesce(len(a.arr), 0) > 0) AS nonempty_pages
  FROM pages_usable p LEFT JOIN page_arrays a USING (request_key, page)
  GROUP BY p.request_key
),
items_all AS (SELECT request_key, json_extract_string(it, '$.DOI') AS doi FROM items),
record_sizes AS (
  SELECT request_key AS doi,
         CASE WHEN json_type(json_extract(body, '$.authorships')) = 'ARRAY'
              THEN json_array_length(json_extract(body, '$.authorships')) ELSE 0 END AS n
  FROM records_usable
),
item_counts AS (
  SELECT i.request_key, count(*) AS articles, coalesce(sum(r.n), 0) AS author_rows,
         count(DISTINCT i.doi) FILTER (WHERE r.n > 0) AS dois_with_authors
  FROM items_all i LEFT JOIN record_sizes r ON r.doi = i.doi
  GROUP BY i.request_key
),
SELECT f.request_key AS issn, f.announced, c.nonempty_pages,
       coalesce(ic.articles, 0) AS articles, CAST(coalesce(ic.author_rows, 0) AS BIGINT) AS author_rows,
       coalesce(ic.dois_with_authors, 0) AS dois_with_authors
FROM first_page f JOIN page_counts c USING (request_key)
LEFT JOIN item_counts ic USING (request_key)
