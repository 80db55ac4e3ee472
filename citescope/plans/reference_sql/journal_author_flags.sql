SELECT author_id, coalesce(bool_or(issn = (SELECT issn FROM base)), false) AS base_author,
       count(*) AS rows, count(*) FILTER (WHERE issn = (SELECT issn FROM base)) AS base_rows
FROM final_rows GROUP BY author_id
