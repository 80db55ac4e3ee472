SELECT DISTINCT request_key AS issn, 2021 AS from_year, 2025 AS until_year,
       '2026-02-02' AS retrieved_on, request_key = (SELECT issn FROM base) AS is_base
FROM work_pages WHERE status = 200
