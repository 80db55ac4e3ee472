-- Shared common table expressions: usable responses of the landed tables,
-- work items of usable pages, the base journal and the base articles.
-- The harvest date is 2026-02-02, so the window is 2021 to 2025.
pages_usable AS (
  SELECT request_key, page, body FROM (SELECT DISTINCT * FROM work_pages)
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY request_key, page
                             ORDER BY attempt, fetched_at, response_id) = 1
),
page_arrays AS (
  SELECT request_key, page, CAST(json_extract(body, '$.message.items') AS JSON[]) AS arr
  FROM pages_usable
  WHERE json_type(json_extract(body, '$.message.items')) = 'ARRAY'
),
items AS (
  SELECT request_key, page, unnest(generate_series(0, len(arr) - 1)) AS item, unnest(arr) AS it
  FROM page_arrays WHERE len(arr) > 0
),
dated AS (
  SELECT request_key, page, item, it,
         json_extract_string(it, '$.DOI') AS doi,
         json_extract_string(it, '$.type') AS type,
         CASE WHEN json_extract(it, '$."published-print"') IS NOT NULL
              THEN json_extract(it, '$."published-print"."date-parts"[0]')
              ELSE json_extract(it, '$."published-online"."date-parts"[0]') END AS parts
  FROM items
),
item_dates AS (
  SELECT *, NULLIF(CAST(json_extract_string(parts, '$[0]') AS INTEGER), 0) AS y,
         CAST(json_extract_string(parts, '$[1]') AS INTEGER) AS m,
         CAST(json_extract_string(parts, '$[2]') AS INTEGER) AS d,
         CASE WHEN json_type(json_extract(it, '$.ISSN')) = 'ARRAY'
              THEN array_to_string(CAST(json_extract(it, '$.ISSN') AS VARCHAR[]), ', ')
              ELSE '' END AS issn
  FROM dated
),
link_keys AS (SELECT DISTINCT request_key AS doi FROM link_records),
base AS (
  SELECT request_key AS issn FROM (
    SELECT i.request_key, count(DISTINCT i.doi) AS n
    FROM item_dates i JOIN link_keys k ON i.doi = k.doi GROUP BY i.request_key)
  ORDER BY n DESC, issn LIMIT 1
),
base_articles AS (
  SELECT doi,
         CASE WHEN y IS NULL THEN NULL
              ELSE concat_ws('-', CAST(y AS VARCHAR), printf('%02d', m), printf('%02d', d)) END
           AS published_date,
         issn, type
  FROM item_dates
  WHERE request_key = (SELECT issn FROM base) AND (y IS NULL OR y BETWEEN 2021 AND 2025)
),
link_rows AS (SELECT DISTINCT * FROM link_records WHERE status = 200),
link_best AS (
  SELECT request_key, mode, min((attempt, fetched_at)) AS g FROM link_rows GROUP BY ALL
),
link_usable AS (
  SELECT r.* FROM link_rows r JOIN link_best b USING (request_key, mode)
  WHERE (r.attempt, r.fetched_at) = b.g
),
harvested_links AS (
  SELECT mode, request_key AS source_doi,
         CASE WHEN mode = 'citations' THEN citing ELSE cited END AS v
  FROM link_usable
  WHERE request_key IN (SELECT doi FROM base_articles WHERE doi IS NOT NULL)
),
base_links AS (
  SELECT mode, source_doi,
         CASE WHEN regexp_matches(v, '(^| )doi:') THEN regexp_extract(v, '(^| )doi:([^ ]*)', 2)
              ELSE v END AS related_doi
  FROM harvested_links WHERE v IS NOT NULL AND v <> ''
),
records_usable AS (
  SELECT request_key, body FROM (SELECT DISTINCT * FROM work_records)
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY attempt, fetched_at, response_id) = 1
),
venues_usable AS (
  SELECT request_key, body FROM (SELECT DISTINCT * FROM venue_lookups)
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY attempt, fetched_at, response_id) = 1
),
journal_map AS (
  SELECT r.doi,
         CASE WHEN coalesce(json_array_length(json_extract(v.body, '$.message."container-title"')), 0) > 0
                THEN json_extract_string(v.body, '$.message."container-title"[0]')
              WHEN coalesce(length(json_extract_string(w.body, '$.host_venue.display_name')), 0) > 0
                THEN json_extract_string(w.body, '$.host_venue.display_name') END AS journal,
         CASE WHEN coalesce(json_array_length(json_extract(v.body, '$.message."container-title"')), 0) > 0
                THEN json_extract_string(v.body, '$.message.ISSN[0]')
              WHEN coalesce(length(json_extract_string(w.body, '$.host_venue.display_name')), 0) > 0
                THEN NULLIF(json_extract_string(w.body, '$.host_venue.issn_l'), '') END AS issn,
         CASE WHEN coalesce(json_array_length(json_extract(v.body, '$.message."container-title"')), 0) > 0
                THEN 'venue'
              WHEN coalesce(length(json_extract_string(w.body, '$.host_venue.display_name')), 0) > 0
                THEN 'work'
              ELSE 'none' END AS source
  FROM (SELECT DISTINCT related_doi AS doi FROM base_links WHERE related_doi IS NOT NULL) r
  LEFT JOIN venues_usable v ON v.request_key = r.doi
  LEFT JOIN records_usable w ON w.request_key = r.doi
),
record_authorships AS (
  SELECT request_key AS doi,
         CASE WHEN json_type(json_extract(body, '$.open_access')) = 'OBJECT'
                   AND json_exists(body, '$.open_access.oa_status')
              THEN json_extract_string(body, '$.open_access.oa_status')
              ELSE 'unknown' END AS oa_status,
         CAST(json_extract(body, '$.authorships') AS JSON[]) AS arr
  FROM records_usable WHERE json_type(json_extract(body, '$.authorships')) = 'ARRAY'
),
authorships AS (
  SELECT doi, oa_status, unnest(generate_series(0, len(arr) - 1)) AS pos, unnest(arr) AS au
  FROM record_authorships WHERE len(arr) > 0
),
author_cols AS (
  SELECT doi, pos, oa_status,
         json_extract_string(au, '$.author.display_name') AS author_name,
         json_extract_string(au, '$.author_position') AS author_position,
         json_extract_string(au, '$.author.orcid') AS orcid,
         json_extract_string(au, '$.institutions[0].display_name') AS affiliation,
         json_extract_string(au, '$.institutions[0].country_code') AS country,
         json_extract_string(au, '$.author.id') AS author_id
  FROM authorships
),
base_authors AS (
  SELECT a.doi, a.published_date, a.issn, c.oa_status, a.type, c.author_name, c.author_position,
         c.orcid, c.affiliation, c.country, c.author_id
  FROM base_articles a JOIN author_cols c ON a.doi = c.doi
),
ranking AS (
  SELECT journal, issn, "references", citations, "references" + citations AS total_score,
         CAST(row_number() OVER (ORDER BY "references" + citations DESC,
                                          journal COLLATE "C", issn COLLATE "C") AS INTEGER) AS rank
  FROM (SELECT m.journal, m.issn,
               count(*) FILTER (WHERE l.mode = 'references') AS "references",
               count(*) FILTER (WHERE l.mode = 'citations') AS citations
        FROM base_links l JOIN journal_map m ON l.related_doi = m.doi
        WHERE m.journal IS NOT NULL AND m.issn IS NOT NULL
        GROUP BY ALL)
),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY rank) AS INTEGER) AS position,
         journal, issn, "references", citations, total_score
  FROM ranking WHERE NOT contains(issn, (SELECT issn FROM base))
  ORDER BY rank LIMIT 10
),
valid AS (
  SELECT s AS issn, CAST(min(position) AS INTEGER) AS first_position
  FROM (SELECT regexp_replace(issn, '^\s+|\s+$', '', 'g') AS s, position FROM top)
  WHERE s IS NOT NULL AND s <> '' AND lower(s) <> 'unknown issn'
  GROUP BY s
),
comp_articles AS (
  SELECT v.issn AS source_issn, i.doi,
         CASE WHEN i.y IS NULL THEN NULL
              ELSE concat_ws('-', CAST(i.y AS VARCHAR), CAST(i.m AS VARCHAR), CAST(i.d AS VARCHAR))
         END AS published_date,
         i.issn, i.type
  FROM item_dates i JOIN valid v ON i.request_key = v.issn
  WHERE i.y IS NULL OR i.y BETWEEN 2021 AND 2025
),
comp_authors AS (
  SELECT a.source_issn, a.doi, a.published_date, a.issn, c.oa_status, a.type, c.author_name,
         c.author_position, c.orcid, c.affiliation, c.country, c.author_id
  FROM comp_articles a JOIN author_cols c ON a.doi = c.doi
),
titles AS (
  SELECT request_key AS issn, NULLIF(json_extract_string(body, '$.message.title'), '') AS title
  FROM (SELECT DISTINCT * FROM journal_lookups)
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY attempt, fetched_at, response_id) = 1
),
link_counts AS (
  SELECT related_doi, count(*) FILTER (WHERE mode = 'citations') AS cites,
         count(*) FILTER (WHERE mode = 'references') AS referenced
  FROM base_links GROUP BY related_doi
),
-- World regions of country codes; every other value, null included, is 'Other'.
region_codes AS (
  SELECT unnest(['CN']) AS code, 'China (CN)' AS region
  UNION ALL SELECT unnest(['KR', 'IN']), 'Korea & India'
  UNION ALL SELECT unnest(['AT', 'AU', 'BE', 'CA', 'CH', 'DE', 'DK', 'ES', 'FI', 'FR', 'GB', 'IE',
                           'IL', 'IT', 'JP', 'NL', 'NO', 'SE', 'SG', 'US']),
                   'High-Income Research Countries'
  UNION ALL SELECT unnest(['AE', 'AR', 'BD', 'BG', 'BR', 'CL', 'CM', 'CO', 'CZ', 'DZ', 'EE', 'EG',
                           'ET', 'FJ', 'GR', 'HK', 'HR', 'HU', 'ID', 'IQ', 'IR', 'IS', 'JO', 'KW',
                           'KZ', 'LB', 'LK', 'LT', 'LU', 'LV', 'MO', 'MT', 'MX', 'MY', 'NZ', 'OM',
                           'PE', 'PH', 'PK', 'PL', 'PR', 'PT', 'QA', 'RO', 'RS', 'RU', 'SA', 'SI',
                           'SK', 'TH', 'TN', 'TR', 'UA', 'UY', 'VE', 'VN', 'ZA']),
                   'Emerging/Transition Countries'
),
all_authors AS (
  SELECT doi, published_date, issn, oa_status, type, author_name, author_position, orcid,
         affiliation, country, author_id, source_issn FROM comp_authors
  UNION ALL
  SELECT doi, published_date, issn, oa_status, type, author_name, author_position, orcid,
         affiliation, country, author_id, NULL FROM base_authors
),
fanned AS (
  SELECT u.doi, u.published_date,
         CASE WHEN u.issn IS NULL THEN NULL ELSE regexp_replace(p.piece, '^\s+|\s+$', '', 'g') END AS issn,
         u.oa_status, u.type, u.author_name, u.author_position, u.orcid, u.affiliation, u.country,
         u.author_id, u.source_issn,
         coalesce((SELECT r.region FROM region_codes r WHERE r.code = u.country), 'Other') AS region,
         coalesce(lc.cites, 0) AS cites, coalesce(lc.referenced, 0) AS referenced
  FROM all_authors u
  LEFT JOIN link_counts lc ON lc.related_doi = u.doi
  CROSS JOIN LATERAL (SELECT unnest(CASE WHEN u.issn IS NULL THEN [NULL::VARCHAR]
                                         ELSE string_split(u.issn, ',') END) AS piece) p
),
base_author_ids AS (SELECT DISTINCT author_id FROM fanned WHERE issn = (SELECT issn FROM base)),
final_rows AS (
  SELECT f.*,
         CASE WHEN EXISTS (SELECT 1 FROM base_author_ids b
                           WHERE b.author_id IS NOT DISTINCT FROM f.author_id)
              THEN 'yes' ELSE 'no' END AS journal_author,
         t.title AS journal
  FROM fanned f LEFT JOIN titles t ON t.issn = f.issn
),
institution_works AS (
  SELECT DISTINCT doi, affiliation, country,
         TRY_CAST(regexp_extract(published_date, '^([0-9]{4})', 1) AS INTEGER) AS year
  FROM final_rows
  WHERE affiliation IS NOT NULL AND country IS NOT NULL AND doi IS NOT NULL
    AND regexp_matches(published_date, '^[0-9]{4}')
),
comp_missing AS (
  SELECT DISTINCT a.source_issn, a.doi FROM comp_articles a
  WHERE a.doi IS NOT NULL
    AND a.source_issn IN (SELECT source_issn FROM comp_authors)
    AND NOT EXISTS (SELECT 1 FROM comp_authors c
                    WHERE c.source_issn = a.source_issn AND c.doi = a.doi)
),
report_names AS (
  SELECT t.issn,
         CASE WHEN t.issn IN (SELECT issn FROM final_rows WHERE issn IS NOT NULL)
              THEN coalesce((SELECT any_value(f.journal) FROM final_rows f
                             WHERE f.issn = t.issn AND f.journal IS NOT NULL), 'Unknown')
              ELSE coalesce(t.journal, 'Unknown') END AS name
  FROM (SELECT issn, arg_min(journal, position) AS journal FROM top GROUP BY issn) t
),
features AS (
  SELECT affiliation AS institution, country, count(DISTINCT doi) AS publications,
         any_value(region) AS region,
         CASE WHEN count(DISTINCT doi) = 0 THEN NULL
              ELSE round_even(CAST(count(DISTINCT doi) FILTER (
                     WHERE coalesce(oa_status NOT IN ('hybrid', 'closed'), true)) AS DOUBLE)
                   / count(DISTINCT doi) * 1000, 0) / 1000 END AS oa_percentage,
         round_even(CAST(count(*) FILTER (WHERE author_position IN ('first', 'last')) AS DOUBLE)
                    / count(*) * 1000, 0) / 1000 AS leadership_percentage,
         count(DISTINCT doi) FILTER (WHERE issn = (SELECT issn FROM base)) AS journal_publications
  FROM final_rows
  WHERE affiliation IS NOT NULL AND country IS NOT NULL
  GROUP BY affiliation, country
)
