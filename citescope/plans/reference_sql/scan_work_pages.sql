SELECT request_key, page, CAST(item AS INTEGER) AS item, doi, type,
       CAST(CASE WHEN json_type(json_extract(it, '$.ISSN')) = 'ARRAY'
                 THEN json_array_length(json_extract(it, '$.ISSN')) ELSE 0 END AS INTEGER) AS issn_count,
       CASE WHEN json_extract(it, '$."published-print"') IS NOT NULL THEN 'print'
            WHEN json_extract(it, '$."published-online"') IS NOT NULL THEN 'online'
            ELSE 'none' END AS date_key,
       CAST(json_extract_string(parts, '$[0]') AS INTEGER) AS year
FROM dated
