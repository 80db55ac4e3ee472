SELECT request_key, page, CAST(item AS INTEGER) AS item, y AS year,
       CASE WHEN y IS NULL THEN NULL
            ELSE concat_ws('-', CAST(y AS VARCHAR), printf('%02d', m), printf('%02d', d)) END AS padded,
       CASE WHEN y IS NULL THEN NULL
            ELSE concat_ws('-', CAST(y AS VARCHAR), CAST(m AS VARCHAR), CAST(d AS VARCHAR)) END AS plain
FROM item_dates
