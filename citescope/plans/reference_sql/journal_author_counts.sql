SELECT journal_author, count(*) AS rows FROM final_rows GROUP BY journal_author
