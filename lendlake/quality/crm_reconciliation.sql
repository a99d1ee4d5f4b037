WITH grid AS (SELECT ym, unnest(['APL', 'NPL', 'CPR', 'CPS', 'CS', 'LLR']) AS status FROM months WHERE ym >= 202504),
sides AS (SELECT *, if(count(*) OVER (PARTITION BY ym, status, loan_id) = 1, side, NULL) AS only_in FROM crm_and_book)
SELECT ym, status, count(*) FILTER (side = 'crm') AS crm_total, count(*) FILTER (side = 'book') AS book_total,
       crm_total - book_total AS difference,
       count(*) FILTER (only_in = 'crm') AS only_crm, count(*) FILTER (only_in = 'book') AS only_book,
       coalesce(string_agg(loan_id, ', ' ORDER BY loan_id) FILTER (only_in = 'crm'), '') AS only_crm_ids,
       coalesce(string_agg(loan_id, ', ' ORDER BY loan_id) FILTER (only_in = 'book'), '') AS only_book_ids
FROM grid LEFT JOIN sides USING (ym, status)
GROUP BY ym, status
