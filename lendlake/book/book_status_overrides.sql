WITH ruled AS (
    SELECT m.loan_id, m.ym, coalesce(s.status, 'PL') AS status_before,
           CASE WHEN b.id BETWEEN 9 AND 700 AND b.id NOT IN (108, 277, 430, 546, 577, 600) AND m.ym >= 202101
                THEN 'legacy'
                WHEN s.status = 'CPL' AND (b.coche_cambio_trafico IS NULL OR b.coche_cambio_trafico > m.month_end)
                THEN 'title_not_transferred' END AS rule
    FROM loan_months m JOIN booked b ON b.id = m.loan_id
    LEFT JOIN logged_status s ON s.loan_id = m.loan_id AND s.ym = m.ym
)
SELECT loan_id, ym, status_before, if(rule = 'legacy', 'Amortized', 'RPL') AS status_after, rule
FROM ruled
WHERE ym <= 202502 AND rule IS NOT NULL AND status_after <> status_before
