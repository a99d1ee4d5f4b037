SELECT strftime(vintage, '%Y%m')::INT AS vintage_ym, count(*) AS loans, coalesce(sum(importe), 0)::DOUBLE AS granted,
       sum(datediff('month', vintage, DATE '2025-02-01') + 1)::BIGINT AS book_rows,
       count(*) FILTER (id IN (SELECT loan_id FROM installments WHERE segment <> -1)) AS restructured_loans,
       count(*) FILTER (id IN (SELECT idcontratos FROM coches_vendidos)) AS sold_loans,
       count(*) FILTER (id IN (SELECT loan_id FROM status_log WHERE status_in = 'NPL')) AS npl_loans
FROM booked
WHERE fechabanco <= DATE '2025-02-01' AND id <> 322
GROUP BY vintage
