SELECT ym, count(*) FILTER (status_in = 'CS') AS in_cases, count(*) FILTER (status_out = 'CS') AS out_cases,
       coalesce(sum(price) FILTER (status_in = 'CS'), 0)::DOUBLE AS in_capital,
       coalesce(round_even(round(10000 * in_capital / nullif(any_value(live), 0), 9), 0) / 10000, 0) AS in_capital_share
FROM monthly_moves
LEFT JOIN (SELECT idcontratos AS loan_id, sum(importe) AS price FROM coches_vendidos GROUP BY 1) USING (loan_id)
LEFT JOIN (SELECT ym, sum(balance) AS live FROM book
           WHERE status IN ('PL', 'RPL', 'CPL', 'NPL', 'CPR', 'CPS', 'LLR') GROUP BY ym) USING (ym)
GROUP BY ym
