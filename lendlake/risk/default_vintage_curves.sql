SELECT strftime(b.vintage, '%Y%m')::INT AS vintage_ym, m.period, count(*) AS loans,
       coalesce(sum(b.importe), 0)::DOUBLE AS granted, count(w.loan_id) AS defaults,
       coalesce(sum(w.exposure), 0)::DOUBLE AS default_capital, defaults / loans AS default_rate,
       coalesce(default_capital / nullif(granted, 0), 0) AS capital_rate
FROM loan_months m
JOIN booked b ON b.id = m.loan_id
LEFT JOIN write_offs w ON w.loan_id = m.loan_id AND w.default_date <= m.month_end
GROUP BY 1, 2
