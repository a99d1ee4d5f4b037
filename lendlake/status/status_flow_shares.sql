WITH grid AS (SELECT unnest(['NPL', 'CPR', 'IMP', 'LLR']) AS status, ym FROM months WHERE ym >= 202101),
stock AS (
    SELECT g.status, g.ym, count(*) FILTER (k.status = g.status) AS stock_cases,
           sum(if(k.status = g.status, balance, 0))::DOUBLE AS stock_capital,
           count(*) FILTER (k.status <> 'IMP') AS total_cases,
           sum(if(k.status <> 'IMP', balance, 0))::DOUBLE AS total_capital,
           count(k.status) AS master_cases, sum(balance) AS master_capital
    FROM grid g LEFT JOIN book k ON k.ym = g.ym AND k.status IN ('PL', 'RPL', 'CPL', 'NPL', 'CPR', 'CPS', 'LLR', 'IMP')
    GROUP BY g.status, g.ym
),
moved AS (
    SELECT status, ym, count(*) FILTER (status_in = status) AS in_cases,
           sum(if(status_in = status, capital, 0)) AS in_capital,
           count(*) FILTER (status_out = status) AS out_cases, sum(if(status_out = status, capital, 0)) AS out_capital
    FROM grid JOIN monthly_moves USING (ym) GROUP BY status, ym
),
shares AS (
    SELECT status, ym, stock_cases, stock_capital, total_cases, total_capital,
           in_cases / nullif(total_cases, 0) AS in_cases_share,
           in_capital / nullif(total_capital, 0) AS in_capital_share,
           out_cases / nullif(total_cases, 0) AS out_cases_share,
           out_capital / nullif(total_capital, 0) AS out_capital_share,
           stock_cases / nullif(master_cases, 0) AS master_cases_share,
           stock_capital / nullif(master_capital, 0) AS master_capital_share
    FROM stock JOIN moved USING (status, ym)
)
SELECT status, ym, stock_cases, stock_capital, total_cases, total_capital,
       coalesce(round_even(round(10000 * COLUMNS('.*_share'), 9), 0) / 10000, 0) AS "\0"
FROM shares
