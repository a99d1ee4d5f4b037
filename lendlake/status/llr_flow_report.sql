WITH monthly AS (
    SELECT ym,
           count(*) FILTER (status_in = 'LLR') AS in_cases,
           sum(if(status_in = 'LLR', capital, 0))::DOUBLE AS in_capital,
           count(*) FILTER (status_out = 'LLR') AS out_cases,
           sum(if(status_out = 'LLR', capital, 0))::DOUBLE AS out_capital,
           exception_cases, exception_capital::DOUBLE AS exception_capital
    FROM monthly_moves JOIN reserve_exceptions USING (ym)
    GROUP BY ym, exception_cases, exception_capital
)
SELECT *, round(sum(in_capital) OVER last_year, 2) AS in_t12m, round(sum(out_capital) OVER last_year, 2) AS out_t12m,
       round(in_t12m - out_t12m, 2) AS llr_t12m
FROM monthly
WINDOW last_year AS (ORDER BY ym ROWS 11 PRECEDING)
