WITH moves AS (
    SELECT *, status_out || '>' || status_in AS move,
           status_out = 'IMP' AND status_in IS DISTINCT FROM 'IMP' AS recovers
    FROM monthly_moves
),
monthly AS (
    SELECT ym,
           count(*) FILTER (status_in = 'IMP') AS in_cases,
           sum(if(status_in = 'IMP', capital, 0))::DOUBLE AS in_capital,
           count(*) FILTER (status_out = 'IMP') AS out_cases,
           sum(if(status_out = 'IMP', capital, 0))::DOUBLE AS out_capital,
           count(*) FILTER (move = 'IMP>CPL') AS to_cpl_cases,
           sum(if(move = 'IMP>CPL', capital, 0))::DOUBLE AS to_cpl_capital,
           count(*) FILTER (move = 'NPL>IMP') AS new_cases,
           sum(if(move = 'NPL>IMP', capital, 0))::DOUBLE AS new_capital,
           count(*) FILTER (recovers) AS recovered_cases, sum(if(recovers, capital, 0))::DOUBLE AS recovered_capital,
           exception_cases, exception_capital::DOUBLE AS exception_capital
    FROM moves JOIN reserve_exceptions USING (ym)
    GROUP BY ym, exception_cases, exception_capital
)
SELECT *, new_cases - recovered_cases + exception_cases AS net_cases,
       round(new_capital - recovered_capital + exception_capital, 2) AS net_capital,
       round(sum(in_capital) OVER last_year, 2) AS in_t12m, round(sum(out_capital) OVER last_year, 2) AS out_t12m,
       round(sum(exception_capital) OVER last_year, 2) AS exception_t12m,
       round(in_t12m - out_t12m + exception_t12m, 2) AS imp_t12m
FROM monthly
WINDOW last_year AS (ORDER BY ym ROWS 11 PRECEDING)
