SELECT ym, upper(monthname(month)) AS month_name, count(*) FILTER (status_out = 'IMP') AS out_cases,
       sum(if(status_out = 'IMP', capital, 0))::DOUBLE AS out_capital
FROM monthly_moves
GROUP BY ym, month
