WITH moves AS (SELECT *, status_out || '>' || status_in AS move FROM monthly_moves)
SELECT ym,
       count(*) FILTER (status_in = 'CPR') AS in_cases, sum(if(status_in = 'CPR', capital, 0))::DOUBLE AS in_capital,
       count(*) FILTER (move = 'CPL>CPR') AS from_cpl_cases,
       sum(if(move = 'CPL>CPR', capital, 0))::DOUBLE AS from_cpl_capital,
       count(*) FILTER (status_out = 'CPR') AS out_cases,
       sum(if(status_out = 'CPR', capital, 0))::DOUBLE AS out_capital,
       count(*) FILTER (move = 'CPR>CPL') AS to_cpl_cases,
       sum(if(move = 'CPR>CPL', capital, 0))::DOUBLE AS to_cpl_capital,
       count(*) FILTER (move = 'CPR>CPS') AS to_cps_cases,
       sum(if(move = 'CPR>CPS', capital, 0))::DOUBLE AS to_cps_capital
FROM moves
GROUP BY ym
