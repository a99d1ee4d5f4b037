WITH moves AS (SELECT *, status_out || '>' || status_in AS move FROM monthly_moves)
SELECT ym,
       count(*) FILTER (status_in = 'NPL') AS in_cases, sum(if(status_in = 'NPL', capital, 0))::DOUBLE AS in_capital,
       count(*) FILTER (move = 'PL>NPL') AS from_pl_cases,
       sum(if(move = 'PL>NPL', capital, 0))::DOUBLE AS from_pl_capital,
       count(*) FILTER (move = 'CPL>NPL') AS from_cpl_cases,
       sum(if(move = 'CPL>NPL', capital, 0))::DOUBLE AS from_cpl_capital,
       count(*) FILTER (move = 'IMP>NPL') AS from_imp_cases,
       sum(if(move = 'IMP>NPL', capital, 0))::DOUBLE AS from_imp_capital,
       count(*) FILTER (move = 'LLR>NPL') AS from_llr_cases,
       sum(if(move = 'LLR>NPL', capital, 0))::DOUBLE AS from_llr_capital,
       count(*) FILTER (status_out = 'NPL') AS out_cases,
       sum(if(status_out = 'NPL', capital, 0))::DOUBLE AS out_capital,
       count(*) FILTER (move = 'NPL>CPL') AS to_cpl_cases,
       sum(if(move = 'NPL>CPL', capital, 0))::DOUBLE AS to_cpl_capital,
       count(*) FILTER (move = 'NPL>CPR') AS to_cpr_cases,
       sum(if(move = 'NPL>CPR', capital, 0))::DOUBLE AS to_cpr_capital,
       count(*) FILTER (move = 'NPL>IMP') AS to_imp_cases,
       sum(if(move = 'NPL>IMP', capital, 0))::DOUBLE AS to_imp_capital,
       count(*) FILTER (move = 'NPL>LLR') AS to_llr_cases,
       sum(if(move = 'NPL>LLR', capital, 0))::DOUBLE AS to_llr_capital,
       exception_cases, exception_capital::DOUBLE AS exception_capital,
       count(*) FILTER (status_out = 'IMP' AND status_in IS DISTINCT FROM 'IMP') - exception_cases
           AS recovered_imp_cases,
       (sum(if(status_out = 'IMP' AND status_in IS DISTINCT FROM 'IMP', capital, 0)) - exception_capital)::DOUBLE
           AS recovered_imp_capital,
       in_cases - recovered_imp_cases - exception_cases - from_llr_cases AS new_npl_cases,
       round(in_capital - recovered_imp_capital - exception_capital - from_llr_capital, 2) AS new_npl_capital
FROM moves JOIN reserve_exceptions USING (ym)
GROUP BY ym, exception_cases, exception_capital
