WITH live AS (
    SELECT m.ym, m.month, if(k.status IN ('PL', 'RPL', 'CPL'), 'APL', k.status) AS kind, coalesce(k.balance, 0) AS owed
    FROM months m LEFT JOIN book k ON k.ym = m.ym AND k.status IN ('PL', 'RPL', 'CPL', 'NPL', 'CPR', 'CPS', 'LLR')
    WHERE m.ym >= 202101
)
SELECT ym, 'Q' || quarter(month) AS quarter,
       count(*) FILTER (kind = 'APL') AS apl_cases, sum(if(kind = 'APL', owed, 0))::DOUBLE AS apl_capital,
       coalesce(apl_capital / nullif(sum(owed), 0), 0) AS apl_share,
       count(*) FILTER (kind = 'NPL') AS npl_cases, sum(if(kind = 'NPL', owed, 0))::DOUBLE AS npl_capital,
       coalesce(npl_capital / nullif(sum(owed), 0), 0) AS npl_share,
       count(*) FILTER (kind = 'CPR') AS cpr_cases, sum(if(kind = 'CPR', owed, 0))::DOUBLE AS cpr_capital,
       coalesce(cpr_capital / nullif(sum(owed), 0), 0) AS cpr_share,
       count(*) FILTER (kind = 'CPS') AS cps_cases, sum(if(kind = 'CPS', owed, 0))::DOUBLE AS cps_capital,
       coalesce(cps_capital / nullif(sum(owed), 0), 0) AS cps_share,
       count(*) FILTER (kind = 'LLR') AS llr_cases, sum(if(kind = 'LLR', owed, 0))::DOUBLE AS llr_capital,
       coalesce(llr_capital / nullif(sum(owed), 0), 0) AS llr_share,
       count(kind) AS total_cases, sum(owed)::DOUBLE AS total_capital,
       npl_share + cpr_share AS npl_cpr_share, npl_share + cpr_share + llr_share AS npl_cpr_llr_share
FROM live
GROUP BY ym, month
