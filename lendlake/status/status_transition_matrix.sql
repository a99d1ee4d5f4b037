SELECT *, cases / sum(cases) OVER (PARTITION BY ym, status_out) AS share
FROM (
    SELECT recorded_ym AS ym, coalesce(status_out, 'unknown') AS status_out,
           coalesce(status_in, 'unknown') AS status_in,
           count(*) AS cases, count(DISTINCT loan_id) AS loans, coalesce(sum(capital), 0)::DOUBLE AS capital
    FROM status_log
    GROUP BY 1, 2, 3
)
