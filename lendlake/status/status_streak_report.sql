SELECT status, ym, streak, count(*) AS loans, sum(balance)::DOUBLE AS capital
FROM (
    SELECT *, least(period - coalesce((SELECT max(e.period) FROM book e
                  WHERE e.loan_id = k.loan_id AND e.ym < k.ym AND e.status <> k.status), -1), 7) AS streak
    FROM book k
    WHERE status IN ('NPL', 'CPR') AND ym >= 202101
)
GROUP BY status, ym, streak
