WITH RECURSIVE
held AS (
    SELECT *, lag(status) OVER (PARTITION BY loan_id ORDER BY ym) AS before
    FROM logged_status WHERE ym >= 202407 AND loan_id IN (SELECT id FROM booked)
),
statuses AS (SELECT status, (count(*) FILTER (ym = 202507))::DOUBLE AS loans FROM held GROUP BY status),
rates AS (
    SELECT a.status AS origin, b.status AS target,
           coalesce((SELECT avg((h.status = b.status)::INT) FROM held h WHERE h.before = a.status),
                    (a.status = b.status)::INT) AS rate
    FROM statuses a, statuses b
),
projected AS (
    SELECT 0 AS step, status, loans AS expected_loans FROM statuses
    UNION ALL
    SELECT step + 1, target, sum(expected_loans * rate)
    FROM projected JOIN rates ON origin = status WHERE step < 24 GROUP BY step, target
)
SELECT * FROM projected
