WITH lateness AS (
    SELECT m.loan_id, m.ym, s.status, coalesce(m.month_end - (
        SELECT min(fecha) FROM cuotas i
        WHERE i.idcontratos = m.loan_id AND coalesce(i.fechapagoefectiva, DATE '9999-12-31') > m.month_end), 0) AS days
    FROM loan_months m LEFT JOIN logged_status s USING (loan_id, ym)
),
moves AS (
    SELECT ym, CASE WHEN status IN ('Amortized', 'CS') THEN 'Closed'
               WHEN status IN ('IMP', 'Impairment') THEN 'Written off'
                    WHEN status IN ('RPL', 'CPL') THEN 'Restructured' ELSE bucket END AS to_bucket,
           lag(to_bucket) OVER (PARTITION BY loan_id ORDER BY ym) AS from_bucket
    FROM lateness JOIN delinquency_buckets ON days BETWEEN from_day AND to_day
)
SELECT ym, from_bucket, to_bucket, count(*) AS loans,
       loans / sum(loans) OVER (PARTITION BY ym, from_bucket) AS roll_rate
FROM moves
WHERE from_bucket IS NOT NULL
GROUP BY ym, from_bucket, to_bucket
