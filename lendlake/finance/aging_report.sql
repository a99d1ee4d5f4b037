WITH last_paid AS (
    SELECT k.*, i.segment, i.fecha AS paid_through
    FROM book k LEFT JOIN installments i ON i.loan_id = k.loan_id AND i.fechapagoefectiva <= k.month_end
    WHERE k.ym <= 202502
    QUALIFY row_number() OVER (PARTITION BY k.loan_id, k.ym ORDER BY i.fecha DESC, i.segment DESC) = 1
),
aged AS (
    SELECT p.*, coalesce(month_end - (
        SELECT min(i.fecha) FROM installments i
        WHERE i.loan_id = p.loan_id AND (p.segment IS NULL OR i.segment = p.segment AND i.fecha > p.paid_through)), 0)
            AS days
    FROM last_paid p
),
labelled AS (
    SELECT month_end, balance,
           CASE WHEN status IN ('IMP', 'Impairment') THEN 'Write offs' WHEN status = 'CS' THEN 'CS'
                WHEN status = 'Amortized' THEN 'Amz' ELSE bucket END AS label
    FROM aged JOIN delinquency_buckets ON days BETWEEN from_day AND to_day
),
amounts AS (
    SELECT * FROM labelled
    UNION ALL SELECT month_end, balance, 'Total' FROM labelled WHERE label NOT IN ('Write offs', 'CS', 'Amz')
    UNION ALL SELECT last_day(fechabanco), importe, 'New loans' FROM booked
    UNION ALL SELECT month_end, 0, unnest(
        (SELECT list(bucket) FROM delinquency_buckets) || ['Total', 'New loans', 'Write offs', 'Amz', 'CS']) FROM months
)
SELECT month_end AS cutoff, label, sum(balance)::DOUBLE AS amount
FROM amounts
WHERE month_end BETWEEN DATE '2017-01-31' AND DATE '2025-02-28'
GROUP BY 1, 2
