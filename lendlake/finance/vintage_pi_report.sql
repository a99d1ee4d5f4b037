WITH paid AS (
    SELECT b.id, b.importe, strftime(b.fechabanco, '%Y%m')::INT AS vintage_ym,
           coalesce(min(i.capitalpendiente), b.importe, 0) AS balance,
           max(i.fecha) AS paid_through, last(i.segment ORDER BY i.fecha, i.segment) AS segment
    FROM booked b LEFT JOIN installments i ON i.loan_id = b.id AND i.fechapagoefectiva <= DATE '2025-02-01'
    WHERE b.fechabanco <= DATE '2025-02-01'
    GROUP BY b.id, b.importe, b.fechabanco
),
standing AS (
    SELECT p.*,
           (SELECT last(status_in ORDER BY last_day(l.fecha), fecha_completa, l.id) FROM status_log l
            WHERE l.loan_id = p.id AND l.fecha <= DATE '2025-02-01' AND status_in IS NOT NULL) AS status,
           coalesce(DATE '2025-02-01' - (
               SELECT min(i.fecha) FROM installments i
               WHERE i.loan_id = p.id AND (p.segment IS NULL OR i.segment = p.segment AND i.fecha > p.paid_through)),
                   0) AS days
    FROM paid p
),
labelled AS (
    SELECT vintage_ym, balance, if(status IN ('IMP', 'Impairment'), 'Written down', bucket) AS label
    FROM standing JOIN delinquency_buckets ON days BETWEEN from_day AND to_day
    WHERE label = 'Written down' OR balance <> 0 AND coalesce(status, 'PL') NOT IN ('Amortized', 'CS')
),
amounts AS (
    SELECT *, 1 AS loans FROM labelled
    UNION ALL SELECT vintage_ym, coalesce(importe, 0), 'Granted', 1 FROM paid
    UNION ALL SELECT vintage_ym, coalesce(importe, 0), 'Recovery', NULL FROM paid
    UNION ALL SELECT vintage_ym, -balance, 'Recovery', NULL FROM labelled
    UNION ALL SELECT vintage_ym, 0, unnest((SELECT list(bucket) FROM delinquency_buckets) || ['Written down']),
    0 FROM paid
)
SELECT vintage_ym, label, sum(balance)::DOUBLE AS amount, sum(loans)::BIGINT AS loans
FROM amounts
GROUP BY 1, 2
