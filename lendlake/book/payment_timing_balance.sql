WITH monthly AS (
    SELECT m.loan_id, m.ym, m.period, m.importe,
           min(i.capitalpendiente) FILTER (i.fecha >= m.month) AS on_time,
           last(i.capitalpendiente ORDER BY i.segment, i.fecha, i.id) AS late
    FROM loan_months m
    LEFT JOIN installments i ON i.loan_id = m.loan_id AND last_day(i.fechapagoefectiva) = m.month_end
                            AND i.capitalpendiente IS NOT NULL
    WHERE m.ym <= 202502
    GROUP BY ALL
),
carried AS (
    SELECT loan_id, ym,
           CASE WHEN on_time IS NOT NULL THEN 'on_time' WHEN late IS NOT NULL THEN 'late' ELSE 'carried' END AS basis,
           (last_value(coalesce(on_time, late, if(period = 0, coalesce(importe, 0), NULL)) IGNORE NULLS)
               OVER (PARTITION BY loan_id ORDER BY ym))::DOUBLE AS raw_balance
    FROM monthly
)
SELECT *, least(raw_balance, lag(raw_balance) OVER (PARTITION BY loan_id ORDER BY ym)) AS balance,
       balance < raw_balance AS rose
FROM carried
