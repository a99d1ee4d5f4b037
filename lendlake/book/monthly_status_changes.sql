WITH loan_events AS (
    SELECT loan_id, fecha, status_in AS status, code, fecha_completa, id
    FROM status_log WHERE fecha IS NOT NULL AND loan_id IN (SELECT id FROM booked)
    UNION ALL
    SELECT id, fechafinreal, 'Amortized', NULL, NULL, NULL FROM booked WHERE fechafinreal <= DATE '2025-02-01'
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY fecha_completa NULLS LAST, id) AS place,
           row_number() OVER (PARTITION BY loan_id, status ORDER BY fecha_completa NULLS LAST, id) AS nth
    FROM loan_events
)
SELECT loan_id, strftime(fecha, '%Y%m')::INT AS ym,
       last(status ORDER BY place) FILTER (status IS NOT NULL) AS status,
       (last(nth ORDER BY place) FILTER (status IS NOT NULL))::INT AS occurrence,
       count(*) FILTER (code = 'C33') > 0 AS extension, count(*) AS events
FROM numbered
GROUP BY 1, 2
