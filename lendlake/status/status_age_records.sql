WITH own AS (
    SELECT loan_id, strftime(fecha, '%Y%m')::INT AS ym, max(fecha) AS latest,
           last(status_in ORDER BY fecha, id) FILTER (status_in IS NOT NULL) AS own_status,
           last(capital ORDER BY fecha, id) FILTER (capital IS NOT NULL) AS own_capital
    FROM status_log WHERE fecha BETWEEN DATE '2024-01-01' AND DATE '2025-07-31'
    GROUP BY 1, 2
),
filled AS (
    SELECT loan_id, ym, month_end, own_capital, last_value(own_status IGNORE NULLS) OVER so_far AS status_in,
           last_value(own_capital IGNORE NULLS) OVER so_far AS known_capital,
           if(status_in = 'NPL', max(latest) FILTER (own_status IS NOT NULL) OVER so_far, NULL) AS since
    FROM (SELECT DISTINCT loan_id FROM own WHERE own_status = 'NPL') JOIN months ON ym >= 202401
    LEFT JOIN own USING (loan_id, ym)
    WINDOW so_far AS (PARTITION BY loan_id ORDER BY ym)
)
SELECT loan_id, ym, status_in, lag(status_in) OVER (PARTITION BY loan_id ORDER BY ym) AS status_out,
       coalesce(own_capital, if(status_in = 'NPL', known_capital, NULL))::DOUBLE AS capital, since,
       (month_end + 1 - since)::INT AS age_days, bucket
FROM filled LEFT JOIN age_buckets ON month_end + 1 - since BETWEEN from_day AND to_day
