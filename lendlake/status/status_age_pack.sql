WITH own AS (
    SELECT loan_id, max(fecha) AS latest,
           last(status_in ORDER BY fecha, id) FILTER (status_in IS NOT NULL) AS own_status,
           last(capital ORDER BY fecha, id) FILTER (capital IS NOT NULL) AS own_capital
    FROM status_log WHERE fecha >= DATE '2021-01-01'
    GROUP BY loan_id, last_day(fecha)
),
standing AS (
    SELECT loan_id, ym, last(own_status ORDER BY latest) FILTER (own_status IS NOT NULL) AS status,
           last(own_capital ORDER BY latest) FILTER (own_capital IS NOT NULL) AS owed,
           month_end + 1 - max(latest) FILTER (own_status IS NOT NULL) AS days
    FROM own JOIN months ON latest <= month_end
    GROUP BY loan_id, ym, month_end
),
grid AS (SELECT unnest(['NPL', 'CPR']) AS status, ym, b.* FROM months JOIN age_buckets b ON ym >= 202101)
SELECT g.status, g.ym, g.bucket, count(loan_id) AS cases, coalesce(sum(owed), 0)::DOUBLE AS capital
FROM grid g LEFT JOIN standing s ON s.status = g.status AND s.ym = g.ym AND days BETWEEN from_day AND to_day
GROUP BY 1, 2, 3
