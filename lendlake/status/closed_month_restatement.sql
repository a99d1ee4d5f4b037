SELECT loan_id, ym,
       last(status_in ORDER BY last_day(fecha), fecha_completa, id) FILTER (recorded_ym <= ym) AS status_closed,
       last(status_in ORDER BY last_day(fecha), fecha_completa, id) AS status_now,
       if(status_closed IS NULL, 'added', 'changed') AS change
FROM status_log JOIN months ON fecha <= month_end
WHERE status_in IS NOT NULL AND ym >= 201701
GROUP BY loan_id, ym
HAVING status_closed IS DISTINCT FROM status_now
