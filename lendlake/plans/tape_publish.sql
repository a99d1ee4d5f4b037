SELECT strftime(fechapagoefectiva, '%Y%m')::INT AS ym, if(segment = -1, 'original', 'agreement') AS source,
       count(*) AS row_count, count(DISTINCT loan_id) AS loans, coalesce(sum(importepago), 0)::DOUBLE AS paid,
       coalesce(sum(pagocancelacion), 0)::DOUBLE AS cancelled
FROM installments
WHERE fechapagoefectiva <= DATE '2025-02-01' AND loan_id IN (SELECT id FROM booked)
GROUP BY 1, 2
