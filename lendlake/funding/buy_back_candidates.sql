WITH owners AS (
    SELECT loan_id, last(owner ORDER BY turn) AS owner FROM hand_overs WHERE day <= DATE '2025-01-31' GROUP BY loan_id
)
SELECT o.loan_id, o.owner, coalesce(s.status, 'PL') AS status, (DATE '2025-01-31' - min(fecha))::INT AS days_late,
       count(*) AS overdue_installments, coalesce(sum(importecuota), 0)::DOUBLE AS arrears
FROM owners o
JOIN cuotas i ON i.idcontratos = o.loan_id
LEFT JOIN logged_status s ON s.loan_id = o.loan_id AND s.ym = 202501
WHERE o.loan_id IN (SELECT id FROM booked) AND o.owner <> 'Cartera propia'
  AND coalesce(s.status, 'PL') NOT IN ('Amortized', 'CS')
  AND fecha <= DATE '2025-01-31' AND i.estado <> '5' AND (fechapagoefectiva <= DATE '2025-01-31') IS NOT TRUE
GROUP BY 1, 2, 3
HAVING days_late > 90
